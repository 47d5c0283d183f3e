"""Operators for preparing large text corpora: deduplication, scoring, cleaning and tokenisation."""
