"""Readers and writers: declared-schema table scans, archive text, wide CSV and export sinks."""
