"""Corpus operators applied to whole tables: each query takes the session and the folder of the Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm import packing
from loam.llm.blocks import read_texts
from loam.llm.byte_pairs import decode_ids, default_ranks_path, encode_texts, read_ranks
from loam.llm.centroids import cluster_vectors
from loam.llm.decontamination import find_benchmark_items
from loam.llm.languages import identify_languages
from loam.llm.near_duplicates import near_duplicates
from loam.llm.quality import score_quality
from loam.llm.text_scores import score_documents


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_texts(spark, f"{folder}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """A stable split of the documents by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words_per_shingle=3, percent=85)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    return score_documents(_table(spark, folder, "documents"), _remainder(10) != 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return identify_languages(_table(spark, folder, "documents"), _remainder(4) != 2)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, with the multilingual vocabulary."""
    ranks = read_ranks(default_ranks_path())
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without labels."""
    return score_quality(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings of 64 components, after three rounds."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), packing.default_ranks_path(), keep_ids=False)
    return packing.place_pieces(pieces)
