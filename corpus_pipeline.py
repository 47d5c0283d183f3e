"""From raw documents to token ids: language, near duplicates, benchmark leaks, personal data, encoding.

Each stage takes (spark, docs, sf_dir), where sf_dir is the folder of the other tables, and returns the
documents that go on, with all columns.  The last stage returns the encoded texts.  Between stages the
documents are written as Parquet, so that a lost executor or a restart costs one stage at most.

Ids tell documents apart: what is decided about one row holds for all rows with its id.  Rows without an id are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.blocks import bound_batches, read_texts, temporary_models
from loam.llm.byte_pairs import decode_ids, default_ranks_path, encode_texts, read_ranks
from loam.llm.decontamination import find_benchmark_items
from loam.llm.languages import UNKNOWN, identify_languages
from loam.llm.near_duplicates import near_duplicates
from loam.llm.personal_data import mask_personal_data
from loam.session import scratch_path, stored

#: Up to so many ids (eight bytes each) are sent to all tasks; more are joined by a shuffle.
MOST_BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not in ``rejected``, which is computed and stored here; those without an id stay."""
    ids = rejected.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids, "doc_id", "left_anti")


def _once(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that have both id and text in common.  Only documents whose id repeats are moved for it."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, "doc_id", "left_anti").unionByName(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, or with none that is more likely than all others together."""
    bound_batches(spark)
    with temporary_models():
        found = identify_languages(docs, F.lit(True))
        return _without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < 0.5)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near duplicates."""
    bound_batches(spark)
    docs = _once(docs)
    return _without(docs, near_duplicates(docs).where("not kept"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    with temporary_models():
        return _without(docs, find_benchmark_items(docs, read_texts(spark, f"{sf_dir}/benchmark.parquet")))


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; the count of characters follows the new text."""
    bound_batches(spark)
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode the ids again so that a reader can compare: doc_id, n_tokens, token_ids, text.

    The ids are stored in between: steps in one task would each keep a Python worker, and its memory, for good.
    """
    bound_batches(spark)
    ranks = read_ranks(default_ranks_path())
    return decode_ids(stored(encode_texts(docs, ranks), "token-ids"), ranks).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark_leaks", no_benchmark_items),
    ("personal_data", masked_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_texts(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_texts(spark, path)
    return docs
