"""Score documents with a byte language model (prediction by partial matching) and a word baseline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.llm.blocks import HashIndex, share, text_blocks, words
from loam.llm.ppm import LONGEST, Levels, counted, training_strings

#: Bounds of what every task looks up in memory: byte strings and words.  All others are joined.
MAX_STRINGS, MAX_WORDS = 1 << 20, 1 << 18
#: Strings that a task takes together, on average, when it works out the figures to join.
GROUP_STRINGS = 1 << 16
WORD, STRING = 0, 1


def score_documents(docs: DataFrame, learns: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the rows where ``learns`` is true and score every whole text.

    Returns one row per input row: doc_id, held_out (not learned from), n_tokens, n_known (tokens that
    occur in the training texts), train_tokens, base_score and score.  A-Z counts as a-z.  ``score`` is
    the base-10 logarithm of the text's probability under the byte model, its end included.
    ``base_score`` is that of its words and end under smoothed word frequencies.  Null texts count as
    empty, a null condition as false; without training texts all bytes are equally likely.

    Training counts come from all rows and stay distributed.  Tasks get the most frequent byte strings
    and words, both of bounded number; the figures of all others are joined, so none is left out.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                       F.coalesce(learns, F.lit(False)).alias("learns"))
    counts = rows.where("learns").select("text").mapInArrow(_count, "kind int, value long, n long").groupBy(
        "kind", "value").agg(F.sum("n").alias("n")).checkpoint()
    known_words = counts.where(F.col("kind") == WORD).select("value", "n")
    total, distinct = known_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = rows.where("learns").count()
    total, distinct = total + texts, distinct + (texts > 0)
    frequent = known_words.where(F.col("n") * MAX_WORDS >= total).toPandas()
    value = frequent["value"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    strings = counts.where(F.col("kind") == STRING).select("value", "n")
    string, log_probability = _frequent(strings)
    model = share(docs.sparkSession, (
        value[order], frequent["n"].to_numpy(float)[order], texts, HashIndex(string), log_probability))

    def score(batches):
        for batch in batches:
            yield from _score(batch, *model.value)

    scored = rows.select("doc_id", "learns", "text").mapInArrow(
        score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, learns boolean, n_tokens long, n_known long, "
        "base double, score double, rare array<long>, strings array<long>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("value")).join(known_words, "value").groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 0.1)).alias("found_base"))
    other = scored.select("row", F.explode("strings").alias("value"))
    other = other.join(_log_probabilities(strings, other.select("value").distinct().checkpoint()), "value").groupBy("row").agg(
        F.sum("log_probability").alias("other_score"))
    found = F.coalesce("found", F.lit(0))
    unknown = F.size("rare") - found
    base = (F.col("base") + F.coalesce("found_base", F.lit(0.0)) + unknown * F.log10(F.lit(0.1))
            - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (distinct + 1))))
    return scored.join(rare, "row", "left").join(other, "row", "left").select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", (F.col("n_known") + found).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        ((F.col("score") + F.coalesce("other_score", F.lit(0.0))) / float(np.log(10))).alias("score"))


def _frequent(strings: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent training strings, at most MAX_STRINGS, and the log-probability of each one's last byte."""
    level = F.floor(4 * F.log2("n"))
    least, size = 256, 0
    for row in strings.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        size += row["count"]
        if size > MAX_STRINGS:
            break
        least = row["level"]
    context = Window.partitionBy(F.col("value").bitwiseAND(F.lit(256 ** (LONGEST - 1) - 1)))
    found = strings.withColumn("total", F.sum("n").over(context)).where(level >= least).select(
        "value", (F.log(F.col("n") - 0.5) - F.log("total")).alias("log_probability")).toArrow()
    return found["value"].to_numpy().view(np.uint64), found["log_probability"].to_numpy()


def _log_probabilities(strings: DataFrame, wanted: DataFrame) -> DataFrame:
    """(value, log_probability) of any strings, from the counts of all training strings.

    A prediction needs the contexts that share the last two bytes before it, so these make up the groups.
    """
    last = 8 * (LONGEST - 2)
    short = strings.select(F.explode(F.array(F.shiftright("value", last), F.shiftright("value", last + 8))).alias("value"), "n")
    short = short.groupBy("value").agg(F.sum("n").alias("n")).toArrow()  # fewer than 2 ** 16 + 2 ** 8
    short = short["value"].to_numpy().view(np.uint64), short["n"].to_numpy()
    parts = (strings.count() + wanted.count()) // GROUP_STRINGS + 1
    before = F.shiftright("value", last - 8).bitwiseAND(F.lit(0xFFFF))

    def predict(table: pa.Table) -> pa.Table:
        value, seen = table["value"].to_numpy().view(np.uint64), table["n"].is_valid().to_numpy()
        counts = table["n"].fill_null(0).to_numpy()
        asked = value[~seen]
        found = Levels(value[seen], counts[seen], *short).log_probabilities(asked) if len(asked) else np.zeros(0)
        return pa.table({"value": asked.view(np.int64), "log_probability": found})

    return strings.unionByName(wanted.withColumn("n", F.lit(None).cast("long"))).groupBy(
        F.pmod(F.hash(before), F.lit(parts)).alias("part")).applyInArrow(predict, "value long, log_probability double")


def _count(batches):
    """Counts of words and of byte strings of a task's texts, in one pass over them."""
    batches = blocks_of(batches)
    both = {WORD: [], STRING: []}
    size = 0

    def flush():
        for kind, parts in both.items():
            for value, n in counted(parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), kind, np.int32)), pa.array(value.view(np.int64)), pa.array(n.astype(np.int64))],
                    ["kind", "value", "n"])
            parts.clear()

    for data, offsets in batches:
        both[WORD].append(words(data, offsets)[0])
        both[STRING].append(training_strings(data, offsets))
        size += len(data)
        if size > 1 << 23:
            yield from flush()
            size = 0
    yield from flush()


def blocks_of(batches):
    """Byte blocks of all texts of a task, one after the other."""
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch, "text"):
            yield data, offsets


def _score(batch: pa.RecordBatch, frequent: np.ndarray, counts: np.ndarray, texts: int, index: HashIndex,
           log_probability: np.ndarray):
    for first, last, data, offsets in text_blocks(batch, "text"):
        codes, bounds = words(data, offsets)
        at = np.minimum(np.searchsorted(frequent, codes), max(len(frequent) - 1, 0))
        known = frequent[at] == codes if len(frequent) else np.zeros(len(codes), bool)
        base = np.zeros(len(codes) + 1)
        np.cumsum(np.where(known, np.log10(counts[at] + 0.1) if len(frequent) else 0, 0), out=base[1:])
        seen = np.concatenate([[0], np.cumsum(known)])
        strings = training_strings(data, offsets)
        ends = offsets + np.arange(len(offsets))  # each text has one string more than bytes
        if texts:
            place = index.find(strings)
            other = place < 0
            score = np.where(other, 0, np.append(log_probability, 0)[place])
        else:
            other, score = np.zeros(len(strings), bool), np.full(len(strings), -np.log(257))
        others = np.concatenate([[0], np.cumsum(other)])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").slice(first, last - first), batch.column("learns").slice(first, last - first),
            pa.array(np.diff(bounds) + 1), pa.array(np.diff(seen[bounds]) + int(texts > 0)),
            pa.array(np.diff(base[bounds]) + np.log10(texts + 0.1)),
            pa.array(np.add.reduceat(score, ends[:-1])),
            pa.ListArray.from_arrays(pa.array((bounds - seen[bounds]).astype(np.int32)), pa.array(codes[~known].view(np.int64))),
            pa.ListArray.from_arrays(pa.array(others[ends].astype(np.int32)), pa.array(strings[other].view(np.int64))),
        ], ["doc_id", "learns", "n_tokens", "n_known", "base", "score", "rare", "strings"])
