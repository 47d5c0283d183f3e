"""Language of a text by prediction by partial matching: one byte trie a language, the shortest code wins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.llm.blocks import share, text_blocks
from loam.llm.ppm import Scorer, Trie, counted, frequent_strings, training_strings

#: Strings of each length that a language's trie can hold.
MAX_STRINGS = 1 << 17
UNKNOWN = "und"


def identify_languages(docs: DataFrame, learns: Column, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang") -> DataFrame:
    """Learn from rows where ``learns`` is true and the language known; predict every whole text's language.

    Returns one row per input row: doc_id, held_out (``learns`` is false), lang_pred and score, the
    probability of the language if all are equally likely beforehand.  A text without letters, a null
    text, and any text when nothing was learned get 'und' and score 0.  The language column is read of
    training rows only.
    """
    learns = F.coalesce(learns, F.lit(False))
    text, language = F.col(text_column).cast("string"), F.col(language_column).cast("string")
    train = docs.where(learns & text.isNotNull() & language.isNotNull()).select(text.alias("text"), language.alias("lang"))
    strings = frequent_strings(
        train.mapInArrow(_count, "lang string, value long, n long").groupBy("lang", "value").agg(F.sum("n").alias("n")).checkpoint(),
        "lang", MAX_STRINGS)
    names = sorted(strings["lang"].unique())
    tries = [Trie(part["string"].to_numpy(np.int64).view(np.uint64), part["n"].to_numpy())
             for _, part in sorted(strings.groupby("lang"), key=lambda x: x[0])]
    rows = docs.select(F.col(id_column).alias("doc_id"), (~learns).alias("held_out"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double"
    if not names:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = share(docs.sparkSession, (np.array(names, object), Scorer(tries)))

    def predict(batches):
        names, scorer = model.value
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch, "text"):
                score = scorer.score(data, offsets)
                letter = batch.column("has_letter").slice(first, last - first).to_numpy(zero_copy_only=False)
                best = score.argmax(axis=1)
                share = 1 / np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -700)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first), batch.column("held_out").slice(first, last - first),
                    pa.array(np.where(letter, names[best], UNKNOWN), pa.string()), pa.array(np.where(letter, share, 0.0)),
                ], ["doc_id", "held_out", "lang_pred", "score"])

    return rows.mapInArrow(predict, kind)


def _count(batches):
    for batch in batches:
        for name in pc.unique(batch.column("lang")):
            part = batch.filter(pc.equal(batch.column("lang"), name))
            for value, n in counted(training_strings(data, offsets) for _, _, data, offsets in text_blocks(part, "text")):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(n)), pa.array(value.view(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "value", "n"])
