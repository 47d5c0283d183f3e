"""Text quality without hand-made labels: heuristic labellers, their estimated accuracies, and a linear scorer.

Each labeller looks at one measure of a text and votes good, bad or not at all.  Expectation-maximisation
over the counts of vote patterns estimates how often each labeller is right, and from that how likely each
pattern means a good text.  These likelihoods are the targets of a logistic model over hashed byte triples
and the measures themselves, which then scores every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.blocks import share, text_blocks, words

#: Measures of a text, with the value up to which it speaks for the text and the one from which it speaks against it.
LABELLERS = (
    ("symbols", 0.01, 0.04),          # share of characters other than letters, digits, blanks and common punctuation
    ("marked_words", 0.05, 0.30),     # runs of such characters for each word
    ("tripled", 0.01, 0.05),          # share of characters that repeat the two before, blanks aside
    ("capitals", 0.10, 0.40),         # share of capitals among basic letters
    ("echoes", 0.03, 0.15),           # share of words equal to one of the two words before
    ("repeated_lines", 0.05, 0.30),   # share of lines that occur before in the text
    ("repeated_words", 0.50, 0.70),   # share of words that occur before among up to 500 neighbours
)
#: Texts whose posterior labels train the scorer; half of them likely good, half likely bad, if there are enough.
TRAINING_TEXTS = 4000
BUCKETS = 1 << 15
#: Expected shares of no vote, good and bad ones, on bad texts and on good texts.
EXPECTED_VOTES = np.array([[0.1, 0.6, 0.3], [0.08, 0.9, 0.02]])

_NEWLINE = np.zeros(256, bool)
_NEWLINE[[10, 13]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[33:127] = True
_SYMBOL[[*range(48, 58), *range(65, 91), *range(97, 123), *b".,;:'\"()-?"]] = False
_CAPITAL, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _share(hits: np.ndarray, bounds: np.ndarray, of: np.ndarray | None = None) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(hits)])
    n = np.diff(bounds) if of is None else _share(of, bounds) * np.diff(bounds)
    return np.diff(total[bounds]) / np.maximum(n, 1)


def _repeats(codes: np.ndarray, bounds: np.ndarray, span: int | None = None) -> np.ndarray:
    """Share of codes that occur before in their row, or in their part of ``span`` codes of it."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    part = (np.arange(len(codes)) - bounds[row]) // span if span else np.zeros(len(codes), np.int64)
    keys = codes ^ ((row * 1_000_003 + part).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(codes), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return _share(again, bounds)


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The labellers' measures of each text (rows x labellers); zeros for an empty text."""
    codes, bounds = words(data, offsets)
    lines, line_bounds = words(data, offsets, _NEWLINE)
    echo, row = np.zeros(len(codes), bool), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for back in (1, 2):
        echo[back:] |= (codes[back:] == codes[:-back]) & (row[back:] == row[:-back])
    symbol, row = _SYMBOL[data], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    run, tripled = symbol.copy(), np.zeros(len(data), bool)
    run[1:] &= ~symbol[:-1] | (row[1:] != row[:-1])
    tripled[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] > 32) & (row[2:] == row[:-2])
    return np.stack([
        _share(symbol, offsets), _share(run, offsets) * np.diff(offsets) / np.maximum(np.diff(bounds), 1),
        _share(tripled, offsets), _share(_CAPITAL[data], offsets, _LETTER[data]), _share(echo, bounds),
        _repeats(lines, line_bounds), _repeats(codes, bounds, 500)], axis=1)


def _pattern(values: np.ndarray) -> np.ndarray:
    """Votes of all labellers as one number in base three: 0 none, 1 good, 2 bad."""
    good, bad = (np.array([x[k] for x in LABELLERS]) for k in (1, 2))
    return ((values <= good) + 2 * (values >= bad)) @ 3 ** np.arange(len(LABELLERS))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for labellers that err independently.

    Returns the chance that each pattern means a good text, and for each labeller the chances of its votes
    (none, good, bad) on bad and on good texts.  It starts from EXPECTED_VOTES, which also count as half as many texts again, so that
    texts which are bad in one way only don't pass for a kind of good ones.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    prior, chance, beforehand = np.full(2, 0.5), np.repeat(EXPECTED_VOTES[:, None], len(LABELLERS), axis=1), 0.5 * counts.sum()
    for _ in range(rounds):
        logs = np.log(prior)[:, None] + np.log(chance)[:, np.arange(len(LABELLERS)), votes].sum(axis=2)
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        weight = np.stack([1 - good, good]) * counts
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = np.stack([(weight @ (votes == v) + EXPECTED_VOTES[:, v, None] * beforehand)
                           / (weight.sum(axis=1, keepdims=True) + beforehand) for v in range(3)], axis=2)
    return good, chance


def _buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hash bucket of each byte with the two after it; zeros follow the end of each text."""
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    second, third = wide[1:-1].copy(), wide[2:].copy()
    ends = offsets[1:][np.diff(offsets) > 0]
    second[ends - 1] = third[ends - 1] = 0
    third[ends[ends > 1] - 2] = 0
    triple = wide[:-2] | second << np.uint32(8) | third << np.uint32(16)
    return (triple * np.uint32(2654435761) >> np.uint32(17)).astype(np.int32)


def _train(features: list[tuple[np.ndarray, np.ndarray]], dense: np.ndarray, target: np.ndarray, steps: int = 80):
    """Logistic model by adaptive gradient steps; returns bucket weights, measure weights and the constant."""
    row = np.repeat(np.arange(len(features)), [len(x[0]) for x in features])
    column, value = (np.concatenate(x) for x in zip(*features))
    sparse, rest = np.zeros(BUCKETS), np.zeros(dense.shape[1] + 1)
    dense = np.column_stack([dense, np.ones(len(dense))])
    memory, memory_rest = np.full(BUCKETS, 1e-6), np.full(len(rest), 1e-6)
    balance = np.where(target > 0.5, 0.5 / max(target.mean(), 0.01), 0.5 / max(1 - target.mean(), 0.01)) / len(target)
    for _ in range(steps):
        score = np.bincount(row, sparse[column] * value, len(target)) + dense @ rest
        error = (target - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) * balance
        slope, slope_rest = np.bincount(column, error[row] * value, BUCKETS) - 1e-6 * sparse, error @ dense
        memory, memory_rest = memory + slope**2, memory_rest + slope_rest**2
        sparse, rest = sparse + 0.5 * slope / np.sqrt(memory), rest + 0.5 * slope_rest / np.sqrt(memory_rest)
    return sparse, rest


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, weak_quality, quality, keep) for every whole text, one row per input row.

    ``weak_quality`` is what the labellers' votes say, ``quality`` the trained scorer's probability that
    the text is good, and ``keep`` whether that is at least a half.  Null and blank texts get 0 for both.
    Accuracies come from all texts; the scorer learns from TRAINING_TEXTS different ones, chosen by a hash.
    Ids play no part: they may be null or repeated.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch, "text"):
                filled = np.diff(words(data, offsets)[1]) > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_hash").slice(first, last - first), pa.array(np.where(filled, _pattern(measures(data, offsets)), -1))],
                    ["text_hash", "pattern"])

    texts = rows.select(F.xxhash64("text").alias("text_hash"), "text")
    votes = texts.mapInArrow(measure, "text_hash long, pattern long").where("pattern >= 0").checkpoint()
    counts = votes.groupBy("pattern").count().toPandas()
    if not len(counts):
        return rows.select("doc_id", F.lit(0.0).alias("weak_quality"), F.lit(0.0).alias("quality"), F.lit(False).alias("keep"))
    good, _ = estimate_accuracies(counts["pattern"].to_numpy(), counts["count"].to_numpy(float))
    posterior = dict(zip(counts["pattern"].tolist(), good.tolist()))
    likely = F.col("pattern").isin([p for p, g in posterior.items() if g >= 0.5])
    different = votes.distinct()
    chosen = different.where(likely).orderBy("text_hash").limit(TRAINING_TEXTS // 2).union(
        different.where(~likely).orderBy("text_hash").limit(TRAINING_TEXTS // 2))

    def describe(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch, "text"):
                buckets = _buckets(data, offsets)
                found = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("pattern").slice(first, last - first), pa.array(list(measures(data, offsets)), pa.list_(pa.float64())),
                    pa.array([x for x, _ in found], pa.list_(pa.int32())),
                    pa.array([n / n.sum() for _, n in found], pa.list_(pa.float64())),
                ], ["pattern", "measures", "buckets", "shares"])

    sample = texts.join(F.broadcast(chosen), "text_hash").groupBy("text_hash").agg(
        F.first("text").alias("text"), F.first("pattern").alias("pattern")).select("text", "pattern").mapInArrow(
        describe, "pattern long, measures array<double>, buckets array<int>, shares array<double>").toPandas()
    target = sample["pattern"].map(posterior).to_numpy()
    weights = _train(list(zip(sample["buckets"], sample["shares"])), np.stack(sample["measures"]), target)
    model = share(docs.sparkSession, (posterior, *weights))

    def score(batches):
        posterior, sparse, rest = model.value
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch, "text"):
                values = measures(data, offsets)
                total = _share(sparse[_buckets(data, offsets)], offsets) + values @ rest[:-1] + rest[-1]
                filled = np.diff(words(data, offsets)[1]) > 0
                quality = np.where(filled, 1 / (1 + np.exp(-np.clip(total, -500, 500))), 0.0)
                weak = np.where(filled, [posterior.get(p, 0.5) for p in _pattern(values).tolist()], 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(weak), pa.array(quality), pa.array(quality >= 0.5)],
                    ["doc_id", "weak_quality", "quality", "keep"])

    return rows.mapInArrow(score, f"doc_id {kind}, weak_quality double, quality double, keep boolean")
