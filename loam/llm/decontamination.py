"""Find benchmark items in documents, reworded ones included, by latent semantic retrieval.

Benchmark items are cut into passages with TF-IDF weights, and a randomised singular value decomposition,
computed over the distributed passages, gives their latent space.  All documents are read in overlapping
windows.  A window goes on only if the terms it shares with the benchmark carry enough of its weight: the
cosine with any passage is at most the root of that share, so nothing is lost.  It is then projected and
compared with all passages.  Candidates are verified on the words themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.blocks import HashIndex, share, text_blocks, words

WINDOW, STEP = 32, 16
#: Dimensions of the latent space, and buckets of words whose document frequencies are counted together.
RANK, BUCKETS = 256, 1 << 17
#: A window at this share of the cosine that a fully contained passage would reach is a candidate.
CANDIDATE = 0.6
#: Share of an item's words that a document must have in order; the smaller one if it also has the answer.
COMMON, COMMON_WITH_ANSWER = 0.75, 0.55
#: Benchmark words that tasks hold at a time; a larger benchmark is searched in parts.
PART_WORDS = 1_000_000
#: Passages that make up a task of the decomposition.
PART_PASSAGES = 4000


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Return (doc_id, item_id, cosine, common) for every document and benchmark item that it contains.

    ``common`` is the largest share of the item's words that the document has in the same order within a
    stretch of about the item's length.  It must be COMMON, or COMMON_WITH_ANSWER if the stretch also holds
    the item's answer: the words after its last question mark, or else its last fifth, one after the other.
    A-Z counts as a-z.  Null and blank texts match nothing; an empty benchmark gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text")).where(
        "text is not null").distinct()
    kind = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in (rows.schema["doc_id"], items.schema["item_id"]))
    schema = f"{kind}, cosine double, common double"
    n_words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0]
    if not n_words:
        return docs.sparkSession.createDataFrame([], schema)
    counts = rows.select("text").mapInArrow(_document_frequencies, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    n = np.zeros(BUCKETS + 1)
    n[counts["bucket"]] = counts["n"]  # the last place holds the number of documents
    rarity = np.log((1 + n[-1]) / (1 + n[:-1])) + 0.05
    parts = -(-n_words // PART_WORDS)
    found = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        here = _search(rows, some, rarity, schema)
        found = here if found is None else found.union(here)
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def _document_frequencies(batches):
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch, "text"):
            codes, bounds = words(data, offsets)
            row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
            keys = np.sort(row * np.uint64(BUCKETS) | codes % np.uint64(BUCKETS))
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            total[:-1] += np.bincount((keys[new] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
            total[-1] += len(bounds) - 1
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the overlapping windows of each row; a row with few words has one, with none has none."""
    n = np.diff(bounds)
    number = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STEP), 0) + 1, 0)
    row = np.repeat(np.arange(len(n)), number)
    start = bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)) * STEP
    return row, start, np.minimum(start + WINDOW, bounds[row + 1])


def latent_basis(passages: DataFrame, terms: int, rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """Right singular vectors (terms x rank) of distributed sparse rows (places array<int>, weights array<double>).

    Each round multiplies a random start by the matrix and its transpose, a partial product a task, and
    makes the columns orthogonal again.  Only terms x rank numbers reach the driver.
    """
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((terms, min(rank, terms))))[0]
    for _ in range(rounds):
        def product(batches, basis=basis):
            total = np.zeros_like(basis)
            for batch in batches:
                bounds, places = batch.column("places").offsets.to_numpy(), batch.column("places").values.to_numpy()
                weights = batch.column("weights").values.to_numpy()
                for a, b in zip(bounds[:-1], bounds[1:]):
                    total[places[a:b]] += np.outer(weights[a:b], weights[a:b] @ basis[places[a:b]])
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(total[some]), pa.list_(pa.float64()))], ["term", "row"])

        total = np.zeros_like(basis)
        parts = passages.mapInArrow(product, "term long, row array<double>").toPandas()
        np.add.at(total, parts["term"].to_numpy(), np.stack(parts["row"]))
        basis = np.linalg.qr(total)[0]
    return basis


def _search(rows: DataFrame, items: DataFrame, rarity: np.ndarray, schema: str) -> DataFrame:
    table = items.toPandas()
    texts = pa.RecordBatch.from_pydict({"text": table["text"].tolist()})
    blocks = [words(data, offsets) for _, _, data, offsets in text_blocks(texts, "text")]
    item_words = [codes[a:b] for codes, bounds in blocks for a, b in zip(bounds[:-1], bounds[1:])]
    codes, bounds = np.concatenate(item_words), np.concatenate([[0], np.cumsum([len(x) for x in item_words])])
    if not len(codes):
        return rows.sparkSession.createDataFrame([], schema)
    terms, place = np.unique(codes, return_inverse=True)
    item, start, end = _windows(bounds)
    sparse = []
    for a, b in zip(start, end):
        places, n = np.unique(place[a:b], return_counts=True)
        weights = n * rarity[(terms[places] % np.uint64(BUCKETS)).astype(int)]
        sparse.append((places.astype(np.int32), weights / np.sqrt((weights**2).sum())))
    passages = rows.sparkSession.createDataFrame(pd.DataFrame({
        "places": [p.tolist() for p, _ in sparse], "weights": [w.tolist() for _, w in sparse]}), "places array<int>, weights array<double>")
    basis = latent_basis(passages.repartition(1 + len(sparse) // PART_PASSAGES), len(terms))
    latent = np.stack([w @ basis[p] for p, w in sparse]).astype(np.float32)
    latent /= np.maximum(np.sqrt((latent**2).sum(axis=1, keepdims=True)), 1e-9)
    # Windows add up a row for each of their words: its weight is in the row, and words unknown here have the last one.
    weighted = np.append(basis * rarity[(terms % np.uint64(BUCKETS)).astype(int), None], np.zeros((1, basis.shape[1])), axis=0)
    # What share of a window's weight a contained passage makes up: all but the words around a short one.
    least = (CANDIDATE * np.sqrt(np.minimum(end - start, WINDOW - STEP / 2) / WINDOW)).astype(np.float32)
    shared = share(rows.sparkSession, (
        HashIndex(terms), rarity.astype(np.float32), weighted.astype(np.float32), latent, least, item,
        item_words, [_answer(text, len(x)) for text, x in zip(table["text"], item_words)], table["item_id"].tolist()))
    item_type = pa.Schema.from_pandas(table[["item_id"]], preserve_index=False).field(0).type

    def search(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for first, _, data, offsets in text_blocks(batch, "text"):
                found = _search_block(*words(data, offsets), *shared.value[:-1])
                if found:
                    row, item, cosine, common = zip(*found)
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(np.array(row) + first)), pa.array([shared.value[-1][i] for i in item], item_type),
                        pa.array(cosine, pa.float64()), pa.array(common, pa.float64())], ["doc_id", "item_id", "cosine", "common"])

    return rows.mapInArrow(search, schema)


def _answer(text: str, n: int) -> int:
    """Number of words of an item's answer."""
    return len(text.rsplit("?", 1)[1].split()) if "?" in text and text.rsplit("?", 1)[1].strip() else max(1, n // 5)


def _most_cosine(place: np.ndarray, weight: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """No window has a larger cosine than this with any passage: the root of the known terms' share of its squared length.

    A term that occurs n times adds n * n times its squared weight: one for each occurrence and two for
    each pair.  Known terms count with all pairs less than a window apart, unknown ones without pairs.
    """
    pairs = np.zeros(len(place))
    for apart in range(1, min(WINDOW, len(place))):
        pairs[apart:] += place[apart:] == place[:-apart]
    squares = weight.astype(float) ** 2
    known = np.concatenate([[0], np.cumsum(np.where(place >= 0, squares * (1 + 2 * pairs), 0))])
    unknown = np.concatenate([[0], np.cumsum(np.where(place < 0, squares, 0))])
    known, unknown = known[end] - known[start], unknown[end] - unknown[start]
    return np.sqrt(known / np.maximum(known + unknown, 1e-12)) + 1e-6


def _search_block(codes, bounds, index, rarity, basis, latent, least, item, item_words, answers):
    place = index.find(codes)
    weight = rarity[(codes % np.uint64(BUCKETS)).astype(np.int64)]
    square = np.concatenate([[0], np.cumsum(weight.astype(float) ** 2)])
    row, start, end = _windows(bounds)
    some = np.flatnonzero(_most_cosine(place, weight, start, end) >= least.min())
    candidates: dict[tuple[int, int], tuple[float, list[int]]] = {}
    for part in np.array_split(some, len(some) // 1000 + 1):
        a, b = start[part], end[part]
        at = a[:, None] + np.arange(WINDOW)
        terms = np.where(at < b[:, None], place[np.minimum(at, len(codes) - 1)], -1)  # the last row of the basis is zero
        products = basis[terms].sum(axis=1) @ latent.T
        # As if no word were repeated, which makes the cosine too large if anything; few windows are left for the exact one.
        near = (products >= least * np.sqrt(square[b] - square[a]).astype(np.float32)[:, None] * 0.9999).any(axis=1)
        for k in np.flatnonzero(near):
            _, first, n = np.unique(codes[a[k] : b[k]], return_index=True, return_counts=True)
            cosine = products[k] / max(float(np.sqrt(((weight[a[k] : b[k]][first] * n) ** 2).sum())), 1e-9)
            for passage in np.flatnonzero(cosine >= least):
                best, places = candidates.setdefault((int(row[part[k]]), int(item[passage])), (0.0, []))
                places.append(int(a[k]))
                candidates[int(row[part[k]]), int(item[passage])] = max(best, float(cosine[passage])), places
    found = []
    for (r, i), (cosine, places) in candidates.items():
        common = max(_common_share(codes[bounds[r] : bounds[r + 1]], a - bounds[r], item_words[i], answers[i]) for a in places)
        if common:
            found.append((r, i, cosine, common))
    return found


def _common_share(text: np.ndarray, start: int, wanted: np.ndarray, answer: int) -> float:
    """Share of an item's words that the text has in order around a window, or 0 if that is too little."""
    n = len(wanted)
    low = max(0, start - n)
    near = text[low : start + WINDOW + n]
    # Where the item would begin if its words stood where the text has them; the most frequent place wins.
    order = np.argsort(wanted, kind="stable")
    at = np.minimum(np.searchsorted(wanted[order], near), n - 1)
    hits = np.flatnonzero(wanted[order][at] == near)
    if not len(hits):
        return 0.0
    begin = hits - order[at[hits]] + n
    votes = np.convolve(np.bincount(begin, minlength=len(near) + n), np.ones(max(3, n // 8)), "same")
    begin, slack = int(votes.argmax()) - n, 2 + n // 5
    near = near[max(0, begin - slack) : max(0, begin + n + slack)]
    share = longest_common_subsequence(wanted, near) / n
    end = wanted[n - answer :]
    answered = len(near) >= answer and (np.lib.stride_tricks.sliding_window_view(near, answer) == end).all(axis=1).any()
    return share if share >= (COMMON_WITH_ANSWER if answered else COMMON) else 0.0


def longest_common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with a row of the table held as the bits of one number."""
    where: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        match = row & where.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()
