"""Hard negatives by exact inner-product search in a cover tree.

A further component, the root of what a vector's squared length lacks to the largest one, makes all candidates
equally long.  The nearer a candidate then lies to an anchor, the larger their inner product, so covering
radii bound it.  The upper nodes of the tree are candidates chosen by a hash; every other candidate belongs to
the nearest of them.  Anchors meet those points first, which gives each a score to beat, and go on only to nodes
whose bounds reach it and the window of scores they look for.  Inside a node, farthest-first centres make
the next level.  Anchors descend to them best bound first and compare the leaves exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.llm.centroids import matrix
from loam.operators.daily import spread

#: Upper nodes: one for so many candidates, and no more than that; they are sent to all tasks.
CANDIDATES_A_POINT, MOST_POINTS = 256, 1024
#: Candidates and anchors that a task compares; a larger node is split.
BLOCK_ROWS = ANCHOR_ROWS = 1 << 14
_ANY = 1 << 62
FOUND = "query long, found_id long, score long"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and positive, the rows of other labels that are almost as similar to the anchor as the positive.

    ``anchors`` tells which rows are anchors.  Components become whole numbers, floor(scale * x), and a score is the inner
    product with the anchor.  An anchor's positives are its best ``positives`` other rows of the same label, and
    a positive's negatives the best ``negatives`` rows of other labels with a score from ``percent`` % of the
    positive's up to all of it.  Higher scores come first, then smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.  Rows with a
    null id, label or vector, or with a null or non-finite component take no part; vectors of different lengths never meet.
    Repeated rows count as often as they occur, but no row of an anchor's own id is its positive.  Positives with a
    negative score have no negatives.  An empty table gives an empty result.
    """
    parts = F.col(vector_column).cast("array<double>")
    whole = (F.size(parts) > 0) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(whole, F.lit(False)) & F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("string").alias("label"),
        F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    found = None
    for (size,) in rows.select(F.size("vector")).distinct().collect():
        here = _of_one_length(rows.where(F.size("vector") == size), positives, negatives, percent)
        found = here if found is None else found.union(here)
    return found if found is not None else vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _of_one_length(rows: DataFrame, positives: int, negatives: int, percent: int) -> DataFrame:
    tree = CoverTree(rows)
    asked = rows.where("anchor").select(F.col("vec_id").alias("own"), "label", "vector").withColumn(
        "query", F.monotonically_increasing_id()).checkpoint()
    near = tree.search(asked.withColumns({"same": F.lit(True), "low": F.lit(-_ANY), "high": F.lit(_ANY)}), positives)
    # The smallest whole score that is at least ``percent`` % of the positive's.
    pairs = near.where("score >= 0").withColumnsRenamed({"query": "anchor", "found_id": "positive_id", "score": "high"}).join(
        asked.withColumnRenamed("query", "anchor"), "anchor").withColumns({
            "low": F.expr(f"(high * {percent} + 99) div 100"), "same": F.lit(False), "query": F.monotonically_increasing_id()}).checkpoint()
    hard = tree.search(pairs, negatives)
    return hard.join(pairs.select("query", "own", "positive_id", "high"), "query").select(
        F.col("own").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))


class CoverTree:
    """Candidates (vec_id, label, vector) of one length under points that cover them within known radii."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
        number, self.longest = rows.agg(F.count("*"), F.max(square)).first()
        points = rows.orderBy(F.xxhash64(F.lit("cover"), "vec_id"), "vec_id").limit(
            min(MOST_POINTS, number // CANDIDATES_A_POINT + 1)).select("vec_id", "label", "vector").collect()
        self.points = np.array([row["vector"] for row in points], np.int64)
        self.ids, self.labels = np.array([row["vec_id"] for row in points]), np.array([row["label"] for row in points], object)
        longest, centres = self.longest, self.points

        def place(batches):
            for batch in batches:
                if len(batch):
                    apart = distances(matrix(batch.column("vector")), centres, longest)
                    nearest = apart.argmin(axis=1)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(apart[np.arange(len(apart)), nearest])],
                                                     [*batch.schema.names, "node", "apart"])

        placed = rows.select("vec_id", "label", "vector").mapInArrow(
            place, "vec_id long, label string, vector array<long>, node long, apart double").checkpoint()
        self.radius, self.blocks = np.zeros(len(points)), np.zeros(len(points), np.int64)
        for node, radius, members in placed.groupBy("node").agg(F.max("apart"), F.count("*")).collect():
            self.radius[node], self.blocks[node] = radius, members // BLOCK_ROWS + 1
        # A node's members are dealt to its blocks, which are numbered through all nodes.
        self.first = np.cumsum(self.blocks) - self.blocks
        sizes = self.spark.createDataFrame(list(zip(range(len(points)), self.first.tolist(), self.blocks.tolist())), "node long, first long, blocks long")
        self.members = placed.join(F.broadcast(sizes), "node").select(
            "vec_id", "label", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id", "vector"), "blocks")).alias("block"))

    def search(self, queries: DataFrame, most: int) -> DataFrame:
        """The best ``most`` candidates of each query: query, rank, found_id, score.

        A query has a vector, its own id, a label which candidates must share (``same``) or not, and the
        lowest and highest score that count.
        """
        columns = ["query", "own", "label", "same", "low", "high", "vector"]
        queries = spread(queries.select(*columns), "query")  # small rows, of which many are made below
        routed = queries.mapInArrow(self._route(most), queries.withColumns({"least": F.lit(0).cast("long"), "block": F.lit(0).cast("long")}).schema)
        parts = queries.count() // ANCHOR_ROWS + 1
        routed = routed.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)))
        members = self.members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        longest = self.longest

        def descend(asked: pa.Table, candidates: pa.Table) -> pa.Table:
            return _descend(asked.combine_chunks(), candidates.combine_chunks(), most, longest)

        found = routed.groupBy("block", "part").cogroup(members.groupBy("block", "part")).applyInArrow(descend, FOUND)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query", "rank", "found_id", "score")

    def _route(self, most: int):
        """A function for tasks that repeats each query for every block it must visit, with the score to reach there."""
        points, ids, labels, radius, blocks, first, longest = (
            self.points, self.ids, self.labels, self.radius, self.blocks, self.first, self.longest)

        def route(batches):
            for whole in batches:
                for start in range(0, len(whole), 1000):
                    batch = whole.slice(start, 1000)
                    asked = Queries(batch)
                    score = products(asked.vectors, points)
                    counts = np.where(asked.fits(score, ids, labels), score, -_ANY)
                    least = np.maximum(np.sort(counts, axis=1)[:, -most] if len(points) >= most else -_ANY, asked.low)
                    lower, upper = bounds(asked.vectors, points, radius, longest)
                    row, node = np.nonzero((upper >= least[:, None]) & (lower <= asked.high[:, None]) & (blocks > 0))
                    row, node = np.repeat(row, blocks[node]), np.repeat(node, blocks[node])
                    fresh = np.concatenate([[True], (row[1:] != row[:-1]) | (node[1:] != node[:-1])])[: len(row)]
                    begin = np.maximum.accumulate(np.where(fresh, np.arange(len(row)), 0))
                    for some in np.array_split(np.arange(len(row)), len(row) // 5000 + 1):
                        yield pa.RecordBatch.from_arrays(
                            [*batch.take(pa.array(row[some])).columns, pa.array(least[row[some]]),
                             pa.array(first[node[some]] + some - begin[some])], [*batch.schema.names, "least", "block"])

        return route


class Queries:
    """The columns of queries as arrays, and which candidates fit them."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        column = {name: rows.column(name) for name in rows.schema.names}
        self.vectors = matrix(column["vector"])
        self.query, self.own, self.low, self.high = (column[x].to_numpy() for x in ("query", "own", "low", "high"))
        self.same = np.array(column["same"].to_pylist(), bool)
        self.label = np.array(column["label"].to_pylist(), object)

    def fits(self, score: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows=slice(None)) -> np.ndarray:
        """Whether each candidate (columns) counts for each query (rows)."""
        return (((self.label[rows, None] == labels) == self.same[rows, None]) & (self.own[rows, None] != ids)
                & (score >= self.low[rows, None]) & (score <= self.high[rows, None]))


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers (rows of x by rows of y); in floating point where that is exact too."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0))
    kind = np.float64 if x.shape[1] * largest < 2**53 else np.int64
    return (x.astype(kind) @ y.astype(kind).T).astype(np.int64)


def distances(x: np.ndarray, y: np.ndarray, longest: int) -> np.ndarray:
    """Distances of candidates after each got the component that makes its squared length ``longest``."""
    rest = [np.sqrt(np.maximum(longest - (z.astype(float) ** 2).sum(axis=1), 0)) for z in (x, y)]
    return np.sqrt(np.maximum(2 * (longest - products(x, y) - rest[0][:, None] * rest[1]), 0))


def bounds(queries: np.ndarray, centres: np.ndarray, radius: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each query with anything within ``radius`` of each centre."""
    both = (queries.astype(float) ** 2).sum(axis=1, keepdims=True) + longest
    apart = np.sqrt(np.maximum(both - 2 * products(queries, centres), 0))
    slack = 1e-6 * (both + 1)  # for rounding
    return (both - (apart + radius) ** 2) / 2 - slack, (both - np.maximum(apart - radius, 0) ** 2) / 2 + slack


def cover(vectors: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Farthest-first centres (places of about the root of all vectors), their radii, and each vector's centre."""
    centres, apart, own = [], np.full(len(vectors), np.inf), np.zeros(len(vectors), np.int64)
    while len(centres) ** 2 < len(vectors) and apart.max() > 0:
        centres.append(int(apart.argmax()))
        new = distances(vectors, vectors[centres[-1:]], longest)[:, 0]
        new[centres[-1]] = 0
        own[new < apart] = len(centres) - 1
        apart = np.minimum(apart, new)
    radius = np.zeros(len(centres))
    np.maximum.at(radius, own, apart)
    return np.array(centres), radius, own


def _descend(asked: pa.Table, candidates: pa.Table, most: int, longest: int) -> pa.Table:
    """Best-first search of the candidates of one block for many queries at once; up to ``most`` results each."""
    names = ["query", "found_id", "score"]
    if not len(asked) or not len(candidates):
        return pa.table([pa.array([], pa.int64())] * 3, names)
    queries, vectors = Queries(asked), matrix(candidates["vector"])
    ids, labels = candidates["vec_id"].to_numpy(), np.array(candidates["label"].to_pylist(), object)
    centres, radius, own = cover(vectors, longest)
    members = np.split(np.argsort(own, kind="stable"), np.cumsum(np.bincount(own, minlength=len(centres)))[:-1])
    lower, upper = bounds(queries.vectors, vectors[centres], radius, longest)
    upper[lower > queries.high[:, None]] = -np.inf
    order = np.argsort(-upper, axis=1)
    least = asked["least"].to_numpy().copy()
    best, best_id = np.full((len(asked), most), -_ANY), np.full((len(asked), most), _ANY)
    going = np.arange(len(asked))
    for turn in range(len(centres)):
        node = order[going, turn]
        reaches = upper[going, node] >= np.maximum(least, best[:, -1])[going]
        going, node = going[reaches], node[reaches]
        for k in np.unique(node):
            rows, inside = going[node == k], members[k]
            score = products(queries.vectors[rows], vectors[inside])
            score = np.where(queries.fits(score, ids[inside], labels[inside], rows), score, -_ANY)
            both = np.concatenate([best[rows], score], axis=1)
            both_ids = np.concatenate([best_id[rows], np.where(score > -_ANY, ids[inside], _ANY)], axis=1)
            first = np.lexsort((both_ids, -both), axis=1)[:, :most]
            best[rows], best_id[rows] = np.take_along_axis(both, first, 1), np.take_along_axis(both_ids, first, 1)
    row, place = np.nonzero(best > -_ANY)
    return pa.table([pa.array(queries.query[row]), pa.array(best_id[row, place]), pa.array(best[row, place])], names)
