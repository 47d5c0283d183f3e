"""Centroid clustering in exact whole numbers, with bounds that tell which vectors need another look.

After a full first assignment every vector has a gap: how much farther its second nearest centroid lies than
its own.  As long as the centroids have drifted by less than that since, its cluster cannot change.  So each
vector is kept with the drift at which its gap expires, and each cluster's vectors form a heap by that
figure: they are written in its order, and a round reads only the heads of the heaps, which Parquet's
statistics find without reading the rest.  Popped vectors are compared with all centroids again and
written anew.  The sums of the clusters change by the moved vectors alone.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.session import scratch_path

MEMBERS = "vec_id long, vector array<long>, was int, cluster int, expires double, round int"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimension: int = 64, scale: int = 64,
                    seed: str = "1", id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster the vectors of ``dimension`` finite components, each turned into the whole number floor(scale * x).

    The first centroids are the vectors with the smallest SHA-256 of ``seed:id``, in that order.  Each round
    assigns every vector to the nearest centroid (ties: the smaller number) and moves each centroid to the
    floor of its vectors' mean; one without vectors stays.  A last assignment follows.

    Returns one row per such vector: vec_id, cluster, distance (squared, to the final centroid),
    cluster_inertia and inertia (distances summed over the cluster and over all) and centroid_sha256 (of the
    final centroid's components, joined by commas).  Vectors that are null, of another length, or hold null
    or non-finite components have no row.  Repeated rows count as often as they occur; a row without id is
    assigned but never a first centroid.  An empty table gives an empty result, and fewer vectors than
    ``clusters`` give as many clusters as there are vectors.  Components must stay below 2^27 in whole numbers.
    """
    spark = vectors.sparkSession
    parts = F.col(vector_column).cast("array<double>")
    whole = (F.size(parts) == dimension) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(whole, F.lit(False))).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"))
    name = F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary")
    first = rows.where("vec_id is not null").orderBy(F.sha2(name, 256), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([row["vector"] for row in first], np.int64)
    folder = scratch_path(spark, "clusters")
    drift = np.zeros(len(centroids))
    sums = np.zeros((len(centroids), dimension + 1), np.int64)  # the last column counts the vectors
    due = rows.withColumn("cluster", F.lit(None).cast("int"))
    for turn in range(rounds + 1):
        _assign(due, centroids, drift, turn).write.parquet(f"{folder}/round-{turn}")
        if turn == rounds:
            break
        for cluster, place, total in _changes(spark.read.parquet(f"{folder}/round-{turn}"), len(centroids)).collect():
            sums[cluster, place] += total
        filled = sums[:, -1] > 0
        moved = centroids.copy()
        moved[filled] = sums[filled, :-1] // sums[filled, -1:]
        steps = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1))
        others = np.array([np.delete(steps, k).max(initial=0) for k in range(len(steps))])
        before, drift, centroids = drift, drift + steps + others, moved
        members = spark.read.parquet(*(f"{folder}/round-{t}" for t in range(turn + 1)))
        due = members.where(_current(before, turn) & _expired(drift)).select("vec_id", "vector", "cluster")
    members = spark.read.parquet(*(f"{folder}/round-{t}" for t in range(rounds + 1))).where(_current(drift, rounds))
    near = members.select("vec_id", "vector", "cluster").mapInArrow(
        lambda batches: _own_distances(batches, centroids), "vec_id long, cluster int, distance long").checkpoint()
    inertia = dict(near.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    figures = spark.createDataFrame([(k, inertia[k], total, digests[k]) for k in inertia],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return near.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _limit(drift: float) -> float:
    """The drift up to which gaps count as expired: a little more, for rounding."""
    return float(drift) * (1 + 1e-9) + 1e-6


def _expired(drift: np.ndarray) -> Column:
    """Heads of the heaps: members whose gap the drift of their cluster has used up."""
    return reduce(Column.__or__, [(F.col("cluster") == k) & (F.col("expires") <= _limit(d)) for k, d in enumerate(drift)])


def _current(drift: np.ndarray, last: int) -> Column:
    """Members that were not popped since they were written: those of the last round, and older ones not expired by then."""
    return (F.col("round") == last) | ~_expired(drift)


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of whole numbers as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (rows x centroids) of whole numbers; in floating point where that is exact too."""
    largest = float(max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)))
    kind = np.float64 if 4 * x.shape[1] * largest**2 < 2**53 else np.int64
    x, centroids = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(axis=1)).astype(np.int64)


def _assign(due: DataFrame, centroids: np.ndarray, drift: np.ndarray, turn: int) -> DataFrame:
    """Compare vectors with all centroids; the result lies in heap order within each partition."""
    def compare(batches):
        for batch in batches:
            if not len(batch):
                continue
            squares = squared_distances(matrix(batch.column("vector")), centroids)
            row, own = np.arange(len(squares)), squares.argmin(axis=1)
            nearest = np.sqrt(squares[row, own].astype(float))
            others = squares.astype(float)
            others[row, own] = np.inf
            expires = np.sqrt(others.min(axis=1)) - nearest + drift[own]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("vector"), batch.column("cluster"), pa.array(own.astype(np.int32)), pa.array(expires),
                pa.array(np.full(len(own), turn, np.int32))], ["vec_id", "vector", "was", "cluster", "expires", "round"])

    return due.select("vec_id", "vector", "cluster").mapInArrow(compare, MEMBERS).sortWithinPartitions("cluster", "expires")


def _changes(written: DataFrame, clusters: int) -> DataFrame:
    """What a round's moved vectors change in the sums of the clusters: (cluster, place, total), summed in the tasks first."""
    def add(batches):
        total = None
        for batch in batches:
            if not len(batch):
                continue
            x = np.column_stack([matrix(batch.column("vector")), np.ones(len(batch), np.int64)])
            total = np.zeros((clusters, x.shape[1]), np.int64) if total is None else total
            np.add.at(total, batch.column("cluster").to_numpy(), x)
            known = batch.column("was").is_valid().to_numpy(zero_copy_only=False)
            np.subtract.at(total, batch.column("was").drop_null().to_numpy(), x[known])
        if total is not None:
            cluster, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)),
                                              pa.array(total[cluster, place])], ["cluster", "place", "total"])

    moved = written.where("was is null or was <> cluster").select("vector", "was", "cluster")
    return moved.mapInArrow(add, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total"))


def _own_distances(batches, centroids: np.ndarray):
    for batch in batches:
        if len(batch):
            apart = matrix(batch.column("vector")) - centroids[batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array((apart * apart).sum(axis=1))],
                                             ["vec_id", "cluster", "distance"])
