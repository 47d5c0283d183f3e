"""Near-duplicate documents by word shingles: SetSketch registers, banding, joint estimation, exact check.

The sketch of a shingle set has ``REGISTERS`` values.  Each is the largest of exponentially spaced,
truncated levels over the set, so the sketch of a union is the register-wise maximum, and two sketches
agree in a register about as often as the sets are similar.

1. Every document gets its sketch; documents with equal sets form a class, which goes on as one row.
2. Four registers make a band.  Classes that agree in a whole band share a bucket, and every bucket
   sends its members to its hub, the member that shares the most buckets.  Nothing lists pairs.
3. In each hub's group the likelihood of the registers, given both set sizes, estimates similarities.
   Members without a plausible partner leave.
4. The others are compared on their full sets.  A group beyond one block is split: every member is
   compared with the hub and its own block; then, as one minus similarity is a metric, only blocks of
   members at compatible distances from the hub still meet, and members linked to the hub need no
   comparison with each other.

The chance to miss a pair at similarity 0.85 is below 1e-5, at 0.8 below 3e-4, and falls fast above.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.blocks import mix, shingles, text_blocks, words
from loam.operators.components import connected_components

REGISTERS, BAND = 64, 4
#: Spacing of the levels, rate of the exponential variables, and the highest level of a register.
SPACING, RATE, TOP = 1.001, 20.0, 65535
#: A block of a group holds about so many shingles (documents count as 200 at least).
BLOCK_SHINGLES = 400_000
#: Natural logarithm of the likelihood ratio beyond which a similarity counts as impossible.
IMPLAUSIBLE = 12.5

_FACTORS = np.random.default_rng(7).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap in at least ``percent`` of their union.

    Returns one row per input row: doc_id, n_shingles (size of its set), component_id (smallest id
    reachable by links, its own included) and kept (whether it is that document).  Texts are compared
    with A-Z lower-cased; one with fewer words than a shingle counts as one shingle.  Null or blank
    texts have no shingles and link with nothing, nor do rows without an id, whose component is null.
    Ids are meant to be unique; rows that repeat one are each judged by their own text.  Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketched = rows.mapInArrow(
        partial(_sketch_batches, size=words_per_shingle),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")).checkpoint()
    links = _class_links(rows, classes, words_per_shingle, percent)
    found = connected_components(links)
    component = classes.select(*same_set, "class_id").join(
        found, F.col("class_id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "class_id").alias("component"))
    return sketched.join(component, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _sketch_batches(batches, size: int):
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch, "text"):
            sets, bounds = shingles(*words(data, offsets), size)
            registers = sketch(sets, bounds)
            plain, mixed = np.zeros((2, len(sets) + 1), np.uint64)
            np.cumsum(sets, out=plain[1:])
            np.cumsum(mix(sets ^ np.uint64(0x5DEECE66D)), out=mixed[1:])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, last - first),
                pa.array(np.diff(bounds)),
                pa.array((plain[bounds[1:]] - plain[bounds[:-1]]).view(np.int64)),
                pa.array((mixed[bounds[1:]] - mixed[bounds[:-1]]).view(np.int64)),
                _lists(registers.view(np.int64).ravel(), np.arange(last - first + 1) * (REGISTERS // BAND)),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def sketch(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers (rows x REGISTERS, uint16) of shingle sets that lie one after the other; an empty set has zeros."""
    full = np.flatnonzero(np.diff(bounds))
    registers = np.zeros((len(bounds) - 1, REGISTERS), np.uint16)
    if len(full):
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(sets * factor, bounds[full])
            # The smallest of exponential variables is that of the smallest uniform ones.
            value = -np.log1p(-((least >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / RATE
            registers[full, k] = np.clip(np.floor(1 - np.log(value) / np.log(SPACING)), 0, TOP)
    return registers


def joint_similarity(more: np.ndarray, fewer: np.ndarray, equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
                     least: float) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest similarity of two sets of known sizes, and by how much the likelihood of ``least`` falls short.

    ``more``, ``fewer`` and ``equal`` count the registers in which the first sketch is larger, smaller
    and equal.  With levels this close, their chances are u - v*J, v - u*J and J, where u and v are the
    shares of the sizes; the likelihood of J then peaks at a root of a quadratic equation.
    """
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    a = u * v * (more + fewer + equal)
    b = equal * (u * u + v * v) + more * v * v + fewer * u * u
    likeliest = (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)

    def likelihood(j):
        return (more * np.log(np.maximum(u - v * j, 1e-9)) + fewer * np.log(np.maximum(v - u * j, 1e-9))
                + equal * np.log(np.maximum(j, 1e-9)))

    possible = np.minimum(least, np.minimum(u, v) / np.maximum(u, v))
    return likeliest, np.where(likeliest >= least, 0, likelihood(likeliest) - likelihood(possible))


def _class_links(rows: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all classes which links above the threshold connect."""
    bucket = ["band", "registers"]
    in_bands = classes.select("class_id", F.posexplode("bands").alias(*bucket))
    members = in_bands.join(in_bands.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1"), bucket)
    members = members.join(members.groupBy("class_id").agg(F.sum("n").alias("company")), "class_id").checkpoint()
    hubs = members.groupBy(*bucket).agg(F.max(F.struct("company", (-F.col("class_id")).alias("id"))).alias("hub"))
    groups = members.join(hubs, bucket).select((-F.col("hub.id")).alias("hub"), "class_id").distinct()
    plausible = _in_blocks(groups.join(classes, "class_id")).groupBy("hub", "block").applyInArrow(
        _grouped(_plausible_members, percent), "hub long, class_id long").where("hub <> class_id").distinct()
    plausible = plausible.union(plausible.select("hub", F.col("hub").alias("class_id")).distinct()).checkpoint()
    wanted = plausible.select(F.col("class_id").alias("doc_id")).distinct()
    sets = rows.where("doc_id is not null").join(wanted, "doc_id").mapInArrow(
        partial(_shingle_batches, size=size), "class_id long, n_shingles long, shingles array<long>")
    full = plausible.join(sets, "class_id").checkpoint()
    kind = "hub long, a long, b long, distance double, blocks int"
    near = _in_blocks(full).groupBy("hub", "block").applyInArrow(_grouped(_compare, percent), kind).checkpoint()
    # What is left of groups of several blocks: cells of members at like distances from the hub.
    width = 1 - percent / 100
    apart = near.where("blocks > 1").select("hub", F.col("a").alias("class_id"), F.floor(F.col("distance") / width).alias("ring")).join(
        full, ["hub", "class_id"])
    cells = _in_blocks(apart, "hub", "ring")
    others = cells.select("hub", F.col("ring").alias("ring_2"), F.col("block").alias("block_2")).distinct()
    own, other = F.struct("ring", "block"), F.struct(F.col("ring_2").alias("ring"), F.col("block_2").alias("block"))
    met = cells.join(others, "hub").where("abs(ring - ring_2) <= 1 and ring + ring_2 > 0").withColumns(
        {"first_cell": F.least(own, other), "second_cell": F.greatest(own, other), "blocks": F.lit(1)})
    far = met.groupBy("hub", "first_cell", "second_cell").applyInArrow(_grouped(_compare, percent), kind)
    return near.union(far).where("a <> b").select("a", "b")


def _in_blocks(groups: DataFrame, *by: str) -> DataFrame:
    """Deal each group's rows out to as many blocks as its size asks for; the hub's own row goes to every block."""
    by = by or ("hub",)
    weight = F.sum(F.greatest("n_shingles", F.lit(200)))
    sized = groups.groupBy(*by).agg(F.ceil(weight / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("class_id"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    return groups.join(sized, list(by)).withColumn(
        "block", F.explode(F.when(F.col("hub") == F.col("class_id"), every).otherwise(own) if by == ("hub",) else own))


def _shingle_batches(batches, size: int):
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch, "text"):
            sets, bounds = shingles(*words(data, offsets), size)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, last - first), pa.array(np.diff(bounds)), _lists(sets.view(np.int64), bounds),
            ], ["class_id", "n_shingles", "shingles"])


def _grouped(work, percent: int):
    def run(group: pa.Table) -> pa.Table:
        return work(group, percent)
    return run


def _plausible_members(group: pa.Table, percent: int) -> pa.Table:
    """The members that have a partner whose similarity may reach the threshold."""
    group = group.combine_chunks()
    sizes = group["n_shingles"].to_numpy()
    registers = pa.concat_arrays(group["bands"].chunks).flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS)
    stays = np.zeros(len(sizes), bool)
    step = max(1, 2**22 // (REGISTERS * len(sizes)))
    for first in range(0, len(sizes), step):
        part = registers[first : first + step, None]
        equal = (part == registers).sum(axis=2)
        equal[np.arange(len(part)), first + np.arange(len(part))] = 0
        a, b = np.nonzero(equal >= REGISTERS * percent / 100 / 2)
        if len(a):
            equal, a = equal[a, b], a + first
            more = (registers[a] > registers[b]).sum(axis=1)
            _, short = joint_similarity(more, REGISTERS - equal - more, equal, sizes[a], sizes[b], percent / 100)
            stays[a[short < IMPLAUSIBLE]] = True
    return group.select(["hub", "class_id"]).filter(pa.array(stays))


def _compare(group: pa.Table, percent: int) -> pa.Table:
    """Compare all rows of a group on their full sets; each row gets one link, to the smallest row it reaches here."""
    ids, at = np.unique(group["class_id"].to_numpy(), return_index=True)
    group = group.take(pa.array(at)).combine_chunks()
    hub = group["hub"][0].as_py()
    lists = pa.concat_arrays(group["shingles"].chunks)
    sizes = np.diff(lists.offsets.to_numpy())
    _, where, copies = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), sizes)
    shared = copies[where] > 1
    row, where = row[shared], (np.cumsum(copies > 1) - 1)[where[shared]]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(where, kind="stable")
    row, where = row[order], where[order]
    width = 4096
    for first in range(0, int(where[-1]) + 1 if len(where) else 0, width):
        a, b = np.searchsorted(where, [first, first + width])
        present = np.zeros((len(ids), width), np.float32)
        present[row[a:b], where[a:b] - first] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes - common
    linked = 100 * common.astype(np.int64) >= percent * union.astype(np.int64)
    np.fill_diagonal(linked, True)
    least = np.arange(len(ids))
    while True:
        best = np.where(linked, least, len(ids)).min(axis=1)
        best = np.minimum(best, best[best])
        if (best == least).all():
            break
        least = best
    place = np.flatnonzero(ids == hub)
    distance = 1 - common[place[0]] / union[place[0]] if len(place) else np.ones(len(ids))
    return pa.table({
        "hub": np.full(len(ids), hub), "a": ids, "b": ids[least], "distance": distance.astype(float),
        "blocks": group["blocks"].cast(pa.int32()).to_numpy()})
