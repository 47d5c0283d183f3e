"""Clustering, packing and hard negatives against plain loops over small tables made for the test."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loam.llm.centroids import cluster_vectors
from loam.llm.hard_negatives import hard_negatives
from loam.llm.packing import cut_documents, default_ranks_path, pack_documents, place_pieces, plan_sequences

VECTORS = "vec_id long, embedding array<double>, label int, cluster string, was int"


def vector_rows(n: int, dimension: int, seed: int):
    """Made-up vectors around a few centres, with repeated ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimension))
    x = centres[rng.integers(6, size=n)] + rng.normal(size=(n, dimension)) * 0.4
    x[n // 2 : n // 2 + n // 5] = x[0]
    return [(i, x[i].tolist(), int(i * 7 % 3), "taken", i) for i in range(n)]


def odd_vectors(dimension: int):
    good = [0.5] * dimension
    return [(9001, None, 1, None, None), (9002, [*good[:-1], None], 1, None, None), (9003, [*good[:-1], float("nan")], 1, None, None),
            (9004, [*good[:-1], float("inf")], 1, None, None), (9005, [], 1, None, None)]


def clusters_by_loops(rows, clusters, rounds, scale):
    x = {i: np.floor(np.array(v) * scale).astype(int) for i, v, *_ in rows}
    ids = sorted(x)
    centroids = [x[i] for i in sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def nearest(i):
        return min((int(((x[i] - c) ** 2).sum()), k) for k, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        own = {i: nearest(i)[0] for i in ids}
        for k in range(len(centroids)):
            some = [x[i] for i in ids if own[i] == k]
            centroids[k] = np.sum(some, axis=0) // len(some) if some else centroids[k]
    return {i: nearest(i) for i in ids}, centroids


@pytest.mark.parametrize(("n", "clusters", "rounds"), [(300, 7, 4), (5, 8, 2), (40, 1, 3), (60, 5, 0)])
def test_clusters_equal_full_scans(spark, n, clusters, rounds):
    rows = vector_rows(n, 4, n)
    found = cluster_vectors(spark.createDataFrame([*rows, *odd_vectors(4)], VECTORS), clusters, rounds, dimension=4, scale=8).collect()
    want, centroids = clusters_by_loops(rows, clusters, rounds, 8)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want and len(found) == n
    for r in found:
        assert r.inertia == sum(d for _, d in want.values())
        assert r.cluster_inertia == sum(d for k, d in want.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_repeated_rows_and_of_none(spark):
    rows = vector_rows(30, 4, 1)
    table = spark.createDataFrame(rows * 2 + [(None, rows[0][1], 1, None, None)], VECTORS)
    assert cluster_vectors(table, 3, 2, dimension=4).count() == 61
    empty = cluster_vectors(spark.createDataFrame(odd_vectors(4), VECTORS), 3, 2, dimension=4)
    assert empty.count() == 0 and "centroid_sha256" in empty.columns


def negatives_by_loops(rows, anchors, positives, negatives, scale):
    x = {i: np.floor(np.array(v) * scale).astype(int) for i, v, *_ in rows}
    label = {i: r[0] for i, _, *r in rows}
    out = set()
    for a in anchors:
        ranked = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for high, p in [s for s in ranked if label[s[1]] == label[a]][:positives]:
            fitting = [(s, i) for s, i in ranked if label[i] != label[a] and 80 * -high <= 100 * -s <= 100 * -high]
            out |= {(a, p, k + 1, i, -high, -s) for k, (s, i) in enumerate(fitting[:negatives])}
    return out


@pytest.mark.parametrize("n", [900, 12])
def test_hard_negatives_equal_full_scans(spark, n):
    rows = vector_rows(n, 5, 3)
    odd = [*odd_vectors(5), (9100, rows[0][1], None, None, None), (None, rows[0][1], 1, None, None)]
    found = hard_negatives(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 10 == 0, positives=4, negatives=3, scale=16)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert set(got) == negatives_by_loops(rows, range(0, n, 10), 4, 3, 16) and len(set(got)) == len(got) > 0


def test_hard_negatives_of_blocks_and_of_none(spark, monkeypatch):
    """Small blocks: nodes are split and anchors are dealt to several parts."""
    monkeypatch.setattr("loam.llm.hard_negatives.BLOCK_ROWS", 40)
    monkeypatch.setattr("loam.llm.hard_negatives.ANCHOR_ROWS", 30)
    rows = vector_rows(500, 5, 4)
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 9 == 0, scale=16)
    assert {tuple(r) for r in found.collect()} == negatives_by_loops(rows, range(0, 500, 9), 5, 5, 16)
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 9 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame(rows, VECTORS), F.lit(False)).count() == 0


def fits(plan, counts, capacity):
    placed: dict[int, int] = {}
    for number, contents in plan:
        assert number > 0 and 0 < sum(length * n for length, n in contents) <= capacity
        for length, n in contents:
            placed[length] = placed.get(length, 0) + number * n
    return placed == {k: v for k, v in counts.items() if v}


def test_plans_hold_every_piece_and_are_tight():
    rng = random.Random(5)
    for trial in range(25):
        lengths = [rng.randint(1, 300 if trial % 2 else 90) for _ in range(rng.randint(1, 500))]
        counts = {x: lengths.count(x) * 10 ** (trial % 4) for x in lengths}
        plan = plan_sequences(counts, 300)
        assert fits(plan, counts, 300)
        total = sum(x * n for x, n in counts.items())
        if trial % 2 == 0:  # short pieces fill every gap
            assert sum(n for n, _ in plan) <= -(-total // 300) * 1.01 + 1
    # Three sizes that only fit together in one way: 100 sequences are enough, and no fewer.
    assert sum(n for n, _ in plan_sequences({149: 100, 100: 100, 51: 100}, 300)) == 100
    assert plan_sequences({}, 300) == []


def test_documents_are_cut_and_packed_whole(spark, make_docs, sentences):
    from tokenizers import Tokenizer

    texts = [*sentences, "word " * 3000, "a" * 40_000, " " * 5000, "naïve 東京 <|endoftext|> 🙂"]
    docs = make_docs(texts).withColumns({"length": F.lit("x"), "offset": F.lit(1), "piece": F.lit("y")})
    docs = docs.union(docs.where("doc_id = 3"))
    pieces = place_pieces(cut_documents(docs, default_ranks_path(), 128), 128).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)[:: 2 if i == 3 else 1]
        assert [x for p in own for x in p.token_ids] == ids if i != 3 else own
        assert all(p.length == 128 for p in own[1:])
    for p in pieces:
        assert p.length == len(p.token_ids) and p.ids_crc32 == zlib.crc32(np.array(p.token_ids, "<u4").tobytes())
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for inside in sequences.values():
        inside.sort()
        assert [a for a, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 128
    assert len(sequences) <= sum(p.length for p in pieces) / 128 * 1.03 + 1


def test_packed_sequences_and_an_empty_table(spark, make_docs, monkeypatch):
    monkeypatch.setattr("loam.llm.packing.NUMBERED_TOGETHER", 3)
    packed = pack_documents(make_docs(["same text"] * 40), default_ranks_path(), 16).collect()
    one = cut_documents(make_docs(["same text"]), default_ranks_path()).first().token_ids
    assert sum(len(p.token_ids) for p in packed) == 40 * len(one)
    assert sorted(i for p in packed for i in p.doc_ids) == list(range(40))
    for p in packed:
        assert p.token_ids == one * len(p.doc_ids) and p.offsets == [k * len(one) for k in range(len(p.doc_ids))]
    assert place_pieces(cut_documents(make_docs([]), default_ranks_path())).count() == 0
