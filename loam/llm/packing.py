"""Pack token sequences of varied length into as few sequences of a fixed capacity as possible.

Only the number of pieces of each length matters for the plan, and there are no more lengths than the
capacity, so the plan is made from that small table whatever the number of documents.  It follows linear
grouping: long pieces are put in order and dealt into groups of equal number, all of a group count as long as
its longest, and a linear program over these few sizes finds how often each way to fill a sequence is used.
The actual pieces then take the places kept for their group, and the rest, short pieces above all, go where
they fit best.  The plan is a list of runs; each piece finds its run by its number among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.llm.blocks import give_back, share
from loam.llm.byte_pairs import read_ranks

#: What the vocabulary's merges stay within: endings after an apostrophe, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Sizes that long pieces are rounded to, and shares of a sequence from which a piece may count as long.
GROUPS, LONG = 64, (1 / 8, 1 / 4, 1 / 3, 1 / 2)
#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 100_000


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = True,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, close it with ``end_id``, and cut it into pieces of ``capacity`` tokens if it is longer.

    Only the first piece may be shorter than that.  Returns (doc_id, piece, start, length, ids_crc32) and,
    with ``keep_ids``, token_ids.  A null text counts as empty: its one piece holds ``end_id`` alone.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.  Special tokens' names in a
    text are ordinary text.  ``ranks_path`` names a file of byte strings in base 64 with their ranks.
    """
    ranks = share(docs.sparkSession, read_ranks(ranks_path))
    kind = docs.select(F.col(id_column)).schema[0].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * keep_ids

    def cut(batches):
        import tiktoken

        encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            row, piece, start, length, check, kept = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array(encoding.encode_ordinary(text or "") + [end_id], "<u4")
                at = 0
                for k, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(end - at)
                    check.append(zlib.crc32(ids[at:end]))
                    if keep_ids:
                        kept.append(ids[at:end].astype(np.int32))
                    at = end
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(
                pa.array(x, pa.int64()) for x in (start, length, check))] + [pa.array(kept, pa.list_(pa.int32()))] * keep_ids
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"][: len(columns)])
            give_back()

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")).mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row with a ``length`` from 1 to ``capacity`` a place: its columns, sequence_id and offset.

    Pieces of a sequence lie one after the other from offset 0 and fill at most ``capacity``.  Rows may repeat;
    each has a place of its own.  An empty table gives an empty result.
    """
    rows = pieces.withColumn("_serial", F.monotonically_increasing_id()).checkpoint()
    counts = {row["length"]: row["count"] for row in rows.groupBy("length").count().collect()}
    runs = rows.sparkSession.createDataFrame(
        _runs(plan_sequences(counts, capacity)), "_length long, _first long, _end long, _copies long, _sequence long, _offset long")
    # Number the pieces of each length, those of a frequent length in several parts.
    parts = max(counts.values(), default=0) // NUMBERED_TOGETHER + 1
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("_serial"), F.lit(parts)))
    before = dealt.groupBy("length", "_part").count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).drop("count")
    numbered = dealt.withColumn("_number", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_serial")) - 1).join(
        before, ["length", "_part"]).withColumn("_number", F.col("_number") + F.col("_before"))
    into = F.col("_number") - F.col("_first")
    return numbered.join(F.broadcast(runs), (F.col("length") == F.col("_length")) & (into >= 0) & (F.col("_number") < F.col("_end"))).select(
        *pieces.columns, (F.col("_sequence") + F.floor(into / F.col("_copies"))).alias("sequence_id"),
        (F.col("_offset") + into % F.col("_copies") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, **columns: str) -> DataFrame:
    """The packed sequences of all documents: sequence_id, token_ids, and doc_ids with where each piece starts."""
    placed = place_pieces(cut_documents(docs, ranks_path, capacity, **columns), capacity)
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return placed.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id", F.flatten("inside.token_ids").alias("token_ids"), F.col("inside.doc_id").alias("doc_ids"),
        F.col("inside.offset").alias("offsets"))


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, steps: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """How to fill sequences with pieces of few sizes: patterns (a column each, pieces of each size) and how often to use them.

    Solves the linear program by generating columns: prices of the sizes follow from the patterns in use, and
    the dearest pattern that fits replaces one of them until none is worth more than a sequence.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    use = demand / np.diag(patterns)
    for _ in range(steps):
        pattern, worth = _dearest(sizes, np.linalg.solve(patterns.T, np.ones(len(sizes))), capacity)
        if worth <= 1 + 1e-6:
            break
        change = np.linalg.solve(patterns, pattern)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * change, 0)
        use[out], patterns[:, out] = step, pattern
    return patterns.astype(int), np.floor(use + 1e-6).astype(int)


def _dearest(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pieces that together fit the capacity and cost the most."""
    worth, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):  # one more piece each time, or none
        best, choice = worth.copy(), np.full(capacity + 1, -1)
        for k, (size, price) in enumerate(zip(sizes, prices)):
            more = worth[: capacity + 1 - size] + price
            better = more > best[size:] + 1e-12
            best[size:][better], choice[size:][better] = more[better], k
        worth = best
        chosen.append(choice)
    pattern, room = np.zeros(len(sizes)), capacity
    for choice in reversed(chosen):
        if choice[room] >= 0:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern, float(worth[capacity])


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, list[tuple[int, int]]]]:
    """Plan from the number of pieces of each length: (number of sequences, [(length, pieces of it in each)]).

    Which lengths are worth grouping depends on how many short pieces there are to fill gaps, so it is tried.
    """
    return min((_plan(counts, capacity, groups, share) for share in LONG), key=lambda plan: sum(number for number, _ in plan))


def _plan(counts: dict[int, int], capacity: int, groups: int, share: float) -> list[tuple[int, list[tuple[int, int]]]]:
    left = dict(counts)
    long = sorted((x for x in counts if x > capacity * share), reverse=True)
    kinds: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by free room: (number, contents)
    if long:
        each = -(-sum(counts[x] for x in long) // groups)
        queues, sizes, room = [], [], 0
        for x in long:
            n = counts[x]
            while n:
                if not room:
                    room = each
                    if x not in sizes[-1:]:  # groups of the same size are one
                        queues.append([])
                        sizes.append(x)
                some = min(n, room)
                queues[-1].append([x, some])
                n, room = n - some, room - some
        patterns, use = fill_patterns(np.array(sizes), np.array([sum(n for _, n in q) for q in queues], float), capacity)
        for pattern, number in zip(patterns.T, use):
            number = int(min([number, *(sum(n for _, n in queues[k]) // pattern[k] for k in np.flatnonzero(pattern))]))
            places = [_take(queues[k], number) for k in np.flatnonzero(pattern) for _ in range(pattern[k])] if number else []
            while number:  # as long as all places keep their length, the sequences are alike
                same = min(place[-1][1] for place in places)
                contents = tuple((place[-1][0], 1) for place in places)
                kinds[capacity - sum(x for x, _ in contents)].append((same, contents))
                for place in places:
                    left[place[-1][0]] -= same
                    place[-1][1] -= same
                    if not place[-1][1]:
                        place.pop()
                number -= same
    for length in sorted(left, reverse=True):
        _best_fit(kinds, length, left[length], capacity)
    return [(number, list(contents)) for some in kinds.values() for number, contents in some]


def _take(queue: list[list[int]], number: int) -> list[list[int]]:
    """Remove ``number`` pieces from the front of a queue of [length, pieces]; the first comes last in the result."""
    taken = []
    while number:
        some = min(number, queue[0][1])
        taken.append([queue[0][0], some])
        queue[0][1] -= some
        number -= some
        if not queue[0][1]:
            queue.pop(0)
    return taken[::-1]


def _best_fit(kinds: dict[int, list[tuple[int, tuple]]], length: int, pieces: int, capacity: int) -> None:
    """Put pieces of one length where they leave the least room, as many to a sequence as fit, then into new ones."""
    for room in [*sorted(x for x in kinds if x >= length and kinds[x]), None]:
        waiting = kinds.pop(room) if room is not None else [(pieces, ())] * (pieces > 0)
        room = capacity if room is None else room
        fit = room // length
        while waiting and pieces:
            number, contents = waiting.pop()
            used = min(number, pieces // fit)
            if used:
                kinds[room - fit * length].append((used, (*contents, (length, fit))))
            pieces -= used * fit
            number -= used
            if number and pieces:  # fewer are left than fit
                kinds[room - pieces * length].append((1, (*contents, (length, pieces))))
                number, pieces = number - 1, 0
            if number and contents:
                waiting.append((number, contents))
        if waiting and waiting[0][1]:
            kinds[room] = waiting + kinds.get(room, [])
        if not pieces:
            return


def _runs(plan: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and kind of sequence: length, first number, number after the last, pieces a sequence, first sequence, offset."""
    runs, numbers, sequence = [], defaultdict(int), 0
    for number, contents in plan:
        offset = 0
        for length, copies in contents:
            first = numbers[length]
            numbers[length] += number * copies
            runs.append((length, first, numbers[length], copies, sequence, offset))
            offset += length * copies
        sequence += number
    return runs
