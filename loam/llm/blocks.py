"""Work on the UTF-8 bytes of whole text columns, many rows at a time, with numpy inside Spark tasks.

A block is a run of rows whose texts lie in one byte buffer.  Blocks hold about ``BLOCK_BYTES`` of
text (one longer text makes a block of its own), which bounds the temporary arrays of a task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 1 << 18
BATCH_ROWS = 1000

_RNG = np.random.default_rng(20240607)
#: A random odd number for each byte value; capital letters A-Z share that of their small letters.
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
#: White space separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def bound_batches(spark: SparkSession) -> None:
    """Let the session send long texts to Python BATCH_ROWS at a time; a smaller limit that it has stays.

    Spark's own limit of 10,000 rows makes batches of tens of megabytes, several of which an executor
    holds outside its heap.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


_temporary: list[list[Broadcast]] = []


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Send a model to all tasks that use it."""
    sent = spark.sparkContext.broadcast(model)
    for models in _temporary[-1:]:
        models.append(sent)
    return sent


@contextmanager
def temporary_models() -> Iterator[None]:
    """Free the models shared inside, on the driver and on all executors, at the end; results must be written by then."""
    _temporary.append([])
    try:
        yield
    finally:
        for sent in _temporary.pop():
            sent.destroy()


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of long texts after bounding the batches they are sent in."""
    bound_batches(spark)
    return spark.read.parquet(path)


def text_blocks(batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for runs of rows; a null text counts as empty."""
    texts = batch.column(column).cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    give_back()


def give_back() -> None:
    """Return freed memory to the system: Python workers outlive their tasks, and an executor has several of them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        both = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            both.append(np.multiply.accumulate(table))
        if n > 4 * BLOCK_BYTES:  # one very long text: not kept
            return tuple(both)
        _powers = tuple(both)
    return _powers


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all words in order (A-Z lower-cased), and the number of words before each row (length rows + 1).

    ``separators`` tells for each byte value whether it parts words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[: len(data)], dtype=np.uint64, out=total[1:])
    return mix((total[end + 1] - total[start]) * inverse[start]), np.searchsorted(start, offsets)


def shingles(codes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each row's distinct runs of ``size`` words, sorted, and the bounds of the rows.

    ``codes`` and ``bounds`` are what :func:`words` returns.  A row with fewer words has its whole
    sequence as its only shingle; a row without words has none.
    """
    n = np.diff(bounds)
    runs = np.zeros(len(codes), np.uint64)
    for k in range(size):
        runs[: len(codes) - k] += mix(codes[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 3)
    runs = mix(runs)
    sets = []
    for row in range(len(n)):
        a, b = bounds[row], bounds[row + 1]
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            short = np.zeros(1, np.uint64)
            for k in range(a, b):
                short = mix(short + codes[k : k + 1] + np.uint64(k - a))
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([len(x) for x in sets], np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(sizes)])


class HashIndex:
    """Places of distinct positive numbers, found for whole arrays at once (open addressing)."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(len(keys) + 1))) + 1)
        self.shift, size = np.uint64(64 - bits), 1 << bits
        self.keys, self.places = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        waiting, slot = np.arange(len(keys)), self._slots(keys)
        while len(waiting):
            free = np.flatnonzero(self.keys[slot] == 0)
            self.keys[slot[free]] = keys[waiting[free]]  # the last of several wins
            won = self.keys[slot] == keys[waiting]
            self.places[slot[won]] = waiting[won]
            waiting, slot = waiting[~won], (slot[~won] + 1) % size

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each number among the keys, or -1."""
        slot = self._slots(wanted)
        key = self.keys[slot]
        places = np.where(key == wanted, self.places[slot], np.int32(-1))
        probing = np.flatnonzero((key != wanted) & (key != 0))
        slot = slot[probing]
        while len(probing):
            slot = (slot + 1) % len(self.keys)
            key = self.keys[slot]
            same = key == wanted[probing]
            places[probing[same]] = self.places[slot[same]]
            going = ~same & (key != 0)
            probing, slot = probing[going], slot[going]
        return places
