"""Prediction by partial matching over bytes with frozen statistics, scored for millions of positions at once.

The model is a trie of byte strings up to ``LONGEST`` bytes with their counts in the training texts.
Byte 255, which UTF-8 never uses, opens and closes every text, so the end of a text is predicted too.
A byte is predicted from the longest context in the trie.  A context takes half a count from each of its
followers and gives it, with the counts of followers cut from the trie, to all other bytes (escape); the
next shorter context then takes over without the bytes that the longer one already offers (exclusion).  With frozen counts
both depend on the context alone, so the log-probability of a byte splits into one figure of the context
and one of the longest trie string that ends in that byte.  Scoring is one table lookup a byte.

A string stays in the trie if it makes up at least one part in ``max_strings`` of the training bytes, so
a trie has at most that many strings of each length, however large the corpus.  :class:`Levels` predicts
from all strings instead, a part of the contexts at a time, so that the parts can lie in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.blocks import HashIndex

LONGEST = 6
MARK = 255
#: Capital letters A-Z as small ones; the zero byte, which fills up short histories, as a blank.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[0] = 32


def stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, folded to small letters, each between two marks; and where each text's first mark lies."""
    starts = offsets + 2 * np.arange(len(offsets))
    out = np.full(starts[-1], MARK, np.uint8)
    inner = np.ones(len(out), bool)
    inner[starts[:-1]] = inner[starts[1:] - 1] = False
    out[inner] = _FOLD[data]
    return out, starts


def strings_ending_at(text: np.ndarray) -> np.ndarray:
    """For each byte, the last eight bytes up to it as one number, the last byte highest; zeros before the start."""
    padded = np.concatenate([np.zeros(7, np.uint8), text])
    return np.ndarray(len(text), "<u8", padded.data, strides=(1,)).copy()


def training_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One string number for each predicted byte, of up to LONGEST bytes; none reaches beyond its text's first mark."""
    text, starts = stream(data, offsets)
    found = strings_ending_at(text) >> np.uint64(8 * (8 - LONGEST))
    for k in range(1, LONGEST - 1):  # history that belongs to the text before
        at = starts[:-1] + k
        at = at[at < starts[1:]]
        keep = np.uint64(8 * (LONGEST - 1 - k))
        found[at] = found[at] >> keep << keep
    predicted = np.ones(len(text), bool)
    predicted[starts[:-1]] = False
    return found[predicted]


def counted(parts: Iterable[np.ndarray], most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values and counts of many arrays, gathered in memory up to ``most`` entries before they are passed on."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def reduced():
        values, counts = (np.concatenate(x) for x in zip(*kept))
        order = np.argsort(values)
        values, counts = values[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        return values[first], np.add.reduceat(counts, first)

    for part in parts:
        if len(part):
            kept.append(np.unique(part, return_counts=True))
            size += len(kept[-1][0])
        if size > most:
            kept = [reduced()]
            size = len(kept[0][0])
            if size > most // 2:
                yield kept.pop()
                size = 0
    if kept:
        yield reduced()


def frequent_strings(counts: DataFrame, by: str, max_strings: int) -> pd.DataFrame:
    """Collect (by, string, n): the endings of counted strings that make up one part in ``max_strings`` of their group.

    ``counts`` has columns by, value and n.  The result has at most ``max_strings`` rows for each group
    and length of string.
    """
    endings = F.explode(F.array(*[F.expr(f"shiftright(value, {8 * k})") for k in range(LONGEST)]))
    total = counts.groupBy(by).agg(F.sum("n").alias("total"))
    return counts.select(by, endings.alias("string"), "n").where("string % 256 <> 0").groupBy(by, "string").agg(
        F.sum("n").alias("n")).join(F.broadcast(total), by).where(F.col("n") * max_strings >= F.col("total")).select(
        by, "string", "n").toPandas()


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each number in a sorted array, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


class Levels:
    """Predictions from the uncut statistics of all contexts that have their last two bytes in common.

    ``strings`` and ``counts`` are the training strings (see :func:`training_strings`) whose contexts end in
    these two bytes; those of several such groups may be put together.  ``short`` and ``short_counts`` are
    all strings of one and of two bytes.
    """

    def __init__(self, strings: np.ndarray, counts: np.ndarray, short: np.ndarray, short_counts: np.ndarray):
        self.levels = []  # by length of context
        for k in range(LONGEST):
            part, n = (strings >> np.uint64(8 * (LONGEST - 1 - k)), counts) if k > 1 else (short, short_counts)
            here = part % np.uint64(256) > 0 if k > 1 else (part > 255) == (k == 1)
            part, at = np.unique(part[here], return_inverse=True)
            n = np.bincount(at, n[here], len(part))
            contexts, of = np.unique(part & self._context(k), return_inverse=True)
            also = np.zeros(len(part))
            if k:
                also = self.levels[-1][1][_places(self.levels[-1][0], part >> np.uint64(8))] - 0.5
            self.levels.append((part, n, contexts, *(np.bincount(of, x, len(contexts)) for x in (n, np.ones(len(part)), also))))

    @staticmethod
    def _context(length: int) -> np.uint64:
        return np.uint64(256**length - 1)

    def log_probabilities(self, wanted: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each string's last byte after the bytes before it."""
        result, besides, going = np.zeros(len(wanted)), np.zeros(len(wanted)), np.arange(len(wanted))
        for k in reversed(range(LONGEST)):
            strings, n, contexts, total, distinct, also = self.levels[k]
            string = wanted[going] >> np.uint64(8 * (LONGEST - 1 - k))
            context, at = _places(contexts, string & self._context(k)), _places(strings, string)
            met = context >= 0
            here, context, at = going[met], context[met], at[met]
            given = np.where(at >= 0, n[at] - 0.5, 0.5 * distinct[context])
            result[here] += np.log(given) - np.log(total[context] - besides[here])
            besides[here] = also[context]
            going = np.concatenate([going[~met], here[at < 0]])
        result[going] -= np.log(257 - len(self.levels[0][0]))
        return result


class Trie:
    """Figures of one frozen trie: ``context`` of every string as a context, ``ending`` of every string as a prediction."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        if not len(strings):  # nothing learned: every byte is as likely
            self.strings, self.context, self.ending = np.zeros(0, np.uint64), np.zeros(1), np.full(1, -np.log(257))
            return
        order = np.argsort(strings)
        self.strings, n = strings[order].astype(np.uint64), counts[order].astype(float)
        length = self._lengths(self.strings)
        low = np.uint64(1) << (np.uint64(8) * (length.astype(np.uint64) - np.uint64(1)))
        before = self._find(self.strings & (low - np.uint64(1)))  # the context of each string's last byte; -1: the empty one
        shorter = self._find(self.strings >> np.uint64(8))
        size = len(n) + 1  # the last place is the empty string, which -1 reaches
        total = np.append(n, n[length == 1].sum())
        offered = np.bincount(before % size, n, size)
        distinct = np.bincount(before % size, minlength=size)
        also = np.bincount(before % size, np.where(length > 1, np.append(n, 0.5)[shorter] - 0.5, 0), size)
        escape = total - offered + 0.5 * distinct
        left = np.log(257 - distinct[-1])
        slip = np.log(escape)
        slip[:-1] -= np.log(total[shorter] - also[:-1])
        slip[-1] -= left
        down = slip.copy()  # from each context through all shorter ones, the empty one not counted
        down[-1] = 0
        for k in range(2, LONGEST + 1):
            here = np.flatnonzero(length == k)
            down[here] += down[shorter[here]]
        self.context = down - np.log(total)
        self.ending = np.append(np.log(n - 0.5) - down[before], slip[-1])

    @staticmethod
    def _lengths(strings: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.array([256**k for k in range(1, LONGEST)], np.uint64), strings, "right") + 1

    def _find(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.strings):
            return np.full(len(wanted), -1)
        at = np.minimum(np.searchsorted(self.strings, wanted), len(self.strings) - 1)
        return np.where(self.strings[at] == wanted, at, -1)

    def figures(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For any strings, the figure as a prediction and as a context, each from the longest ending in the trie."""
        at, as_context = np.full(len(strings), -1), np.full(len(strings), -1)
        for k in range(LONGEST):
            rest = strings >> np.uint64(8 * k)
            found = np.where(rest > 0, self._find(rest), -1)
            at = np.where(at < 0, found, at)
            as_context = np.where((as_context < 0) & (rest < np.uint64(256 ** (LONGEST - 1))), found, as_context)
        return self.ending[at], self.context[as_context]


class Scorer:
    """One or several tries over the same strings, ready to score whole blocks of texts."""

    def __init__(self, tries: list[Trie]):
        strings = np.unique(np.concatenate([t.strings for t in tries]))
        figures = [t.figures(np.append(strings, np.uint64(0))) for t in tries]
        self.ending = np.stack([f[0] for f in figures], axis=1).astype(np.float32)
        self.context = np.stack([f[1] for f in figures], axis=1).astype(np.float32)
        self.both = self.ending + self.context
        self.index = HashIndex(strings)

    def _look_up(self, text: np.ndarray) -> np.ndarray:
        """The place of the longest known string that ends in each byte; the last place where there is none."""
        strings = strings_ending_at(text) >> np.uint64(8 * (8 - LONGEST))
        at = self.index.find(strings)
        missed = np.flatnonzero(at < 0)
        strings = strings[missed]
        for _ in range(LONGEST - 1):
            strings = strings >> np.uint64(8)
            found = self.index.find(strings)
            at[missed] = found
            strings, missed = strings[found < 0], missed[found < 0]
        return at

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each text's probability, its end included, under each trie (rows x tries)."""
        if len(offsets) < 2:
            return np.zeros((0, self.both.shape[1]))
        text, starts = stream(data, offsets)
        at = self._look_up(text)
        sums = np.stack([np.add.reduceat(self.both[:, k][at], starts[:-1], dtype=np.float64)
                         for k in range(self.both.shape[1])], axis=1)
        return sums - self.ending[at[starts[:-1]]] - self.context[at[starts[1:] - 1]]
