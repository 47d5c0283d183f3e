"""Byte-level BPE: encode texts into the ids of a given vocabulary and decode ids into bytes.

A text is cut by the split pattern.  The distinct pieces of a block of texts are merged together:
pieces of like length are the rows of a padded matrix of ids, and in every round each row merges its
leftmost pair of least rank.  Ranks of pairs come from a hash table; a row without a pair to merge is
done and leaves the matrix, which loses a column each round.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.blocks import HashIndex, give_back, share

#: How the vocabulary expects texts to be cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20
#: Texts that a task decodes before it passes them on.
DECODED_ROWS = 500
#: Longer pieces are merged one by one with a heap, as the rounds of a matrix grow with the length.
LONGEST_ROW = 256
_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tables for encoding and decoding; small enough to send to every task (the size of the vocabulary)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {i: token for token, i in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, i in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = i
        self.index = HashIndex(np.fromiter(pairs, np.uint64, len(pairs)) + np.uint64(1))
        self.merged = np.append(np.fromiter(pairs.values(), np.int32, len(pairs)), _NONE)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, which is also the id that replaces it; the largest number where none does."""
        keys = np.where((a >= 0) & (b >= 0), (a.astype(np.int64) << 32 | b) + 1, 0).astype(np.uint64)
        return self.merged[self.index.find(keys.ravel())].reshape(keys.shape)

    def encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and their bounds."""
        size = np.diff(offsets)
        rows, ids = [], []
        low = 0
        for high in (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, LONGEST_ROW):
            here = np.flatnonzero((size > low) & (size <= high))
            for part in np.array_split(here, len(here) * high // (1 << 18) + 1):
                if len(part):
                    for done, merged in self._merge_rows(data, offsets[part], size[part], high):
                        rows.append(part[done])
                        ids.append(merged)
            low = high
        for row in np.flatnonzero(size > LONGEST_ROW):
            rows.append(np.array([row]))
            ids.append(np.array([self._merge_long(self.single[data[offsets[row] : offsets[row + 1]]].tolist())], np.int32))
        lengths = np.zeros(len(size), np.int64)
        for row, merged in zip(rows, ids):
            lengths[row] = (merged >= 0).sum(axis=1)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        out = np.empty(bounds[-1], np.int32)
        for row, merged in zip(rows, ids):
            used = merged >= 0
            out[(bounds[row][:, None] + np.arange(merged.shape[1]))[used]] = merged[used]
        return out, bounds

    def _merge_rows(self, data, starts, size, width):
        column = np.arange(width)
        at = np.minimum(starts[:, None] + column, len(data) - 1)
        ids = np.where(column < size[:, None], self.single[data[at]], np.int32(-1))
        rank = self.rank(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(ids))
        while True:
            first = rank.argmin(axis=1)
            least = rank[np.arange(len(rows)), first]
            going = least != _NONE
            if not going.all():
                yield rows[~going], ids[~going]
                rows, ids, rank, first, least = rows[going], ids[going], rank[going], first[going], least[going]
            if not len(rows):
                return
            each, n = np.arange(len(rows)), ids.shape[1]
            ids[each, first] = least
            stays = np.arange(n) != first[:, None] + 1
            ids = ids[stays].reshape(len(rows), n - 1)
            if n == 2:
                yield rows, ids
                return
            rank = rank[np.arange(n - 1) != first[:, None]].reshape(len(rows), n - 2)
            left, right = first > 0, first < n - 2
            rank[each[left], first[left] - 1] = self.rank(ids[each[left], first[left] - 1], ids[each[left], first[left]])
            rank[each[right], first[right]] = self.rank(ids[each[right], first[right]], ids[each[right], first[right] + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long piece: a heap of (rank, place), with links between the ids that are left."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.rank(np.array(ids[:-1]), np.array(ids[1:])).tolist() + [int(_NONE)]
        heap = [(rank, place) for place, rank in enumerate(ranks) if rank != _NONE]
        heapq.heapify(heap)

        def renew(place):
            follower = after[place]
            ranks[place] = int(_NONE) if follower == len(ids) else int(self.rank(
                np.array([ids[place]]), np.array([ids[follower]]))[0])
            if ranks[place] != _NONE:
                heapq.heappush(heap, (ranks[place], place))

        while heap:
            rank, place = heapq.heappop(heap)
            if ids[place] < 0 or ranks[place] != rank:
                continue
            gone = after[place]
            ids[place], ids[gone] = rank, -1
            after[place] = after[gone]
            if after[place] < len(ids):
                before[after[place]] = place
            renew(place)
            if before[place] >= 0:
                renew(before[place])
        return [i for i in ids if i >= 0]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
                 split: str = SPLIT) -> DataFrame:
    """Return (doc_id, token_ids) for every whole text, one row per input row; null and empty texts have no ids.

    Text that looks like a special token is ordinary text.  The ranks must hold all single bytes.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    shared = share(docs.sparkSession, Vocabulary(ranks))

    def encode(batches):
        pieces_of = regex.compile(split).findall
        for batch in batches:
            texts = batch.column("text").fill_null("")
            first = 0
            while first < len(texts):
                pieces, ends, size = [], [0], 0
                while first + len(ends) <= len(texts) and size < BLOCK_BYTES:
                    text = texts[first + len(ends) - 1].as_py()
                    pieces += pieces_of(text)
                    ends.append(len(pieces))
                    size += len(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(ends) - 1), _encode_block(shared.value, pieces, np.array(ends))],
                    ["doc_id", "token_ids"])
                first += len(ends) - 1
            give_back()

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def _encode_block(vocabulary: Vocabulary, pieces: list[str], ends: np.ndarray) -> pa.Array:
    if not pieces:
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(ends), np.int32)), pa.array([], pa.int32()))
    coded = pa.array(pieces, pa.large_string()).dictionary_encode()
    _, where, data = coded.dictionary.buffers()
    offsets = np.frombuffer(where, np.int64)[: len(coded.dictionary) + 1]
    ids, bounds = vocabulary.encode_pieces(np.frombuffer(data, np.uint8), offsets)
    piece = coded.indices.to_numpy()
    length = np.diff(bounds)[piece]
    total = np.concatenate([[0], np.cumsum(length)])
    at = np.repeat(bounds[piece] - total[:-1], length) + np.arange(total[-1])
    return pa.ListArray.from_arrays(pa.array(total[ends].astype(np.int32)), pa.array(ids[at]))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids give null, an unknown id fails."""
    shared = share(encoded.sparkSession, {i: token for token, i in ranks.items()})
    schema = encoded.drop("decoded").schema.add("decoded", "binary")

    def decode(batches):
        token = shared.value.__getitem__
        for batch in (part.slice(first, DECODED_ROWS) for part in batches for first in range(0, len(part), DECODED_ROWS)):
            column = batch.column(ids_column)
            flat, bounds = column.values.to_numpy(), column.offsets.to_numpy()  # the bounds of the slice, in all values
            texts = [b"".join(map(token, flat[a:b].tolist())) for a, b in zip(bounds[:-1], bounds[1:])]
            texts = pa.array(texts, pa.binary(), mask=column.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])
            give_back()

    return encoded.drop("decoded").mapInArrow(decode, schema)


def default_ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
