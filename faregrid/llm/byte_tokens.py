"""Byte-level BPE: encode texts to token ids and decode them, by a rank file."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from faregrid.llm.frames import add_columns

#: Splits a text into pre-tokens; merges never cross them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered for certain; up to twice as many are, in about 250 bytes each.
REMEMBERED = 400_000


class WordTable:
    """A minimal perfect hash from the byte strings of a vocabulary to their ids.

    Keys fall into buckets; each bucket has a displacement that sends its keys
    to free slots, found for the fullest buckets first; a key alone in its bucket takes
    any slot left, noted as a negative displacement. There are as many slots as keys. A lookup compares the slot's own bytes, so strings outside
    the vocabulary are told apart exactly.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.size = max(len(tokens), 1)
        self.buckets = self.size // 3 + 1
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        self.shift = np.zeros(self.buckets, np.int64)
        groups: dict[int, list] = {}
        for token, rank in tokens.items():
            bucket, start, step = self._place(token)
            groups.setdefault(bucket, []).append((start, step, token, rank))
        by_size = sorted(groups.items(), key=lambda g: -len(g[1]))
        crowded = [g for g in by_size if len(g[1]) > 1]
        for bucket, keys in crowded:
            shift = 0
            while True:
                at = {(start + shift * step + shift * shift) % self.size
                      for start, step, _, _ in keys}
                if len(at) == len(keys) and all(self.slots[i] is None for i in at):
                    break
                shift += 1
            self.shift[bucket] = shift
            for start, step, token, rank in keys:
                self.slots[(start + shift * step + shift * shift) % self.size] = (token, rank)
        free = (i for i, slot in enumerate(self.slots) if slot is None)
        for (bucket, [(_, _, token, rank)]), slot in zip(by_size[len(crowded):], free):
            self.shift[bucket] = -1 - slot
            self.slots[slot] = (token, rank)
        self.shift = self.shift.tolist()

    def _place(self, token: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_128_intdigest(token)
        return (h & 0xFFFFFFFF) % self.buckets, h >> 32 & 0xFFFFFFFF, h >> 64 & 0xFFFFFFFF

    def get(self, token: bytes) -> int | None:
        bucket, start, step = self._place(token)
        shift = self.shift[bucket]
        found = self.slots[-1 - shift if shift < 0 else
                           (start + shift * step + shift * shift) % self.size]
        return found[1] if found and found[0] == token else None


class Codec(dict):
    """Encodes pre-tokens; as a dictionary it remembers those it met lately.

    When it is full, its words become the older half. Words still in use return from there.
    """

    def __init__(self, rank_file: bytes):
        super().__init__()
        rows = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.older: dict[str, tuple[int, ...]] = {}
        by_rank = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            by_rank[rank] = token
        self.bytes_of = pa.array(by_rank, pa.binary())
        self.table = WordTable(self.ranks)
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            raw = word.encode()
            rank = self.table.get(raw)
            ids = (rank,) if rank is not None else self.merge(raw)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def merge(self, raw: bytes) -> tuple[int, ...]:
        """Join neighbours, the pair of lowest rank first and leftmost of equals.

        Pieces form a linked list over the byte positions; a heap holds the
        pairs that can merge. An entry whose pieces have changed is skipped.
        """
        n = len(raw)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := raw[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = ends[left]
            if right is None or right >= n or ends[right] != stop:
                continue
            ends[left], ends[right] = stop, None
            if stop < n:
                before[stop] = left
                rank = ranks.get(raw[left:ends[stop]])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, ends[stop]))
            if left:
                rank = ranks.get(raw[before[left]:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, before[left], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[raw[i:ends[i]]])
            i = ends[i]
        return tuple(ids)

    def encode(self, text: str) -> Iterator[int]:
        return chain.from_iterable(map(self.__getitem__, self.split(text)))

    def decode(self, ids: pa.Array, ends: np.ndarray) -> pa.Array:
        """The bytes of texts whose ids stand in a row; ``ends`` has 0 and where each text ends.

        The tokens' bytes lie one after the other as they are, so each text is a cut of them.
        """
        if not len(ids):
            return pa.array([b""] * (len(ends) - 1), pa.binary())
        tokens = self.bytes_of.take(ids)
        cuts = np.frombuffer(tokens.buffers()[1], np.int32)[ends]
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(cuts), tokens.buffers()[2]])


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def _broadcast(spark: SparkSession, rank_file: bytes):
    return spark.sparkContext.broadcast(rank_file)


def encode(df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column, as an array of ints.

    ``rank_file`` is what :func:`read_ranks` returns. A null or empty text has
    no tokens. Strings that look like special tokens are ordinary text. A
    column that is already named like ``ids`` gives way.
    """
    shared = _broadcast(df.sparkSession, rank_file)

    def compute(texts: pa.Array) -> list:
        codec = _codec(shared.value)
        flat, ends = array("i"), [0]
        for text in texts.to_pylist():
            flat.extend(codec.encode(text))
            ends.append(len(flat))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(flat, np.int32)))]

    return add_columns(df, text, f"`{ids}` array<int>", compute)


def decode(df: DataFrame, rank_file: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of a column stand for; null ids give none."""
    shared = _broadcast(df.sparkSession, rank_file)

    def compute(arrays: pa.Array) -> list:
        codec = _codec(shared.value)
        sizes = pc.list_value_length(arrays).fill_null(0).to_numpy(zero_copy_only=False)
        return [codec.decode(arrays.flatten(), np.concatenate([[0], np.cumsum(sizes)]))]

    return add_columns(df, ids, f"`{decoded}` binary", compute)
