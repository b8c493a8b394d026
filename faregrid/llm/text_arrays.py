"""Texts as NumPy arrays: code points, words and their hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of some texts in a row, and where each text starts.

    The second array has one more entry than there are texts: the end.
    """
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(lengths, out=starts[1:])
    joined = "".join(texts.to_pylist())
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), starts


@lru_cache(maxsize=1)
def folded_letters() -> np.ndarray:
    """For each code point: its lower case if it is a letter or digit, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        s = chr(c)
        if s.isalnum():
            table[c] = ord(s.lower()[0])
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close values lie far apart."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of a base, modulo 2**64."""
    return _powers(int(base), 1 << max(n - 1, 1).bit_length())[:n]


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts: hashes, places, and where each text's words start.

    A word is a run of letters and digits, without regard to case. Its place is the
    code point where it opens and the one after its end, counted over all texts in a row.
    """
    codes, starts = code_points(texts)
    folded = folded_letters()[codes].astype(np.uint64)
    inside = np.zeros(len(codes) + 1, bool)
    inside[:-1] = folded != 0
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    edges = starts[1:-1]
    edges = edges[edges < len(codes)]
    opens[edges] = inside[edges]
    closes = inside[:-1] & ~inside[1:]
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    a, b = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(folded) * powers(BASE, len(codes)), out=sums[1:])
    hashes = mix((sums[b] - sums[a]) * powers(UNBASE, len(codes) + 1)[a])
    return hashes, a, b, np.searchsorted(a, starts)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of some texts, and where each text's words start."""
    hashes, _, _, starts = word_places(texts)
    return hashes, starts


def runs(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` successive words, and where each text's runs start.

    A text of fewer words, but one at least, has one run: all its words.
    """
    n = len(hashes)
    counts = np.diff(starts)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out[:max(n - k, 0)] = mix(out[:max(n - k, 0)] * BASE + hashes[k:])
    kept = np.ones(n, bool)
    for k in range(1, size):
        cut = starts[1:][counts >= k] - k
        kept[cut] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        value = np.zeros(1, np.uint64)
        for h in hashes[starts[i]:starts[i + 1]]:
            value = mix(value * BASE + h)
        out[starts[i]] = value[0]
    kept[starts[short]] = True
    before = np.zeros(n + 1, np.int64)
    np.cumsum(kept, out=before[1:])
    return out[kept], before[starts]
