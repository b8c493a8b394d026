"""Fingerprints of texts from modular hashes of all their beginnings.

With the hashes of its beginnings, any two parts of a text compare in one step, and
the longest common extension of two places takes a binary search.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from faregrid.llm.text_arrays import mix

#: Two primes below 2**31, a base for each, and the sizes of windows and sketch.
PRIMES = (2147483647, 2147483629)
BASES = (1000003, 998244353)
WINDOW = 16
SLOTS = 64


@lru_cache(maxsize=8)
def _table(base: int, prime: int, size: int) -> np.ndarray:
    out = np.ones(size, np.uint64)
    done = 1
    while done < size:
        more = min(done, size - done)
        step = np.uint64(pow(base, done, prime))
        out[done:done + more] = out[:more] * step % np.uint64(prime)
        done += more
    return out


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    return _table(base, prime, 1 << max(n - 1, 1).bit_length())[:n]


class PrefixHashes:
    """Hashes of every beginning of a text, modulo two primes."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums, self.back = [], []
        for base, prime in zip(BASES, PRIMES):
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(codes * _powers(base, prime, self.size) % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))
            self.back.append(_powers(pow(base, -1, prime), prime, self.size + 1))

    def spans(self, start, end):
        """Hashes of the parts from ``start`` to ``end``; equal parts have equal hashes."""
        a, b = ((s[end] + np.uint64(p) - s[start]) % np.uint64(p) * back[start] % np.uint64(p)
                for s, p, back in zip(self.sums, PRIMES, self.back))
        return a << np.uint64(32) | b

    def common_extension(self, start: int, other: PrefixHashes, place: int) -> int:
        """How far the text from ``start`` on equals the other one from ``place`` on."""
        low, high = 0, min(self.size - start, other.size - place)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, start + middle) == other.spans(place, place + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Hex digits: the length, the hash of the whole text, then a sketch.

        The sketch keeps the lowest hash of the text's windows in each of SLOTS classes.
        Texts shorter than a window are one window.
        """
        whole = int(self.spans(0, self.size)) if self.size else 0
        starts = np.arange(max(self.size - WINDOW, 0) + 1)
        hashes = np.sort(mix(self.spans(starts, np.minimum(starts + WINDOW, self.size))))
        edges = np.arange(SLOTS, dtype=np.uint64) << np.uint64(58)
        at = np.minimum(np.searchsorted(hashes, edges), len(hashes) - 1)
        filled = hashes[at] >> np.uint64(58) == np.arange(SLOTS, dtype=np.uint64)
        slots = np.where(filled, mix(hashes[at]) % np.uint64(65535) + np.uint64(1), 0)
        return f"{self.size:010x}{whole:016x}" + slots.astype(">u2").tobytes().hex()


def likeness(one: str, two: str) -> float:
    """The estimated share of windows that two texts have in common, from fingerprints."""
    if one == two:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(f[26:]), ">u2") for f in (one, two))
    used = (a > 0) | (b > 0)
    return float(((a == b) & used).sum() / max(used.sum(), 1))
