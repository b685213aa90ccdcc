"""Exact counts of word sequences in counting quotient filters.

A sequence of n word ids is one key of n 64-bit numbers. An invertible permutation mixes the whole key into
its first number. The leading bits of that number, the quotient, are the key's place in the filter; they are
not stored but follow from how many keys each place holds. The other bits and numbers, the remainder, are
stored in full, so nothing is lost: the permutation turned back gives the word ids. Keys are sorted, so
filters merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

from velotrips.llm.text_arrays import mix

QUOTIENT_BITS = 16
REMAINDER_BYTES = 8 - QUOTIENT_BITS // 8
LARGE = 255  # counts from here on are stored apart
_FACTORS = np.random.default_rng(41).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_INVERSES = [np.uint64(pow(m, -1, 1 << 64)) for m in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * _INVERSES[1]
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * _INVERSES[0]
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _others(keys: np.ndarray) -> np.ndarray:
    return (keys[:, 1:] * _FACTORS[: keys.shape[1] - 1]).sum(axis=1, dtype=np.uint64)


def permuted(keys: np.ndarray) -> np.ndarray:
    out = keys.copy()
    out[:, 0] = mix(keys[:, 0] + _others(keys))
    return out


def restored(keys: np.ndarray) -> np.ndarray:
    out = keys.copy()
    out[:, 0] = _unmix(keys[:, 0]) - _others(keys)
    return out


class QuotientFilter:
    """Permuted ``keys`` (a row each) in order, and the count of each."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts

    def __len__(self) -> int:
        return len(self.counts)

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Sort ``keys`` and add up the counts of equal ones."""
        if not len(keys):
            return cls(keys, counts)
        order = np.argsort(keys[:, 0], kind="stable")  # merges runs that are already sorted
        held = keys[order]
        first = held[1:, 0] != held[:-1, 0]
        fresh = first | (held[1:] != held[:-1]).any(axis=1)
        if (fresh & ~first).any():  # different keys that agree in their first number
            order = np.lexsort(keys.T[::-1])
            held = keys[order]
            fresh = (held[1:] != held[:-1]).any(axis=1)
        starts = np.flatnonzero(np.append(True, fresh))
        return cls(held[starts], np.add.reduceat(counts[order], starts))

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(np.concatenate([f.keys for f in filters]), np.concatenate([f.counts for f in filters]))

    def parts(self, bits: int) -> list[tuple[int, QuotientFilter]]:
        """The filter cut into ranges of quotients by their leading ``bits``, without empty ones."""
        ends = np.searchsorted(self.keys[:, 0] >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        return [(k, QuotientFilter(self.keys[a:b], self.counts[a:b])) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]

    def packed(self) -> bytes:
        """Range of quotients, keys per quotient, remainders and counts."""
        quotients = (self.keys[:, 0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
        least = int(quotients[0])
        held = np.bincount(quotients - least)
        low = np.ascontiguousarray(self.keys[:, 0]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BYTES]
        small = np.minimum(self.counts, LARGE)
        head = np.array([len(self), self.keys.shape[1], least, len(held)], np.int64)
        large = self.counts[small == LARGE].astype(np.int64)
        return b"".join([head.tobytes(), held.astype(np.uint32).tobytes(), low.tobytes(), self.keys[:, 1:].tobytes(), small.astype(np.uint8).tobytes(), large.tobytes()])

    @classmethod
    def unpacked(cls, data: bytes) -> QuotientFilter:
        n, width, least, places = np.frombuffer(data, np.int64, 4).tolist()
        at = 32

        def take(kind: type, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        quotients = np.repeat(np.arange(least, least + places, dtype=np.uint64), take(np.uint32, places))
        first = np.zeros((n, 8), np.uint8)
        first[:, :REMAINDER_BYTES] = take(np.uint8, n * REMAINDER_BYTES).reshape(n, -1)
        keys = np.empty((n, width), np.uint64)
        keys[:, 0] = first.view("<u8")[:, 0] | (quotients << np.uint64(64 - QUOTIENT_BITS))
        keys[:, 1:] = take(np.uint64, n * (width - 1)).reshape(n, -1)
        counts = take(np.uint8, n).astype(np.int64)
        counts[counts == LARGE] = take(np.int64, int((counts == LARGE).sum()))
        return cls(keys, counts)
