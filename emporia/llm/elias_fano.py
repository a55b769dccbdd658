"""Elias-Fano coded monotone sequences with vectorised search.

A value's low bits are packed at fixed width; its high bits are the number of
zeros before its one in a bit vector.  Together they take about two bits per
value more than the logarithm of the mean gap, and single values are found
without decoding the rest.  All parts are flat arrays that can be mapped from
a file.
"""

from __future__ import annotations

import numpy as np

from emporia.llm.token_files import pack_ids

ONE = np.uint64(1)


def encode(values: np.ndarray) -> list[np.ndarray]:
    """Arrays that :class:`EliasFano` reads; ``values`` ascend."""
    count = len(values)
    top = int(values[-1]) if count else 0
    width = max(0, ((top + 1) // max(count, 1)).bit_length() - 1)
    high = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    size = (int(high[-1]) if count else 0) + 2  # Ends with a zero.
    bits = np.zeros(-(-size // 64) * 64, np.uint8)
    bits[high] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    low = pack_ids(values & np.uint64((1 << width) - 1), width) if width else b""
    # Eight spare bytes let every packed value be read as one 64-bit word.
    return [np.array([count, width], np.int64), words, ones, np.frombuffer(low + bytes(8), np.uint8)]


class EliasFano:
    """Search in the arrays of :func:`encode`, for many values at once."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, ones: np.ndarray, low: np.ndarray):
        self.count, self.width = map(int, sizes)
        self.words, self.ones = words, ones
        self.zeros = np.arange(len(ones)) * 64 - ones
        self.low = np.lib.stride_tricks.as_strided(low[:8].view("<u8"), (len(low) - 7,), (1,))

    def _select(self, number: np.ndarray, bit: bool) -> np.ndarray:
        """Place of the one or zero with this number."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, number, "right") - 1
        left = (number - before[word]).astype(np.uint8)
        value = self.words[word] if bit else ~self.words[word]
        place = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count(value & np.uint64((1 << half) - 1))
            beyond = left >= lower
            left = left - lower * beyond
            place += half * beyond
            value = value >> (np.uint64(half) * beyond)
        return place

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(index), np.uint64)
        bit = index * self.width
        return (self.low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)

    def values(self, index: np.ndarray) -> np.ndarray:
        """The values at these places."""
        high = (self._select(index, True) - index).astype(np.uint64)
        return high << np.uint64(self.width) | self._low(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1 where the sequence does not have it."""
        high = (values >> np.uint64(self.width)).astype(np.int64)
        found = np.full(len(values), -1)
        open_ = np.flatnonzero(high < self.zeros[-1])
        bucket = high[open_]
        # Values with equal high bits lie between two neighbouring zeros.
        last = self._select(bucket, False) - bucket
        at = np.where(bucket > 0, self._select(np.maximum(bucket - 1, 0), False) - bucket + 1, 0)
        target = values[open_] & np.uint64((1 << self.width) - 1)
        # Halve the open ranges; a dense stretch can put many values in one of them.
        while len(open_):
            inside = at < last
            open_, at, last, target = open_[inside], at[inside], last[inside], target[inside]
            middle = (at + last) >> 1
            low = self._low(middle)
            same = low == target
            found[open_[same]] = middle[same]
            last = np.where(low < target, last, middle)
            at = np.where(low < target, middle + 1, at)
            last[same] = 0
        return found
