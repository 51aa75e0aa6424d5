"""Elias-Fano coding of increasing integers, searched by many queries at once.

The low bits of each number are packed side by side; the high bits are
written in unary, so a number costs about two bits more than its low part.
Everything is a flat array and can be read from a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 64  # high bits per entry of the rank table
_POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_NTH_ONE = np.array([[([j for j in range(8) if i >> j & 1] + [0] * 8)[n] for n in range(8)]
                     for i in range(256)], np.int64)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays that stand for strictly increasing, non-negative ``values``."""
    n = len(values)
    values = values.astype(np.int64)
    top = int(values[-1]) if n else 0
    width = max(0, (top // max(1, n)).bit_length() - 1)
    low = np.zeros((n, width), np.uint8)
    for bit in range(width):
        low[:, bit] = values >> bit & 1
    packed = np.packbits(low.ravel(), bitorder="little")
    high = np.zeros(-(-(n + (top >> width) + 2) // _BLOCK) * _BLOCK, np.uint8)
    high[(values >> width) + np.arange(n)] = 1
    ones = high.reshape(-1, _BLOCK).sum(1)
    return {"low": np.concatenate([packed, np.zeros(8, np.uint8)]),
            "high": np.packbits(high, bitorder="little"),
            "ranks": np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32),
            "shape": np.array([n, width], np.int64)}


class EliasFano:
    """Reads what ``encode`` has written; all queries and answers are arrays."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._low, self._high, self._ranks = arrays["low"], arrays["high"], arrays["ranks"].astype(np.int64)
        self.size, self._width = (int(x) for x in arrays["shape"])
        self._zero_ranks = np.arange(len(self._ranks)) * _BLOCK - self._ranks

    def _select(self, nth: np.ndarray, one: bool) -> np.ndarray:
        """Position of the ``nth`` (from 0) one or zero among the high bits."""
        ranks = self._ranks if one else self._zero_ranks
        block = np.searchsorted(ranks, nth, "right") - 1
        left = nth - ranks[block]
        data = self._high.reshape(-1, _BLOCK // 8)[block]
        if not one:
            data = ~data
        upto = np.cumsum(_POPCOUNT[data], axis=1, dtype=np.uint8)
        byte = (upto <= left[:, None]).sum(1)
        row = np.arange(len(nth))
        left = left - np.where(byte > 0, upto[row, byte - 1], 0)
        return block * _BLOCK + byte * 8 + _NTH_ONE[data[row, byte], left]

    def _low_bits(self, index: np.ndarray) -> np.ndarray:
        at = index * self._width
        first = at >> 3
        data = np.zeros(len(index), np.int64)
        for i in range((self._width + 14) // 8):
            data |= self._low[first + i].astype(np.int64) << (8 * i)
        return data >> (at & 7) & ((1 << self._width) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        return (self._select(index, True) - index << self._width) | self._low_bits(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1; values above the last number are not found."""
        if not self.size or not len(values):
            return np.full(len(values), -1)
        high = values >> self._width
        inside = (values >= 0) & (values <= self.get(np.array([self.size - 1]))[0])
        high = np.where(inside, high, 0)
        begin = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) + 1 - high, 0)
        end = np.where(inside, self._select(high, False) - high, begin)
        wanted = values & ((1 << self._width) - 1)
        stop = end.copy()
        while True:  # all binary searches take a step
            open_ = np.flatnonzero(begin < end)
            if not len(open_):
                break
            middle = begin[open_] + end[open_] >> 1
            less = self._low_bits(middle) < wanted[open_]
            begin[open_] = np.where(less, middle + 1, begin[open_])
            end[open_] = np.where(less, end[open_], middle)
        hit = begin < stop
        hit[hit] = self._low_bits(begin[hit]) == wanted[hit]
        return np.where(hit, begin, -1)
