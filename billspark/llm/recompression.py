"""A grammar of many word sequences that tells how far two places read alike.

Recompression shortens all sequences together, in turns: every block of equal
symbols becomes one symbol, then pairs of neighbours become one, where the
first is of the left kind and the second of the right kind.  Kinds change from
turn to turn, so that each sequence ends as a single symbol, after a number of
turns that grows with the logarithm of its length.

Equal stretches are rewritten equally but for their ends.  So two places are
compared from turn to turn: in each, at most one symbol (or one block) is read
before both stand at the border of longer symbols.  Where they differ, the way
leads back down to the single words.  Many places are followed at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Turn(NamedTuple):
    """The symbols before a turn, and how the turn groups them."""

    symbols: np.ndarray
    group: np.ndarray  # of each symbol; one more entry for the end
    begin: np.ndarray  # of each group; one more entry for the end
    blocks: bool


def _grouped(symbols: np.ndarray, first: np.ndarray, blocks: bool) -> _Turn:
    group = np.append(np.cumsum(first) - 1, first.sum())
    return _Turn(symbols, group, np.append(np.flatnonzero(first), len(symbols)), blocks)


class Grammar:
    """Sequences of numbered words, searched for common extensions."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        """``words`` holds the sequences one after the other, ``sizes`` their lengths."""
        n = len(sizes)
        fences = int(words.max(initial=-1)) + 1  # numbers from here on stand once each, between sequences
        self.starts = np.cumsum(sizes) - sizes + np.arange(1, n + 1)
        places = np.arange(len(words)) + np.repeat(np.arange(1, n + 1), sizes)
        symbols = np.full(len(words) + n + 1, -1, np.int64)
        symbols[places] = words
        symbols[symbols < 0] = fences + np.arange(n + 1)
        self.words, self._turns = symbols, []
        fresh, least = fences + n + 1, 2 * n + 1 - int((sizes == 0).sum())
        while len(symbols) > least:
            first = np.append(True, symbols[1:] != symbols[:-1])
            if not first.all():
                turn = _grouped(symbols, first, True)
                symbols, fresh = self._rename(turn, fresh)
            mixed = (symbols * 0x9E3779B1 + len(self._turns) * 0x85EBCA77) & 0xFFFFFFFF
            left = (mixed ^ mixed >> 15) * 0x2C1B3C6D >> 17 & 1 == 1
            fence = (symbols >= fences) & (symbols <= fences + n)
            second = np.append(False, (left & ~fence)[:-1] & ~(left | fence)[1:])
            turn = _grouped(symbols, ~second, False)
            symbols, fresh = self._rename(turn, fresh)

    def _rename(self, turn: _Turn, fresh: int) -> tuple[np.ndarray, int]:
        """One symbol for each group, the same for equal groups; groups of one keep theirs."""
        self._turns.append(turn)
        begin, sizes = turn.begin[:-1], np.diff(turn.begin)
        out = turn.symbols[begin]
        long = np.flatnonzero(sizes > 1)
        second = sizes[long] if turn.blocks else turn.symbols[begin[long] + 1]
        _, name = np.unique(out[long] * (int(second.max(initial=0)) + 1) + second, return_inverse=True)
        out[long] = fresh + name
        return out, fresh + int(name.max(initial=-1)) + 1

    def _read(self, turn: _Turn, a: np.ndarray, b: np.ndarray, back: int) -> tuple[np.ndarray, ...]:
        """Move over the next symbol (or block) if it is equal; also tells if both ends are borders then."""
        same = turn.symbols[a - back] == turn.symbols[b - back]
        left = [np.abs(turn.begin[turn.group[at - back] + 1 - back] - at) for at in (a, b)]
        step = np.where(same, np.minimum(*left) if turn.blocks else 1, 0) * (1 - 2 * back)
        return a + step, b + step, same & (left[0] == left[1])

    def extend(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words read alike after the places ``a`` and ``b``, or before them.

        Places count in ``words``; the two of a pair differ and lie in one sequence.
        """
        start, back = a, int(back)
        a, b, level = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        open_ = np.arange(len(a))
        for turn in self._turns:
            if not len(open_):
                break
            x, y = a[open_], b[open_]
            inner = np.flatnonzero((turn.begin[turn.group[x]] != x) | (turn.begin[turn.group[y]] != y))
            x[inner], y[inner], even = self._read(turn, x[inner], y[inner], back)
            on = np.ones(len(open_), bool)
            on[inner] = even
            a[open_], b[open_] = np.where(on, turn.group[x], x), np.where(on, turn.group[y], y)
            open_ = open_[on]
            level[open_] += 1
        for below in range(int(level.max(initial=0)) - 1, -1, -1):
            turn = self._turns[below]
            at = np.flatnonzero(level > below)
            a[at], b[at], _ = self._read(turn, turn.begin[a[at]], turn.begin[b[at]], back)
        return np.abs(a - start)
