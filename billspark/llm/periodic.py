"""Stretches of a text that repeat themselves: the same words over and over.

A run is a stretch of words with a period (words that far apart are equal)
that no neighbouring word continues.  Broken crawls and templates leave runs of
hundreds of repeats; a model learns nothing from all but the first.

A run of many repeats cannot hide between the places of a grid that is wide in
proportion to its period, so few places are looked at: about n log n for a text
of n words, over all periods.  Where the words a period apart are equal, and
one of their neighbours too, the stretch is measured exactly, both ways, on a
grammar of the texts (see ``recompression``).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.llm.recompression import Grammar
from billspark.llm.rows import add_columns, carry, pieces, restore, utf8

_BLOCK = 1 << 22  # bytes of text searched at once
_PLACES = 1 << 20  # grid places looked at at once


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items, its owner and its number from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _candidates(words: np.ndarray, sizes: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, ...]:
    """Sequence, place in it and period wherever a run may pass."""
    starts, found = np.cumsum(sizes) - sizes, []
    text, period = _spread(np.where(sizes >= least, sizes // repeats, 0))
    period += 1
    step = np.maximum(least - period, (repeats - 1) * period)
    counts = -(-(sizes[text] - period) // step)
    equal = lambda i, period: words[i] == words[i + period]
    for part in _parts(counts, _PLACES):
        owner, nth = _spread(counts[part])
        t, p = text[part][owner], period[part][owner]
        place = nth * step[part][owner]
        at = starts[t] + place
        hit = np.flatnonzero(equal(at, p))
        t, p, place, at = t[hit], p[hit], place[hit], at[hit]
        # Runs are longer than their grid, so a neighbour of the place must agree too.
        after, before = place + p + 1 < sizes[t], place > 0
        near = (after & equal(np.where(after, at + 1, at), p)) | (before & equal(np.where(before, at - 1, at), p))
        found.append((t[near], place[near], p[near]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _parts(counts: np.ndarray, limit: int) -> list[slice]:
    """Cut ``counts`` into runs that add up to about ``limit``, one item at least."""
    if not len(counts):
        return []
    edges = np.flatnonzero(np.diff(np.cumsum(counts) // limit, prepend=-1))
    return [slice(a, b) for a, b in zip(edges, [*edges[1:], len(counts)])]


def runs_of(words: np.ndarray, sizes: np.ndarray, least: int = 6, repeats: int = 4) -> np.ndarray:
    """Rows (sequence, start, period, length) of all runs of numbered words, in that order.

    ``words`` holds the sequences one after the other, ``sizes`` their lengths.
    A run has ``least`` words or more and ``repeats`` times its smallest period.
    """
    text, place, period = _candidates(words, sizes, least, repeats)
    # Only texts with a candidate need a grammar.
    used, text = np.unique(text, return_inverse=True)
    wanted = np.zeros(len(sizes), bool)
    wanted[used] = True
    grammar = Grammar(words[np.repeat(wanted, sizes)], sizes[used])
    found = []
    for at in range(0, len(text), _PLACES):
        t, q = text[at:at + _PLACES], period[at:at + _PLACES]
        a = grammar.starts[t] + place[at:at + _PLACES]
        before = grammar.extend(a, a + q, back=True)
        length = before + grammar.extend(a, a + q) + q
        keep = length >= np.maximum(least, repeats * q)
        rows = np.stack([t, a - before - grammar.starts[t], length, q], 1)[keep]
        found.append(np.unique(rows, axis=0))
    rows = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 4), np.int64)
    # The same stretch also shows up with multiples of its smallest period.
    rows = rows[np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(1))[:len(rows)]]
    rows = np.stack([used[rows[:, 0]], rows[:, 1], rows[:, 3], rows[:, 2]], 1)
    return rows[np.lexsort(rows.T[2::-1])]


def _search(texts: list[bytes | None], least: int, repeats: int) -> tuple[np.ndarray, list[int], list[bytes]]:
    """Runs of some texts, their numbers of words, and the texts without the repeats."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    split = [(text or b"").split() for text in texts]
    words = np.array([numbers[word] for text in split for word in text], np.int64)
    sizes = np.array(list(map(len, split)), np.int64)
    runs = runs_of(words, sizes, least, repeats)
    # A word goes if it lies in any run, after the run's first period.
    begin = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
    depth = np.bincount(begin + runs[:, 2], minlength=len(words) + 1)
    depth -= np.bincount(begin + runs[:, 3], minlength=len(words) + 1)
    kept, ends = np.cumsum(depth) == 0, np.cumsum(sizes)
    for text in np.unique(runs[:, 0]).tolist():
        keep = kept[ends[text] - sizes[text]:ends[text]].tolist()
        split[text] = [word for word, stays in zip(split[text], keep) if stays]
    return runs, sizes.tolist(), list(map(b" ".join, split))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6,
              repeats: int = 4) -> DataFrame:
    """``docs`` with their repeating stretches.

    Adds ``n_words``, ``runs`` (an array of start, period and length in words,
    in that order) and ``collapsed``: the text without the repeats, its words
    joined by single spaces.  A run has at least ``least`` words and ``repeats``
    (3 or more) times its smallest period.  Words are whatever stands between
    ASCII white space, compared exactly.  A null text has no words and collapses
    to an empty one.  Repeated rows are searched each on its own.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = utf8(batch)
        runs, words, collapsed = [np.zeros((0, 4), np.int64)], [], []
        for part in pieces([len(text or b"") for text in texts], _BLOCK):
            found, n, out = _search(texts[part], least, repeats)
            found[:, 0] += part.start
            runs.append(found)
            words += n
            collapsed += out
        runs = np.concatenate(runs)
        offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        items = pa.StructArray.from_arrays([pa.array(c) for c in runs.T[1:]], ["start", "period", "length"])
        return [pa.array(words, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), items),
                pa.array(collapsed, pa.binary()).cast(pa.string())]

    rows = add_columns(carry(docs, id_col, text_col),
                       "n_words long, runs array<struct<start: long, period: long, length: long>>, "
                       "collapsed string", compute)
    return restore(rows, docs, id_col, text_col, {c: F.col(c) for c in ("n_words", "runs", "collapsed")})
