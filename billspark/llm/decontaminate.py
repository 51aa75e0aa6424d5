"""Detection of benchmark passages in documents.

Benchmark texts are cut into windows of consecutive words.  All windows go
into one Aho-Corasick automaton whose alphabet are the benchmark's words: a
document becomes a string of one symbol per word, the automaton finds every
window in one pass over it, and the words found are mapped to their places in
the original text.

The automaton is sent to every task, so the benchmark is taken in blocks of
bounded size.  A benchmark of usual size is one block; each further block
adds a pass over the documents, which are written in between, so that no task
ever holds two automata.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billspark.llm.rows import carry, restore, utf8
from billspark.sources.storage import new_run_dir, write_version

BLOCK_BYTES = 1 << 20  # benchmark text per automaton, which takes about 70 times as much memory

# Digits, letters and all non-ASCII characters make up words; the rest parts them.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile("[0-9A-Za-z\x80-\U0010FFFF]+")  # the same words in a string
_RUNS = "array<struct<first:long,end:long>>"
_FOUND = f"n_words long, runs {_RUNS}, chars {_RUNS}, items array<string>"


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(_WORDS).split()


def _symbol(number: int) -> str:
    """A character for each number from 0; 0 stands for words of no benchmark item."""
    return chr(number if number < 0xD800 else number + 0x800)


class Windows:
    """The windows of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self._symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, text in items:
            line = "".join(self._symbols.setdefault(word, _symbol(len(self._symbols) + 1))
                           for word in words(text))
            for i in range(max(1, len(line) - size + 1) if line else 0):
                owners.setdefault(line[i:i + size], set()).add(item)
        self._search = ahocorasick.Automaton()
        for window, ids in owners.items():
            self._search.add_word(window, (len(window), ids))
        self._search.make_automaton()
        self._empty = not owners

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (first, one past the last) of all windows found, and their items."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self._empty:
            symbols = self._symbols.get
            line = "".join([symbols(word, "\0") for word in text])
            for last, (count, ids) in self._search.iter(line):
                spans.append((last + 1 - count, last + 1))
                items |= ids
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    runs: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((first, end))
    return runs


def places(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where runs of words begin and end in the characters of a text."""
    spans = [word.span() for word in _WORD.finditer(text)]
    return [(spans[first][0], spans[end - 1][1]) for first, end in runs]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``, one block at least."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    block, size = [], 0
    for item, text in items.where("id is not null and text is not null").toLocalIterator():
        block.append((item, text.encode()))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def _scan(rows: DataFrame, items: list[tuple[str, bytes]], size: int) -> DataFrame:
    """Add what a block of benchmark items hits to what earlier blocks have hit."""
    out = StructType([f for f in rows.schema.fields if f.name in ("id", "text", "rest")]
                     + StructType.fromDDL(_FOUND).fields)
    sent = rows.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Windows(sent.value, size)
        for batch in batches:
            earlier = (batch.select(["runs", "items"]).to_pylist()
                       if "runs" in batch.schema.names else [])
            counts, runs, chars, found = [], [], [], []
            as_runs = lambda spans: [{"first": a, "end": b} for a, b in spans]
            for i, text in enumerate(utf8(batch)):
                parts = words(text)
                spans, ids = search.find(parts)
                if earlier:
                    spans += [(run["first"], run["end"]) for run in earlier[i]["runs"]]
                    ids = ids.union(earlier[i]["items"])
                counts.append(len(parts))
                spans = merged(spans)
                runs.append(as_runs(spans))
                chars.append(as_runs(places(batch.column("text")[i].as_py(), spans) if spans else []))
                found.append(sorted(ids))
            run_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in ("id", "text", "rest")]
                + [pa.array(counts, pa.int64()), pa.array(runs, run_type), pa.array(chars, run_type),
                   pa.array(found, pa.list_(pa.string()))], names=out.names)

    return rows.mapInArrow(run, out)


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with what they share with a benchmark.

    A document word is hit if it lies in an occurrence of ``window``
    consecutive words of a benchmark item; an item with fewer words counts
    whole.  Appended are ``n_words``; ``hit_words``, the runs of hit words as
    (first, one past the last), counted from 0; ``hit_chars``, the same runs in
    characters of the text; ``n_hit``, the words in them; and ``items``, the ids of the items found, sorted as strings.  Texts that
    are null or have no words have no hits; items without an id or without
    words hit nothing.  Repeated rows are treated alike.
    """
    rows = carry(docs, id_col, text_col)
    folder = new_run_dir(docs.sparkSession, "decontaminate")
    for number, block in enumerate(_blocks(benchmark, item_col, item_text_col)):
        if number:
            rows = write_version(rows, f"{folder}/block-{number}")
        rows = _scan(rows, block, window)
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return restore(rows, docs, id_col, text_col, {
        "n_words": "n_words", "hit_words": "runs", "hit_chars": "chars", "n_hit": hit, "items": "items"})
