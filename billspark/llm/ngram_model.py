"""Log-probabilities of documents under a word trigram model.

Words are lower-cased runs of anything but white space; every text ends with
an end token, which is also the context of the next text's first word.

Counting.  Every word, pair and triple of the training texts is in the model
with its exact count, however rare it is, so a larger corpus always teaches
more.

Model.  Probabilities are smoothed.  After a pair, a discount is taken off each
count and goes to the words by their probability after the second word alone.
After one word, the counts are joined by ``_PRIOR`` more tokens, spread by the
probability of single words.  Unknown words get the share of one word out of the
discount of all words.  A pair's count so serves both as a context and as a word
after another, and nothing has to be known of a frequent word but its count.

Storage.  Words and pairs are contexts, told apart by hashes; each leads to the
words that follow it.  This trie is cut into parts by ranges of the hashes; the
number of parts follows the size of the corpus.  A part holds, context by
context, the words that follow, as one increasing sequence: each context's words
are counted on from the last number of the context before.  Sequences and
pointers are Elias-Fano coded.  Each part is built by one task, which then
answers what the documents ask of it, so no machine holds the model.  Only words
after a pair are kept this way, so a frequent word makes no part large.

Scoring.  Texts are taken in blocks.  A block sends each of its n-grams once,
with its count in the rows that teach the model; the same message asks for the
count in all of them.  The texts are then read a second time and put together
with the answers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billspark.llm import elias_fano
from billspark.llm.rows import utf8
from billspark.sources.storage import new_run_dir, write_version

_DISCOUNT = 0.75
_PRIOR = 500.0
_BLOCK = 5 << 20  # bytes of text counted or scored at once
_PART = 1 << 23  # bytes of text per part of the trie; keeps its contexts below 2^23
_SPARE_BITS = 20  # bits of a context's hash beyond those that number the corpus's bytes
_WORD_BITS = 32  # of a word's hash after a pair
_ROW = "part int, chunk long, source int, a binary, b binary, c binary, d binary, e binary"
_NO_CHUNK = 0  # of n-grams that only teach, and of totals
_TEXTS = -1  # as source: the block's own texts


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text without its end token."""
    return (text or b"").lower().split()


def _pack(numbers: np.ndarray, width: int = 8) -> bytes:
    """The lowest bytes of 64-bit numbers, place by place, and compressed."""
    data = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, width: int = 8) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    data = pa.decompress(data[8:], size, "zstd", asbytes=True)
    out = np.zeros((size // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<i8").ravel()


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given spans, one span after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, and for each code its place among them."""
    bits = len(codes).bit_length()
    if not len(codes) or int(codes.max()).bit_length() + bits > 63:
        return np.unique(codes, return_inverse=True)
    # Sorting numbers that carry their place is much faster than sorting places.
    both = np.sort(codes << bits | np.arange(len(codes)))
    codes, place = both >> bits, np.empty(len(both), np.int64)
    fresh = np.append(True, codes[1:] != codes[:-1])
    place[both & (1 << bits) - 1] = np.cumsum(fresh) - 1
    return codes[fresh], place


def _read(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens, from the end token 0 with which they begin, and each number's hash."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = [numbers[b""]]
    for text in texts:
        ids.extend(map(numbers.__getitem__, tokens(text)))
        ids.append(0)
    hashes = b"".join([blake2b(word, digest_size=8).digest() for word in numbers])
    return np.array(ids, np.int64), np.frombuffer(hashes, "<i8")


class Block:
    """The n-grams of some texts, each once, grouped by contexts in order of their hashes.

    ``ids`` and ``hashes`` are as ``_read`` gives them, ``bits`` is the length
    of a context's hash.  ``times`` and ``counts`` say how often a context and a
    word after it end in one of the tokens marked in ``taught``.
    """

    def __init__(self, ids: np.ndarray, hashes: np.ndarray, bits: int, taught: np.ndarray | None = None):
        self.ids, self.bits, n = ids, bits, len(hashes)
        pairs, pair = _numbered(ids[:-1] * n + ids[1:])
        self.pair = pair + n
        # No context reaches into another text.
        self.inner = np.flatnonzero(ids[1:-1] != 0) + 1
        triples, self.triple = _numbered(pair[self.inner - 1] * n + ids[self.inner + 1])
        first, second = (hashes[x].view(np.uint64) for x in (pairs // n, pairs % n))
        mixed = np.concatenate([hashes.view(np.uint64), first * np.uint64(0x9E3779B97F4A7C15) + second])
        # The last bit tells single words from pairs.
        contexts = (mixed >> np.uint64(64 - bits)).view(np.int64) & ~1
        contexts[:n] |= 1
        sizes = np.bincount(triples // n + n, minlength=len(contexts))
        self.by_hash = np.argsort(contexts)
        self.contexts, self.sizes = contexts[self.by_hash], sizes[self.by_hash]
        self.order = _spans((np.cumsum(sizes) - sizes)[self.by_hash], self.sizes)
        self.words = (hashes & (1 << _WORD_BITS) - 1)[(triples % n)[self.order]]
        if taught is not None:
            seen = np.concatenate([ids[1:][taught[1:]], self.pair[taught[1:]]])
            self.times = np.bincount(seen, minlength=len(contexts))[self.by_hash]
            self.counts = np.bincount(self.triple[taught[self.inner + 1]], minlength=len(triples))[self.order]

    @classmethod
    def of(cls, texts: list[bytes | None], taught: list[bool], bits: int = 60) -> Block:
        """The block of some texts, of which those marked in ``taught`` teach the model."""
        ids, hashes = _read(texts)
        sizes = np.diff(np.flatnonzero(ids == 0))
        return cls(ids, hashes, bits, np.append(False, np.repeat(np.array(taught, bool), sizes)))

    def parts(self, n: int) -> Iterator[tuple[int, slice, slice]]:
        """Each part of the trie with its contexts and the words after them."""
        edges = np.searchsorted((self.contexts >> self.bits - 31) * n >> 31, np.arange(n + 1))
        grams = np.concatenate([[0], np.cumsum(self.sizes)])[edges]
        for part in np.flatnonzero(edges[1:] > edges[:-1]).tolist():
            yield part, slice(edges[part], edges[part + 1]), slice(grams[part], grams[part + 1])

    def log_tokens(self, times: np.ndarray, kinds: np.ndarray, counts: np.ndarray, all_tokens: int,
                   all_types: int) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in training, and its log10 probability after the tokens before it.

        ``times`` and ``counts`` are those of all training texts, ``kinds`` says
        how many different words follow a pair there.
        """
        count, types, triple = (np.empty(len(x), np.int64) for x in (times, kinds, counts))
        count[self.by_hash], types[self.by_hash], triple[self.order] = times, kinds, counts
        known, pair = count[self.ids[1:]], count[self.pair]
        if not all_tokens:
            return known, np.zeros(len(known))
        chance = (np.maximum(known - _DISCOUNT, 0) + _DISCOUNT * all_types / (all_types + 1)) / all_tokens
        chance = (pair + _PRIOR * chance) / (count[self.ids[:-1]] + _PRIOR)
        before, shorter = self.pair[self.inner - 1], chance[self.inner]
        longer = np.maximum(triple[self.triple] - _DISCOUNT, 0) + _DISCOUNT * types[before] * shorter
        chance[self.inner] = np.where(count[before] > 0, longer / np.maximum(count[before], 1), shorter)
        return known, np.log10(chance)


class TriePart:
    """Counts of the n-grams whose contexts fall into one range of hashes."""

    def __init__(self, blocks: list[tuple[np.ndarray, ...]]):
        """``blocks`` has contexts, how many words follow each, these words, and the counts of both."""
        none = np.zeros(0, np.int64)
        contexts, sizes, words, times, counts = (np.concatenate(x) for x in zip((none,) * 5, *blocks))
        taught = times > 0
        all_contexts, place = _numbered(contexts[taught])
        self._times = np.bincount(place, times[taught], len(all_contexts)).astype(np.int64)
        owner = np.zeros(len(contexts), np.int64)
        owner[taught] = place
        taught = counts > 0
        grams, place = _numbered((np.repeat(owner, sizes) << _WORD_BITS | words)[taught])
        self._counts = np.bincount(place, counts[taught], len(grams)).astype(np.int64)
        context, word = grams >> _WORD_BITS, (grams & (1 << _WORD_BITS) - 1) + 1
        begins = np.searchsorted(context, np.arange(len(all_contexts) + 1))
        # Each context's words go on from the last number of the one before.
        last = np.where(begins[1:] > begins[:-1], np.append(word, 0)[begins[1:] - 1], 0)
        base = np.cumsum(last) - last
        coded = lambda values: elias_fano.EliasFano(elias_fano.encode(values))
        self._contexts, self._words = coded(all_contexts), coded(word + base[context])
        self._begins = coded(begins + np.arange(len(begins)))  # strictly increasing, as the code wants it
        single = all_contexts & 1 == 1
        self.tokens, self.types = int(self._times[single].sum()), int(single.sum())

    def find(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """The counts of contexts, how many different words follow each, and the counts of the words after them."""
        times, kinds, counts = (np.zeros(len(x), np.int64) for x in (contexts, contexts, words))
        place = self._contexts.find(contexts)
        known = np.flatnonzero(place >= 0)
        times[known] = self._times[place[known]]
        known = known[sizes[known] > 0]
        if len(known):
            where, place, sizes, starts = known, place[known], sizes[known], (np.cumsum(sizes) - sizes)[known]
            begin, end = self._begins.get(place) - place, self._begins.get(place + 1) - place - 1
            kinds[where] = end - begin
            base = np.where(begin > 0, self._words.get(np.maximum(begin - 1, 0)), 0) if self._words.size else begin
            grams = _spans(starts, sizes)
            begin, end, base = (np.repeat(x, sizes) for x in (begin, end, base))
            at = self._words.find(base + words[grams] + 1)
            hit = (at >= begin) & (at < end)
            counts[grams[hit]] = self._counts[at[hit]]
        return times, kinds, counts


def _batch(*row) -> pa.RecordBatch:
    names = [column.split()[0] for column in _ROW.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int32()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes | None], pa.Table]]:
    """Texts of about ``_BLOCK`` bytes together, with their rows, however the rows are batched."""
    texts, rows, size = [], [], 0
    for batch in batches:
        start = 0
        for i, text in enumerate(utf8(batch)):
            if texts and size + len(text or b"") > _BLOCK:
                yield texts, pa.Table.from_batches([*rows, batch.slice(start, i - start)])
                texts, rows, size, start = [], [], 0, i
            texts.append(text)
            size += len(text or b"")
        rows.append(batch.slice(start))
    if texts:
        yield texts, pa.Table.from_batches(rows)


def _chunk(ids: np.ndarray, hashes: np.ndarray) -> int:
    """A name for a block, by its tokens; blocks of the same name ask for the same."""
    digest = blake2b(ids.tobytes() + hashes.tobytes(), digest_size=8)
    return int.from_bytes(digest.digest(), "little", signed=True) | 1


def _ask(rows: DataFrame, parts: int, bits: int, scored: bool) -> DataFrame:
    """The n-grams of ``rows`` for the parts of the trie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, batch in _blocks(batches):
            ids, hashes = _read(texts)
            taught = np.repeat(batch["taught"].to_numpy(), np.diff(np.flatnonzero(ids == 0)))
            block = Block(ids, hashes, bits, np.append(False, taught))
            chunk = _chunk(ids, hashes) if scored else _NO_CHUNK
            for part, contexts, grams in block.parts(parts):
                yield _batch(part, chunk, part, _pack(np.diff(block.contexts[contexts], prepend=0)),
                             _pack(block.sizes[contexts]), _pack(block.words[grams], _WORD_BITS // 8),
                             _pack(block.times[contexts]), _pack(block.counts[grams]))

    return rows.mapInArrow(run, _ROW)


def _texts(rows: DataFrame) -> DataFrame:
    """The tokens of each block of ``rows``, and the ids of its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, batch in _blocks(batches):
            ids, hashes = _read(texts)
            names = batch.select(["id"]).combine_chunks().to_batches()[0]
            yield _batch(None, _chunk(ids, hashes), _TEXTS, _pack(ids, 4), _pack(hashes),
                         names.schema.serialize().to_pybytes(), names.serialize().to_pybytes(), None)

    return rows.mapInArrow(run, _ROW)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a part of the trie from all n-grams sent to it, then answer each block."""
    sent = list(_rows(batches))

    def grams(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.cumsum(_unpack(row["a"])), _unpack(row["b"]), _unpack(row["c"], _WORD_BITS // 8)

    trie = TriePart([(*grams(row), _unpack(row["d"]), _unpack(row["e"])) for row in sent])
    for row in sent:
        if row["chunk"] != _NO_CHUNK:
            yield _batch(row["part"], row["chunk"], row["source"], *map(_pack, trie.find(*grams(row))), None, None)
    yield _batch(None, _NO_CHUNK, 0, _pack(np.array([trie.tokens, trie.types])), None, None, None, None)


def score(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model of the texts of ``training``.

    ``training`` is a table, or a condition for those rows of ``docs`` that
    teach the model, which saves reading and sending them twice.

    Returns ``id``, ``n_tokens`` (words and the end token), ``n_known`` (those
    that occur in training), ``train_tokens``, ``base_score`` and ``score``:
    log10 probabilities of the text by words alone, with 0.1 added to each
    count, and by the model.  Null texts count as empty, in training too.
    Repeated rows are scored each on its own; ids can be of any type.

    ``docs`` is read twice and must give its rows in the same order, as stored
    tables do; if it does not, the job fails.
    """
    text = F.col(text_col).alias("text")
    own = F.lit(False) if isinstance(training, DataFrame) else F.coalesce(training, F.lit(False))
    scored = docs.select(F.col(id_col).alias("id"), text, own.alias("taught"))
    sources = [(scored.select("text", "taught"), True)]
    if isinstance(training, DataFrame):
        sources.append((training.select(text, F.lit(True).alias("taught")), False))
    size = sum(rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0 for rows, _ in sources)
    parts, bits = size // _PART + 1, min(63, max(32, size.bit_length() + _SPARE_BITS))
    asked = reduce(DataFrame.union, [_ask(rows, parts, bits, asks) for rows, asks in sources])
    answers = write_version(asked.repartitionById(parts, "part").mapInArrow(_answer, _ROW),
                            f"{new_run_dir(docs.sparkSession, 'ngrams')}/answers")
    totals = [_unpack(bytes(r.a)) for r in answers.where(F.col("chunk") == _NO_CHUNK).select("a").toLocalIterator()]
    total, types = (int(x) for x in np.sum(totals, axis=0)) if totals else (0, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda row: row["chunk"]):
            texts, found = [], {}
            for row in rows:  # the texts come first
                if row["source"] == _TEXTS:
                    texts.append(row)
                elif row["source"] not in found:
                    found[row["source"]] = [_unpack(row[name]) for name in "abc"]
            if not texts or not found:
                raise RuntimeError("the documents came in another order when read again; store them first")
            block = Block(_unpack(texts[0]["a"], 4), _unpack(texts[0]["b"]), bits)
            known, log = block.log_tokens(*map(np.concatenate, zip(*found.values())), total, types)
            ends = np.flatnonzero(block.ids[1:] == 0)
            starts = np.concatenate([[0], ends[:-1] + 1])
            base = np.log10((known + 0.1) / (total + 0.1 * (types + 1)))
            for row in texts:
                names = pa.ipc.read_record_batch(row["d"], pa.ipc.read_schema(pa.py_buffer(row["c"])))
                yield pa.RecordBatch.from_arrays(
                    [names.column(0), pa.array(ends - starts + 1),
                     pa.array(np.add.reduceat((known > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(ends), total)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(log, starts))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (answers.where(F.col("chunk") != _NO_CHUNK).union(_texts(scored.select("id", "text")))
            .repartition("chunk").sortWithinPartitions("chunk", "source")
            .mapInArrow(run, f"id {scored.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, "
                             "train_tokens long, base_score double, score double"))
