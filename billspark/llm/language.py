"""Language identification by naive Bayes over hashed character n-grams.

A text is lower-cased and everything but letters becomes a space; its n-grams
are hashed into a fixed number of buckets.  Training counts buckets per
language inside the tasks and sums the counts; the smoothed log-probabilities
form one matrix (buckets x languages), which is broadcast.  Scoring adds up
the matrix rows of a text's n-grams in numpy, many texts at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.llm.rows import add_columns, carry, pieces, restore

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
TRAINING_ROWS = 50_000
_CELLS = 1 << 23  # matrix cells gathered at once
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool,
                       sys.maxunicode + 1)


def hashed_ngrams(texts: list[str], letters: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each character, per order; where each text
    begins; and whether it has a letter.  Two spaces follow each text."""
    lowered = [text.lower() + "  " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    starts = np.cumsum(sizes) - sizes
    is_letter = letters[codes]
    codes = np.where(is_letter, codes, np.uint32(32))
    grams = []
    for order in ORDERS:
        mixed = np.zeros(len(codes), np.uint32)
        blank = np.ones(len(codes), bool)
        for i in range(order):
            mixed[:len(codes) - i] += codes[i:] * _FACTORS[i]
            blank[:len(codes) - i] &= ~is_letter[i:]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        bucket = (mixed >> np.uint32(16)) % np.uint32(BUCKETS - 1) + np.uint32(1)
        grams.append(np.where(blank, np.uint32(0), bucket))  # bucket 0 tells nothing
    return grams, starts, np.logical_or.reduceat(is_letter, starts)


@dataclass
class LanguageModel:
    """Languages in order and, per bucket, the log-probability of each."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the whole texts of about ``max_rows`` labelled rows, drawn by hash.

    All labelled rows are used if there are no more.  Rows without a text or a
    language teach nothing; without any other row the model knows no language.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    share = min(1.0, max_rows / max(1, labelled.select("lang").count()))
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, seen = letter_table(), {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for part in pieces([len(t) for t in texts], 1 << 20):
                grams, starts, _ = hashed_ngrams(texts[part], letters)
                ends = [*starts[1:], len(grams[0])]
                for lang, i, j in zip(langs[part], starts, ends):
                    total = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    for gram in grams:
                        total += np.bincount(gram[i:j], minlength=BUCKETS)
                    total[0] += 1 - sum(int((g[i:j] == 0).sum()) for g in grams)
        for lang, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                ["lang", "bucket", "n"])

    cells = (labelled.mapInArrow(count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(cells["lang"].unique())
    totals = np.zeros((BUCKETS, len(languages)))
    totals[cells["bucket"], np.searchsorted(languages, cells["lang"])] = cells["n"]
    texts, totals[0] = totals[0].copy(), 0
    weights = np.log((totals + 0.5) / (totals.sum(0) + 0.5 * BUCKETS))
    weights[0] = 0
    priors = np.log(texts / max(1, texts.sum())) if languages else texts
    return LanguageModel(languages, weights.astype(np.float32), priors)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model knows no language.  Of equally likely languages the
    first by name is taken.
    """
    sent = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.weights, model.priors))
    tables: list[np.ndarray] = []

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        if not tables:
            tables.append(letter_table())
        languages, weights, priors = sent.value
        texts = [text or "" for text in batch.column("text").to_pylist()]
        names = np.array([*languages, "und"], object)
        best = np.full(len(texts), len(languages))
        score = np.zeros(len(texts))
        for part in pieces([len(t) for t in texts] if languages else [],
                           _CELLS // max(1, len(languages))):
            grams, starts, lettered = hashed_ngrams(texts[part], tables[0])
            total = np.tile(priors, (len(starts), 1))
            for gram in grams:
                total += np.add.reduceat(weights[gram], starts, axis=0)
            odds = np.exp(total - total.max(1, keepdims=True))
            best[part] = np.where(lettered, total.argmax(1), len(languages))
            score[part] = np.where(lettered, 1 / odds.sum(1), 0)
        return [pa.array(names[best], pa.string()), pa.array(score)]

    rows = add_columns(carry(docs, id_col, text_col), "lang_pred string, score double", predict)
    return restore(rows, docs, id_col, text_col, {"lang_pred": "lang_pred", "score": "score"})
