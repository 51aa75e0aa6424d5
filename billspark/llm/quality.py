"""Quality classifier learned from good and unlabelled documents.

Labels are trusted only where they mark a document as good; everything else
is unlabelled web text.  A linear model is fitted by minimising the
non-negative unbiased risk: with the share of good documents in the web text
(the class prior) given or estimated, the risk on the unseen bad class is the
risk on unlabelled text less the prior's part of good text, and that
difference is kept from falling below zero.

Features describe the form of the whole text: how often each ASCII character,
each of a few groups of characters and pairs of such groups occurs, and how
much of the text repeats itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billspark.llm.rows import add_columns, carry, pieces, restore, utf8

TRAINING_ROWS = 10_000
_CHUNK = 1 << 22  # bytes of text handled at once

# Groups of bytes: control, space, digit, upper case, lower case, full stop and
# comma, other signs, start and rest of longer UTF-8 characters.
_GROUP = np.select(
    [np.isin(np.arange(256), list(b"\n\t\r\x0b\x0c ")), np.arange(256) < 32,
     np.isin(np.arange(256), list(b"0123456789")),
     (np.arange(256) >= 65) & (np.arange(256) <= 90), (np.arange(256) >= 97) & (np.arange(256) <= 122),
     np.isin(np.arange(256), list(b".,")), np.arange(256) < 128, np.arange(256) >= 192],
    [1, 0, 2, 3, 4, 5, 6, 7], 8).astype(np.int64)
_GROUPS = 9
N_FEATURES = 128 + _GROUPS ** 2 + 5


def features(texts: list[bytes]) -> np.ndarray:
    """One row of features per UTF-8 text; an empty text gets zeros."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    data = np.frombuffer(b"".join([text + b"\n" for text in texts]), np.uint8)
    row = np.repeat(np.arange(len(texts)), sizes)
    group = _GROUP[data]
    low = data < 128
    chars = np.bincount(row[low] * 128 + data[low], minlength=128 * len(texts)).reshape(-1, 128)
    pairs = np.bincount(row[1:] * _GROUPS ** 2 + group[:-1] * _GROUPS + group[1:],
                        minlength=_GROUPS ** 2 * len(texts)).reshape(-1, _GROUPS ** 2)
    form = np.zeros((len(texts), 5))
    for i, text in enumerate(texts):
        words = text.split()
        if words:
            lines = text.split(b"\n")
            form[i] = (np.log1p(len(words)), len(set(words)) / len(words),
                       sum(a == b for a, b in zip(words, words[1:])) / len(words),
                       len(set(lines)) / len(lines), len(text) / len(words) / 10)
    shares = np.sqrt(np.hstack([chars, pairs]) / sizes[:, None])
    shares[sizes == 1] = 0
    return np.hstack([shares, form])


@dataclass
class QualityModel:
    """Weights of the scaled features and the offset."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        margin = np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
        rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss (Adam, full batches)."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, unlabelled = (np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))])
                        for x in (good, unlabelled))
    w = np.zeros(good.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p_good, p_web = (1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) for x in (good, unlabelled))
        bad_risk = -np.log1p(-np.minimum(p_web, 1 - 1e-12)).mean() + prior * np.log1p(
            -np.minimum(p_good, 1 - 1e-12)).mean()
        toward_bad = unlabelled.T @ p_web / len(p_web) - prior * (good.T @ p_good) / len(p_good)
        if bad_risk >= 0:
            slope = toward_bad - prior * (good.T @ (1 - p_good)) / len(p_good)
        else:  # the model explains unlabelled text better than it can know: step back
            slope = -toward_bad
        slope = slope + decay * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among unlabelled ones, from features of both.

    A model that tells good from unlabelled documents is fitted on one half of
    each.  Of the other half, unlabelled documents score above a threshold at
    least as often as the good ones among them do, so the ratio of both
    frequencies bounds the share; the threshold is that where the ratio, with
    a margin for chance, is the least.
    """
    rng = np.random.default_rng(3)
    good, unlabelled = good[rng.permutation(len(good))], unlabelled[rng.permutation(len(unlabelled))]
    model = fit(good[::2], unlabelled[::2], 0.5, steps=500)
    known, web = np.sort(model.score(good[1::2])), np.sort(model.score(unlabelled[1::2]))
    if not len(known) or not len(web):
        return 0.5
    above_known = 1 - np.arange(len(known)) / len(known)
    above_web = 1 - np.searchsorted(web, known) / len(web)
    chance = np.sqrt(np.log(40) / 2) * (len(known) ** -0.5 + len(web) ** -0.5)
    best = np.argmin((above_web + chance) / above_known)
    return float(above_web[best] / above_known[best])


def _about(column: str, limit: int, total: int) -> Column:
    """Whether a row is in a sample of about ``limit`` of ``total`` rows, by a hash of a column."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 20)) < min(1.0, limit / max(1, total)) * (1 << 20)


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from about ``max_rows`` trusted good documents and as many of any kind.

    ``labels`` marks good documents with 1.  ``prior`` is the share of good
    documents in the web text; by default it is estimated from the documents
    themselves.  Labels other than 1 are not used.  Rows without an id or text teach nothing.  Without any
    good document the model scores every text with the prior, or 0.5.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label = 1")
    good = labels.select("id").distinct()
    n_good = good.count()
    good = F.broadcast(good.where(_about("id", max_rows, n_good)).withColumn("good", F.lit(True)))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    web = _about("id", max_rows, docs.select("id").count())
    sample = (docs.where("id is not null and text is not null").withColumn("web", web)
              .join(good, "id", "left").withColumn("good", F.coalesce("good", F.lit(False)))
              .where("web or good").select("text", "web", "good"))
    seen = add_columns(sample, "features array<float>", _features).select("web", "good", "features")
    seen = seen.toArrow()
    rows = np.array(seen["features"].combine_chunks().flatten()).reshape(-1, N_FEATURES)
    web, good = (np.array(seen[name]).astype(bool) for name in ("web", "good"))
    found = good.any() and web.any()
    if prior is None:
        prior = estimate_prior(rows[good].astype(float), rows[web].astype(float)) if found else 0.5
    prior = min(0.95, max(0.05, prior))
    if not found:
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES),
                            float(np.log(prior / (1 - prior))))
    return fit(rows[good].astype(float), rows[web].astype(float), prior)


def _features(batch: pa.RecordBatch) -> list[pa.Array]:
    texts = [text or b"" for text in utf8(batch)]
    parts = [features(texts[part]) for part in pieces(list(map(len, texts)), _CHUNK)]
    flat = np.concatenate(parts).astype(np.float32).ravel() if parts else np.empty(0, np.float32)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * N_FEATURES
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]


def classify(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
             text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for good text) and ``predicted``, 1 or 0.

    ``predicted`` is 1 from ``threshold`` on.  A null text is scored like an
    empty one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(
        (model.mean, model.scale, model.weights, model.offset))

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        known = QualityModel(*sent.value)
        texts = [text or b"" for text in utf8(batch)]
        scores = [known.score(features(texts[part]))
                  for part in pieces(list(map(len, texts)), _CHUNK)]
        scores = np.concatenate(scores) if scores else np.empty(0)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    rows = add_columns(carry(docs, id_col, text_col), "score double, predicted int", score)
    return restore(rows, docs, id_col, text_col, {"score": "score", "predicted": "predicted"})
