"""Hard negatives for contrastive training, by the threshold algorithm.

A hard negative of an anchor is a row of another label that scores nearly as
high as one of the anchor's positives (its nearest rows of the same label).
Scores are inner products of whole numbers, so they are exact and ties are
real ties.

Rows are dealt into blocks.  A block sorts its rows by each dimension.  For an
anchor it reads every list from the end where its product with the anchor is
largest, and scores whatever row it meets for the first time.  What stands at
the depth reached bounds the score of all rows not yet met, and the search ends
once none of them can change an answer.  The blocks' best are then put
together, first of the positives, then of the negatives below each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billspark.sources.storage import cut_lineage

_ROWS = 2048  # rows of a block
_ANCHORS = 8192  # anchors searched for by one task at once


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def sorted_access(rows: np.ndarray, order: np.ndarray, anchor: np.ndarray) -> Iterator[tuple]:
    """Rows not met before, their scores, and the most that a row not met yet can score.

    ``order`` has the rows from the least to the largest value of each dimension.
    """
    used = np.flatnonzero(anchor)
    n, met, depth, step = len(rows), np.zeros(len(rows), bool), 0, 16
    if not len(used):  # all score 0
        yield np.arange(n), np.zeros(n, np.int64), -1
        return
    up = anchor[used] > 0
    while not met.all():
        stop = min(n, depth + step)
        lists = np.where(up, order[n - stop:n - depth, used][::-1], order[depth:stop, used])
        fresh = np.zeros(n, bool)
        fresh[lists] = True
        fresh = np.flatnonzero(fresh & ~met)
        met[fresh] = True
        most = np.iinfo(np.int64).min if met.all() else int(rows[lists[-1], used] @ anchor[used])
        yield fresh, rows[fresh] @ anchor, most
        depth, step = stop, 4 * step


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    if len(scores) > 4 * k:
        high = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return high[np.lexsort((ids[high], -scores[high]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_in_windows(rows: np.ndarray, order: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
                   windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ids and scores of the best ``k`` allowed rows within it."""
    held = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    for fresh, scores, most in sorted_access(rows, order, anchor):
        fresh_ok = allowed[fresh]
        new, value = ids[fresh[fresh_ok]], scores[fresh_ok]
        done = True
        for w, (low, high) in enumerate(windows):
            inside = (value >= low) & (value <= high)
            some, points = np.append(held[w][0], new[inside]), np.append(held[w][1], value[inside])
            best = _best(some, points, k)
            held[w] = some[best], points[best]
            done &= most < (held[w][1][-1] if len(best) == k else low)
        if done:
            break
    return held


def _usable(table: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & fine)
    return rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                       F.transform(vector, lambda x: F.floor(scale * x)).alias("vector")).groupBy("id").agg(
        F.min(F.struct("vector", "label")).alias("row")).select("id", "row.vector", "row.label")


def mine(table: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", positives: int = 5, negatives: int = 5, least: int = 80,
         scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the scores.

    ``anchors`` is a condition on ``id``.  A score is the inner product after
    each component x has become floor(``scale`` * x).  An anchor's positives are
    its ``positives`` highest-scoring other rows of its label; a positive's
    negatives are the ``negatives`` highest-scoring rows of other labels with a
    score from ``least`` percent of the positive's up to the positive's.  Ties
    go to the smaller id.

    Rows take no part if id, label or vector is null, if the vector is empty or
    holds a null or non-finite number; vectors of different lengths do not meet.
    Of rows with one id, that with the least vector counts.  A positive with no
    such negative gives no row.
    """
    rows = cut_lineage(_usable(table, id_col, vector_col, label_col, scale))
    asked = rows.where(anchors)
    blocks, groups = rows.count() // _ROWS + 1, asked.count() // _ANCHORS + 1
    # Each group of anchors meets each block of rows in one task.
    key = ["size", "block", "group"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("id", "label", "vector", F.size("vector").alias("size"),
                        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                        every(groups).alias("group"))

    def search(asked: DataFrame, same: bool, k: int) -> DataFrame:
        """Best rows per anchor and window; ``asked`` has ``windows``, by their upper ends."""

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            found = []
            if left.num_rows and right.num_rows:
                vectors, ids = _matrix(left["vector"]), left["id"].to_numpy()
                labels, order = left["label"].to_numpy(), np.argsort(vectors, axis=0)
                wanted = _matrix(right["anchor_vector"])
                for i, (anchor, label, tops) in enumerate(zip(*(right[c].to_pylist() for c in ("anchor", "anchor_label", "windows")))):
                    allowed = (labels == label) == same
                    allowed &= ids != anchor
                    windows = [(-(-least * top // 100), top) for top in tops] or [(-2 ** 62, 2 ** 62)]
                    for (_, top), (some, scores) in zip(
                            windows, top_in_windows(vectors, order, ids, allowed, wanted[i], windows, k)):
                        found += [(anchor, top, *pair) for pair in zip(some.tolist(), scores.tolist())]
            columns = list(zip(*found)) or [[]] * 4
            return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "top", "id", "score"])

        sent = asked.select(F.col("id").alias("anchor"), F.col("label").alias("anchor_label"),
                            F.col("vector").alias("anchor_vector"), "windows", F.size("vector").alias("size"),
                            every(blocks).alias("block"),
                            F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"))
        best = dealt.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(
            run, "anchor_id long, top long, id long, score long")
        order = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nearest = cut_lineage(search(asked.withColumn("windows", F.array().cast("array<long>")), True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Below 0, no score is both at least a share of the positive's and at most the positive's.
    tops = nearest.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set("positive_score").alias("windows"))
    below = search(asked.join(tops, "id"), False, negatives).select(
        "anchor_id", F.col("top").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return nearest.join(below, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
