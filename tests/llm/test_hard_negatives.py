"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from billspark.llm import hard_negatives, queries


def _mine(rows, every):
    """Hard negatives of the usable rows whose id is divisible by ``every``, from all scores."""
    use = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
           if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, vector) in use.items():
        if a % every:
            continue
        ranked = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, (other, v) in use.items()
                        if i != a and len(v) == len(vector))
        for points, positive, _ in [r for r in ranked if r[2] == label][:5]:
            close = [(-s, i) for s, i, other in ranked if other != label and -80 * points <= -100 * s <= -100 * points]
            found |= {(a, positive, n, i, -points, s) for n, (s, i) in enumerate(close[:5], 1)}
    return found


@pytest.mark.parametrize("spread", [2, 30])
def test_negatives_equal_those_of_all_scores(spark, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 10)
    rng = random.Random(spread)
    # Made-up vectors on a coarse grid, so that scores tie; some cannot be used.
    rows = [(i, [rng.randint(-spread, spread) / 8 for _ in range(5)], rng.randrange(3)) for i in range(300)]
    rows += [(300, None, 1), (310, [None, 1.0, 1.0, 1.0, 1.0], 1), (320, [math.nan] * 5, 1), (330, [1.0] * 5, None),
             (340, [], 1), (350, [0.0] * 5, 2), (360, [1.0, 2.0], 1), (370, [1.5, 2.0], 2), (380, [1.6, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("id") % 10 == 0).collect()]
    assert set(got) == _mine(rows, 10) and len(got) == len(set(got)) > 50
    assert hard_negatives.mine(table.where("vec_id < 0"), F.col("id") % 10 == 0).count() == 0


def test_search_ends_before_all_rows_are_scored():
    rng = np.random.default_rng(1)
    rows = rng.integers(-9, 9, (4000, 3))
    rows[7] = 1000
    steps = list(zip(range(99), hard_negatives.sorted_access(rows, np.argsort(rows, axis=0), np.array([5, -1, 0]))))
    assert len(steps) > 2 and sorted(np.concatenate([s[1][0] for s in steps])) == list(range(4000))
    fresh, scores, most = steps[0][1]
    unseen = np.setdiff1d(np.arange(4000), fresh)
    assert most >= (rows[unseen] @ [5, -1, 0]).max() and most < scores.max()


def test_pairs_of_a_table(spark):
    rows = [(i, [1.0, i / 1000], i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = queries.hard_negative_pairs(table)
    assert {tuple(r) for r in got.collect()} == _mine(rows, 100)
    assert dict(got.dtypes) == {"anchor_id": "bigint", "positive_id": "bigint", "rank": "int", "negative_id": "bigint",
                                "positive_score": "bigint", "negative_score": "bigint"}
