"""Nearest neighbours by graph search: recall against all scores, and odd rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from billspark.llm import neighbours, queries

SCHEMA = "vec_id long, embedding array<float>, label int"


def _ranked(rows, query):
    """All other usable rows of the query's length, nearest first."""
    use = {i: np.array(v, float) for i, v, _ in rows
           if v and any(v) and all(x is not None and math.isfinite(x) for x in v)}
    return sorted((-float(use[query] @ v), i) for i, v in use.items() if i != query and len(v) == len(use[query]))


def test_recall_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    monkeypatch.setattr(neighbours, "_ASKS", 20)  # several tasks for each block
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(vectors)]
    found = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("id") % 50 == 0, top=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (-r.score, r.vec_id)
    assert len(found) == 60
    hits = 0
    for query, near in found.items():
        true = _ranked(rows, query)
        assert sorted(near) == list(range(1, 11)) and [near[k] for k in sorted(near)] == sorted(near.values())
        scores = dict((i, s) for s, i in true)
        assert all(abs(scores[i] - s) < 1e-9 for s, i in near.values())
        hits += len({i for _, i in near.values()} & {i for _, i in true[:10]})
    assert hits / 600 >= 0.9


def test_vectors_that_nearly_agree(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 150)
    rng = np.random.default_rng(5)
    vectors = (3 + 0.05 * rng.standard_normal((600, 16))).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert {q: [near[k] for k in sorted(near)] for q, near in found.items()} == {
        q: [i for _, i in _ranked(rows, q)[:20]] for q in range(0, 600, 20)}


def test_copies_and_unusable_vectors(spark):
    # Made-up vectors: thirty copies of one, which tie; a pair of another length; and some that cannot be used.
    rows = [(i, [1.0, 2.0, 0.0], 1) for i in range(30)] + [(i, [1.0, i / 50, 1.0], 1) for i in range(30, 45)]
    rows += [(60, [1.0, 1.0], 1), (61, [2.0, 1.0], 1), (80, None, 1), (100, [], 1), (120, [0.0] * 3, 1),
             (140, [None, 1.0, 1.0], 1), (160, [math.nan, 1.0, 1.0], 1), (180, [math.inf, 1.0, 1.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in neighbours.nearest(table, F.col("id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    want = {query: list(enumerate([i for _, i in _ranked(rows, query)[:20]], 1)) for query in (0, 20, 40, 60)}
    assert {query: sorted(near) for query, near in found.items()} == want
    assert neighbours.nearest(table.where("vec_id < 0"), F.col("id") % 20 == 0).count() == 0


def test_columns_and_repeats_of_a_table(spark, odd):
    got = queries.nearest_vectors(spark, odd)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    rows = got.collect()
    assert len({(r.query_id, r.rank) for r in rows}) == len({(r.query_id, r.vec_id) for r in rows}) == len(rows) > 0
