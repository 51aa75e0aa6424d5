"""Near-duplicate embeddings by random-hyperplane hashing.

A table hashes a vector to the signs of its products with random hyperplanes;
vectors at a small angle often share all signs of some table.  The number of
signs grows with the number of vectors, so that few others share a bucket,
and the number of tables follows from the recall asked for.  Vectors that
meet in a bucket are compared exactly, by cosine in double precision, and the
links found are joined into components.

Equal vectors are merged first.  Buckets seen by one vector only are dropped
before any vector is moved, and a bucket with many vectors is compared block
by block, each pair of blocks in a group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.llm.components import connected_components
from billspark.llm.rows import add_columns, key_runs
from billspark.sources.storage import cut_lineage

BLOCK = 1024  # vectors of a bucket compared with each other at once


def hashing(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Signs per table and tables, to meet a pair at ``cosine`` with probability ``recall``."""
    signs = max(8, math.ceil(math.log2(max(2, vectors))) + 2)
    meet = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def sign_keys(vectors: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """One key per vector and table."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], tables * signs))
    bits = (vectors @ planes > 0).reshape(len(vectors), tables, signs)
    return bits @ (1 << np.arange(signs, dtype=np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def _compare(group: pa.Table, cosine: float) -> tuple[np.ndarray, ...] | None:
    """Nodes of a group of rows, the nodes they are linked to, and their new links."""
    group = group.combine_chunks()
    table, low, high = (group.column(c)[0].as_py() for c in ("table", "low", "high"))
    vectors = _matrix(group.column("vector").chunk(0))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    block = group.column("block").to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    close = vectors[left] @ vectors[right].T >= cosine
    if low == high:
        np.fill_diagonal(close, False)
    if not close.any():
        return None
    nodes = group.column("node").to_numpy()
    # Connect each row to the least node that it reaches within this group.
    label = nodes.copy()
    while True:
        most = np.iinfo(np.int64).max
        a = np.minimum(label[left], np.where(close, label[right], most).min(1))
        b = np.minimum(label[right], np.where(close, a[:, None], most).min(0))
        after = label.copy()
        np.minimum.at(after, left, a)
        np.minimum.at(after, right, b)
        if (after == label).all():
            break
        label = after
    # A pair that has met in an earlier table is counted there.
    keys = _matrix_of_keys(group)
    for earlier in range(table):
        close &= keys[left, earlier][:, None] != keys[right, earlier]
    copies = group.column("copies").to_numpy()
    links = np.zeros(len(nodes), np.int64)
    links[left] += close @ copies[right]
    if low != high:
        links[right] += copies[left] @ close
    return nodes, label, links


def _matrix_of_keys(group: pa.Table) -> np.ndarray:
    keys = group.column("keys").chunk(0)
    return np.array(keys.flatten()).reshape(len(keys), -1)


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95, recall: float = 0.995) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of every row of ``table``.

    Rows link if the cosine of their vectors is ``cosine`` or more.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    reachable, the row's own included.  Vectors that are null, empty or zero or
    hold null or non-finite numbers link with nothing, nor do vectors of
    different lengths.  A row without an id counts as a link of others, while
    its own component is null.  Each pair found is verified; a pair right at
    the threshold is found with probability ``recall``, closer ones more often.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    merged = cut_lineage(
        rows.where("usable").groupBy("vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .where("node is not null"))
    signs, tables = hashing(merged.count(), cosine, recall)

    def keys(batch: pa.RecordBatch) -> list[pa.Array]:
        vectors = batch.column("vector")
        sizes = np.diff(vectors.offsets.to_numpy())
        found = np.empty((len(vectors), tables), np.int64)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            found[same] = sign_keys(_matrix(vectors.take(pa.array(same))), signs, tables)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * tables
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))]

    hashed = cut_lineage(add_columns(merged, "keys array<long>", keys))
    entries = hashed.select("node", F.size("vector").alias("size"),
                            F.posexplode("keys").alias("table", "key"))
    bucket = ["size", "table", "key"]
    shared = entries.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (entries.join(shared, bucket).withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(*bucket, F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"), "block", "node"))
    place = [*bucket, "low", "high"]
    dealt = (members.join(hashed, "node").select(*place, "block", "node", "copies", "keys", "vector")
             .repartition(*place).sortWithinPartitions(*place))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in key_runs(batches, len(place)):
            found = [x for x in (_compare(group, cosine) for group in groups) if x]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "least", "links"])

    found = cut_lineage(dealt.mapInArrow(compare, "node long, least long, links long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    groups = (merged.join(counts, "node", "left")
              .join(components.withColumnRenamed("id", "node"), "node", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    linked = rows.where("usable").join(groups, "vector", "left")
    alone = rows.where("not usable").select("id", F.lit(0).alias("n_links"), F.col("id").alias("component_id"))
    return linked.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
                         ).union(alone)
