"""Merge changed and new rows into a table by key, as a new version.

Plain Parquet tables have no ``MERGE``; the merge is a left-anti join of the
stored rows against the change set plus the change set itself.  A change set
that repeats a key keeps the row with the largest ordering value.  Applying
the same change set twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(changes: DataFrame, key, order_by) -> DataFrame:
    """One row per key: the one with the largest ``order_by`` (then the largest row)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    others = [c for c in changes.columns if c not in keys]
    if not others:
        return changes.dropDuplicates(keys)
    packed = F.struct(*[F.col(c) for c in others]).alias("_row")
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = changes.groupBy(*keys).agg(F.max_by(packed, rank).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]) \
        .select(*changes.columns)


def upsert_rows(table: DataFrame, changes: DataFrame, key, order_by) -> DataFrame:
    """The table with ``changes`` replacing rows of the same key and adding new keys."""
    keys = [key] if isinstance(key, str) else list(key)
    winners = latest_per_key(changes.select(*table.columns), keys, order_by)
    kept = table.join(winners.select(*keys), keys, "left_anti")
    return kept.unionByName(winners)
