"""Gapless numbering of rows in a total order, distributed.

A window with ``orderBy`` and no ``partitionBy`` runs on a single task; a
window per series does the same for a series that holds most rows.  Here the
rows are range-partitioned on ``(group..., order...)`` so every task gets a
balanced slice, sorted inside the slice and checkpointed reliably (which
fixes the slices and their order).  A tiny aggregate then gives, per slice and
group, its row count and first position; a running sum of the counts over
earlier slices is the offset of each slice.  Numbers are therefore
consecutive and independent of how many slices there are.

The per-slice table has at most ``slices + groups`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billspark.sources.storage import cut_lineage

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def number_rows(df: DataFrame, order_by, group_by=(), out: str = "rn",
                slices: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group_by`` group, following ``order_by``.

    ``order_by`` must be a total order within a group (end it with a key).
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    group_by = [group_by] if isinstance(group_by, str) else list(group_by)
    spark = df.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_by + order_by
    staged = cut_lineage(
        df.repartitionByRange(slices, *keys).sortWithinPartitions(*keys))
    pos = (F.monotonically_increasing_id()
           - F.shiftleft(F.spark_partition_id().cast("bigint"), _POS_BITS))
    staged = staged.withColumn("_slice", F.spark_partition_id()).withColumn("_pos", pos)

    per_slice = staged.groupBy("_slice", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = (Window.partitionBy(*group_by).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group_by)]
    offsets = per_slice.select(
        F.col("_slice").alias("_s"), *renamed, "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))

    cond = [staged["_slice"] == offsets["_s"]]
    cond += [staged[g].eqNullSafe(offsets[f"_g{i}"]) for i, g in enumerate(group_by)]
    if not group_by:
        # One row per slice: a proven bound.  The broadcast join also keeps the
        # sorted slices in order, so the rows come out ordered by ``out``.
        offsets = F.broadcast(offsets)
    numbered = staged.join(offsets, on=cond)
    numbered = numbered.select(
        *[staged[c] for c in df.columns],
        (staged["_pos"] - offsets["_first"] + offsets["_offset"] + 1).alias(out))
    return numbered


def ordered_join(df: DataFrame, group_by, value: str, sep: str = ",",
                 chunk: int = 10_000) -> DataFrame:
    """Per group, the values in ascending order joined with ``sep``.

    A group may hold a large share of all rows (a payer's month of invoices,
    a fiscal number typed on many invoices).  The values are numbered within
    their group, cut into chunks of ``chunk`` consecutive values that are
    sorted and joined by many tasks, and only the pre-joined chunks are put
    together per group.
    """
    group_by = [group_by] if isinstance(group_by, str) else list(group_by)
    numbered = number_rows(df.select(*group_by, value), [value], group_by=group_by, out="_n")
    pieces = numbered.groupBy(*group_by, F.floor((F.col("_n") - 1) / chunk).alias("_chunk")).agg(
        F.array_join(F.array_sort(F.collect_list(value)), sep).alias("_piece"))
    return pieces.groupBy(*group_by).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_chunk", "_piece"))), lambda p: p["_piece"]),
        sep).alias(value))
