"""Daily backups: every table written compressed under a ``yyyy_MM_dd_HHmm``
snapshot partition.

Writes use dynamic partition overwrite, so a second run with the same stamp
replaces that snapshot only and leaves the others in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_stamp(at: dt.datetime) -> str:
    return at.strftime("%Y_%m_%d_%H%M")


def snapshot_tables(tables: dict[str, DataFrame], root: str, at: dt.datetime,
                    compression: str = "zstd") -> DataFrame:
    """Write each table under ``root/<table>/snapshot=<stamp>``; return row counts."""
    stamp = snapshot_stamp(at)
    counts = None
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        (df.withColumn("snapshot", F.lit(stamp)).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", compression).partitionBy("snapshot").parquet(path))
        written = df.sparkSession.read.parquet(path).where(F.col("snapshot") == stamp)
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(stamp).alias("snapshot"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def read_snapshot(spark, root: str, table: str, stamp: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}").where(
        F.col("snapshot") == stamp).drop("snapshot")
