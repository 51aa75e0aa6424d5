"""Shared pieces of the streaming jobs.

* ``read_stream`` -- a billing table as a file stream with its declared schema.
* ``BatchVersions`` -- outputs written once per micro-batch id under a fresh
  folder, plus a commit log with a folder per batch.  A batch that is replayed
  after a restart writes a second, identical version for the same id; readers
  take one version per id, so replays change nothing.  Nothing is overwritten.
  Batch ids have no gaps, so a batch finds what the one before it wrote
  without looking at the rest of the log.
* ``run_to_end`` -- start a query with the available-now trigger (each run
  consumes everything present, in as many micro-batches as the source
  limits allow) and wait for it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from billspark.sources.layout import MONTH, PARTITIONED
from billspark.sources.schemas import schema
from billspark.sources.tables import Tables, table_path


def stream_source(data_dir: str, table: str) -> str:
    """Path pattern of a table for the file stream source (a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def read_stream(spark: SparkSession, data_dir: str, table: str,
                max_files_per_trigger: int | None = None, path: str | None = None) -> DataFrame:
    """A table as a file stream with its declared schema.

    In a month-partitioned folder the table's folder is read directly and its
    partition column is declared too, as the file source needs every
    partition column in the schema.
    """
    declared = schema(table)
    source = path or stream_source(data_dir, table)
    if table in PARTITIONED and Tables(spark, data_dir).by_month():
        declared = declared.add(MONTH, "date")
        source = path or table_path(data_dir, table)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class BatchVersions:
    """A table written as one version per micro-batch id, with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data_path = f"{root.rstrip('/')}/data"
        self.log_path = f"{root.rstrip('/')}/commits"

    def write(self, df: DataFrame, batch_id: int) -> str:
        attempt = f"run-{uuid.uuid4().hex}"
        path = self._path(batch_id, attempt)
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(attempt, time.time_ns())], "attempt string, at bigint")
        entry.coalesce(1).write.mode("append").parquet(f"{self.log_path}/batch={batch_id}")
        return path

    def _path(self, batch_id: int, attempt: str) -> str:
        return f"{self.data_path}/batch={batch_id}/attempt={attempt}"

    def path(self, batch_id: int) -> str:
        """Where the latest attempt at a batch has written."""
        entries = self.spark.read.parquet(f"{self.log_path}/batch={batch_id}")
        return self._path(batch_id, entries.agg(F.max_by("attempt", "at")).first()[0])

    def last_batch(self) -> int | None:
        """The newest committed batch id; None before the first."""
        try:
            log = self.spark.read.parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.agg(F.max("batch")).first()[0]

    def latest_before(self, batch_id: int) -> str | None:
        return self.path(batch_id - 1) if batch_id else None

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def read_latest(self) -> DataFrame | None:
        last = self.last_batch()
        return None if last is None else self.read(self.path(last))

    def read_all(self) -> DataFrame | None:
        """Union of every batch's committed output."""
        if self.last_batch() is None:
            return None
        committed = self.spark.read.parquet(self.log_path).groupBy("batch").agg(
            F.max_by("attempt", "at").alias("attempt"))
        return self.spark.read.parquet(self.data_path).join(
            committed, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


class KeyedDeltas:
    """The latest row per key, kept as one delta per micro-batch plus a
    compaction every ``compact_every`` batches.

    A batch writes only its changed rows, so its cost follows the batch, not
    the table.  Reading takes the last compaction and the deltas after it
    and keeps, per key, the row of the latest batch.  ``compact_every`` must
    stay the same for a root, as it tells which batches were compacted.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, compact_every: int = 16):
        self.spark = spark
        self.key = key
        self.compact_every = compact_every
        self.deltas = BatchVersions(spark, f"{root}/deltas")
        self.bases = BatchVersions(spark, f"{root}/compacted")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        self.deltas.write(changes.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")),
                          batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            current = self._merged(batch_id + 1 - self.compact_every, batch_id)
            self.bases.write(current.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")),
                             batch_id)

    def read(self) -> DataFrame | None:
        last = self.deltas.last_batch()
        if last is None:
            return None
        return self._merged((last + 1) // self.compact_every * self.compact_every, last)

    def _merged(self, first: int, last: int) -> DataFrame:
        """The deltas from ``first`` to ``last`` on top of the compaction before them."""
        paths = [self.bases.path(first - 1)] if first else []
        paths += [self.deltas.path(batch) for batch in range(first, last + 1)]
        rows = self.spark.read.parquet(*paths)
        others = [c for c in rows.columns if c not in (self.key, "_batch", "batch", "attempt")]
        latest = rows.groupBy(self.key).agg(
            F.max_by(F.struct(*others), F.col("_batch")).alias("_row"))
        return latest.select(self.key, *[F.col(f"_row.{c}").alias(c) for c in others])


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream writer with the available-now trigger until the input is consumed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
