"""Where jobs keep what they write: versioned tables and checkpoints.

Jobs never overwrite a path they read.  Each write goes to a fresh version
folder under a run folder, and the caller gets the new version back as a
DataFrame read from storage (which also cuts the lineage of long plans).

The root is the cluster's shared checkpoint folder, taken from the session
(``spark.checkpoint.dir`` or the context's checkpoint directory).  A missing
setting is an error: a machine-local folder would not survive the loss of an
executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written table versions."""
    configured = _configured_dir(spark)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that every "
                       "executor can reach (HDFS, S3, ...)")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def write_version(df: DataFrame, path: str, partition_by=None,
                  compression: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back."""
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
