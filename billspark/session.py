"""Spark session settings used by the jobs.

The jobs only need a plain ``SparkSession``; ``build_session`` is a
convenience for local runs and tests.  On a cluster the same settings go
into the submit configuration: adaptive execution (runtime coalescing of
shuffle partitions and splitting of skewed join partitions) matters most,
because an insurer, a doctor or a service item can carry a large share of
all rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes.  They are safe at any scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when the aggregate right after the
    # join then needs its own shuffle (only happens when skew is measured):
    # a hot invoice or a large group of copied lines must not stay on one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (de-duplication keys, per-invoice winners) grows with
    # the data; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Sizing for a large cluster (hundreds of executors, tables of many TB).
# Scans are split into 512 MiB input partitions; shuffles start wide and
# adaptive execution coalesces them to ~256 MiB; skewed join partitions above
# 1 GiB (and 5x the median) are split; a join side is broadcast at runtime
# only below 64 MiB of measured data.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "billspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
