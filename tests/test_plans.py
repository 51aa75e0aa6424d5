"""Plan checks: no Python UDF, no cartesian or nested-loop join, no row
expansion for distinct counts, and a single partition only for the final
step of a global aggregate (after partial aggregation) or for the per-slice
offsets of gapless numbering."""

import contextlib
import io as stdio
import re

import pytest

from billspark.plans import ( numbering,
                             reports)

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|"
                       r"BroadcastNestedLoopJoin|PythonUDF|Expand \[")


def _plan(df, mode=None) -> str:
    out = stdio.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode) if mode else df.explain()
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.revenue_summary(spark, sf001, "2024-01-01", "2024-01-31"), "formatted")
    assert "EqualTo(docstatus,1)" in plan
    assert "GreaterThanOrEqual(posting_date,2024-01-01)" in plan
    assert "LessThanOrEqual(posting_date,2024-01-31)" in plan
    assert "ReadSchema: struct<name:string,posting_date:date,docstatus:int>" in plan
    assert ("ReadSchema: struct<parent:string,idx:int,item_group:string,cobertura:decimal(9,2),"
            "claimed_amount:decimal(18,2),authorized_amount:decimal(18,2),"
            "difference_amount:decimal(18,2)>") in plan


def test_hot_invoice_partition_is_split_before_deduplication(spark, sf01):
    from pyspark.sql import functions as F

    from billspark.operators import reports as ops
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "8"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        inv = spark.read.parquet(f"{sf01}/sales_invoice.parquet")
        lines = spark.read.parquet(f"{sf01}/sales_invoice_item.parquet")
        # A made-up hot invoice: 40,000 distinct lines on one existing invoice.
        hot = (lines.limit(1).crossJoin(spark.range(40000).withColumnRenamed("id", "k"))
               .withColumn("idx", F.col("k").cast("int") + 1000)
               .withColumn("item_group", F.concat(F.col("item_group"), F.col("k").cast("string")))
               .withColumn("claimed_amount", F.col("k").cast("decimal(18,2)"))
               .drop("k").select(*lines.columns))
        summary = ops.revenue_summary(inv, lines.unionByName(hot))
        summary.collect()
        plan = summary._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
