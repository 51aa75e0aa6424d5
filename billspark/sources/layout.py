"""A month-partitioned layout of the invoice tables.

Reports filter invoices by posting date.  Written as-is, every report scans
every line.  ``write_by_month`` writes invoices, lines and payments
partitioned by ``posting_month`` (the first day of the invoice's posting
month; lines and payments take their invoice's month, and rows of unknown
invoices land in the NULL partition), so a date-range report reads only the
months it needs: the report filters add a predicate on ``posting_month``
that Spark turns into partition pruning on both sides of the join.

The other tables are copied unpartitioned, so a laid-out folder is a
complete data folder for every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.sources.schemas import TABLES, schema
from billspark.sources.tables import read_table, table_path

MONTH = "posting_month"
PARTITIONED = ("sales_invoice", "sales_invoice_item", "invoice_payment")


def write_by_month(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write every table under ``out``; invoice tables partitioned by posting month."""
    invoices = read_table(spark, data_dir, "sales_invoice")
    months = invoices.select(F.col("name").alias("parent"),
                             F.trunc("posting_date", "month").alias(MONTH))
    for table in TABLES:
        df = read_table(spark, data_dir, table)
        path = table_path(out, table)
        if table == "sales_invoice":
            df = df.withColumn(MONTH, F.trunc("posting_date", "month"))
        elif table in PARTITIONED:
            df = df.join(months, "parent", "left").select(*df.columns, MONTH)
        else:
            df.write.mode("errorifexists").parquet(path)
            continue
        (df.repartition(MONTH).write.mode("errorifexists").partitionBy(MONTH)
         .option("compression", "zstd").parquet(path))


def read_by_month(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of a month-partitioned folder (with ``posting_month`` if partitioned)."""
    declared = schema(table)
    if table in PARTITIONED:
        declared = declared.add(MONTH, "date")
    return spark.read.schema(declared).parquet(table_path(data_dir, table))


def month_range(from_date, to_date):
    """Predicate on ``posting_month`` covering an inclusive date range."""
    return F.col(MONTH).between(F.trunc(F.lit(from_date).cast("date"), "month"),
                                F.trunc(F.lit(to_date).cast("date"), "month"))
