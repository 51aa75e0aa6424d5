"""Typed scans of the billing tables.

Each table is one Parquet dataset ``<data_dir>/<table>.parquet``.  Reading
with the declared schema keeps Parquet column pruning and filter pushdown
(the plans only ``select``/``where`` on the returned frame, so Catalyst
pushes both into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billspark.sources.schemas import schema


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one billing table with its declared schema."""
    return spark.read.schema(schema(table)).parquet(table_path(data_dir, table))


def scan_table(spark: SparkSession, data_dir: str, table: str, columns=None,
               where=None) -> DataFrame:
    """Read a table with an optional projection and filter (a Column or SQL text)."""
    df = read_table(spark, data_dir, table)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


# Layout of each data folder seen in this process.
_LAYOUTS: dict[str, bool] = {}


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).sales_invoice``.

    A folder written by ``sources.layout.write_by_month`` is recognised: its
    invoice, line and payment tables are read with their ``posting_month``
    partition column, which the report filters use for partition pruning.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._by_month = None

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self.read(table)

    def by_month(self) -> bool:
        """Whether the folder holds the month-partitioned layout (looked up once)."""
        if self._by_month is None:
            key = self.data_dir.rstrip("/")
            if key not in _LAYOUTS:
                from billspark.sources.layout import MONTH
                path = table_path(self.data_dir, "sales_invoice")
                _LAYOUTS[key] = MONTH in self.spark.read.parquet(path).columns
            self._by_month = _LAYOUTS[key]
        return self._by_month

    def read(self, table: str) -> DataFrame:
        from billspark.sources.layout import PARTITIONED, read_by_month
        if table in PARTITIONED and self.by_month():
            return read_by_month(self.spark, self.data_dir, table)
        return read_table(self.spark, self.data_dir, table)
