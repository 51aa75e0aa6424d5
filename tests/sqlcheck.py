"""Comparison of a Spark result with the same query stated in SQL and run by
DuckDB over views named after the tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("n", value.normalize() if value == value.to_integral() else value.normalize())
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("n", decimal.Decimal(repr(round(value, 6))).normalize())
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", decimal.Decimal(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if value is None:
        return ("", "")
    return ("s", str(value))


def normalize_rows(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in os.listdir(data_dir):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS "
                        f"SELECT * FROM read_parquet('{os.path.join(data_dir, file)}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, data_dir: str, sql: str):
    got = normalize_rows(tuple(r) for r in spark_df.collect())
    want = normalize_rows(duckdb_rows(data_dir, sql))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
