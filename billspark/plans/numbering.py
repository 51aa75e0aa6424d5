"""Numbering jobs: document names, fiscal numbers and the fiscal-number audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billspark.operators import episodes
from billspark.operators import numbering as ops
from billspark.sources.storage import new_run_dir, write_version
from billspark.sources.tables import Tables


def invoice_numbering(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """FACT- names in arrival order; writes the advanced counter as a one-row table."""
    invoices = Tables(spark, data_dir).sales_invoice
    run = new_run_dir(spark, "invoice_numbering")
    write_version(ops.advanced_invoice_counter(invoices, start), f"{run}/counter")
    return ops.invoice_numbering(invoices, start)


def fiscal_number_assignment(spark: SparkSession, data_dir: str, counters=None) -> DataFrame:
    """Fiscal numbers for invoices without one and for returns; writes the counters."""
    invoices = Tables(spark, data_dir).sales_invoice
    run = new_run_dir(spark, "fiscal_number_assignment")
    write_version(ops.advanced_series_counters(invoices, counters), f"{run}/series")
    return ops.fiscal_number_assignment(invoices, counters)


def ncf_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal numbers used by more than one invoice."""
    return ops.ncf_duplicate_audit(Tables(spark, data_dir).sales_invoice)


def fiscal_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of fiscal numbers never issued, per series, over live and old invoices."""
    t = Tables(spark, data_dir)
    return episodes.fiscal_number_gaps(episodes.issued_numbers(t.sales_invoice, t.legacy_invoice))


# FACT- names by (seq, name), starting after counter 0.
INVOICE_NUMBERING_SQL = """
SELECT seq, name,
       'FACT-' || printf('%05d', row_number() OVER (ORDER BY seq, name)) AS new_name
FROM sales_invoice
"""

# Fiscal numbers drawn per series by invoices without one and by returns.
FISCAL_NUMBER_ASSIGNMENT_SQL = """
WITH d AS (
  SELECT name, naming_series,
         (ncf IS NULL OR ncf = '' OR is_return) AS drawn,
         row_number() OVER (PARTITION BY naming_series,
                                         (ncf IS NULL OR ncf = '' OR is_return)
                            ORDER BY seq, name) AS n
  FROM sales_invoice),
f AS (SELECT *, split_part(naming_series, '.', 1) AS prefix,
             length(naming_series) - length(replace(naming_series, '#', '')) AS digits
      FROM d)
SELECT name,
       CASE WHEN drawn THEN prefix || lpad(CAST(n AS VARCHAR),
                                           CAST(greatest(digits, length(CAST(n AS VARCHAR)))
                                                AS INTEGER), '0')
            ELSE (SELECT ncf FROM sales_invoice s WHERE s.name = f.name) END AS ncf,
       drawn
FROM f
"""

# Trimmed fiscal numbers held by two or more invoices.
NCF_DUPLICATE_AUDIT_SQL = """
WITH t AS (SELECT name, docstatus,
                  regexp_replace(ncf, '^\\s+|\\s+$', '', 'g') AS ncf FROM sales_invoice)
SELECT ncf, count(*) AS invoices, string_agg(name, ',' ORDER BY name) AS names,
       count(*) FILTER (WHERE docstatus = 2) AS cancelled
FROM t WHERE ncf IS NOT NULL AND ncf <> '' GROUP BY ncf HAVING count(*) >= 2
"""

# Ranges of fiscal numbers between the lowest and highest of a series that nobody issued.
FISCAL_NUMBER_GAPS_SQL = r"""
WITH n AS (SELECT DISTINCT ncf[:3] AS series, CAST(ncf[4:] AS BIGINT) AS n FROM (
             SELECT regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS ncf FROM (
               SELECT ncf AS x FROM sales_invoice UNION ALL SELECT ncf FROM legacy_invoice
               UNION ALL SELECT factura FROM legacy_invoice))
           WHERE regexp_full_match(ncf, '[A-Z][0-9]{10}')),
g AS (SELECT series, n, lead(n) OVER (PARTITION BY series ORDER BY n) AS after FROM n)
SELECT series, series || printf('%08d', n + 1) AS first_missing, series || printf('%08d', after - 1) AS last_missing,
       after - n - 1 AS missing
FROM g WHERE after - n > 1
"""
