"""Streaming jobs over the stored tables: each reads its event or row table as
a file stream, runs to the end of the available input under a fresh
checkpoint, and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billspark.sources.storage import new_run_dir
from billspark.sources.tables import Tables
from billspark.streaming import alerts, jobs
from billspark.streaming.common import read_stream


def revenue_summary_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue summary kept current from invoice lines read as a stream."""
    t = Tables(spark, data_dir)
    root = root or new_run_dir(spark, "revenue_summary_stream")
    lines = read_stream(spark, data_dir, "sales_invoice_item", max_files_per_trigger)
    return jobs.revenue_summary_stream(spark, lines, t.sales_invoice, root)


def claim_settlement_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment status kept current from claim events read as a stream."""
    t = Tables(spark, data_dir)
    root = root or new_run_dir(spark, "claim_settlement_stream")
    events = read_stream(spark, data_dir, "doc_event", max_files_per_trigger)
    return jobs.claim_settlement_stream(spark, events, t.sales_invoice, t.sales_invoice_item,
                                        root)


def price_list_sync_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Price lists kept in step with customer events read as a stream."""
    t = Tables(spark, data_dir)
    root = root or new_run_dir(spark, "price_list_sync_stream")
    events = read_stream(spark, data_dir, "doc_event", max_files_per_trigger)
    return jobs.price_list_sync_stream(spark, events, t.item_price, root)


def invoice_numbering_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Names and fiscal numbers drawn as invoices arrive in a stream."""
    root = root or new_run_dir(spark, "invoice_numbering_stream")
    invoices = read_stream(spark, data_dir, "sales_invoice", max_files_per_trigger)
    return jobs.invoice_numbering_stream(spark, invoices, root)


def double_claim_alerts_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on invoices that a second open claim bills, from claim events read as a stream."""
    t = Tables(spark, data_dir)
    root = root or new_run_dir(spark, "double_claim_alerts_stream")
    events = read_stream(spark, data_dir, "doc_event", max_files_per_trigger)
    return alerts.double_claim_alerts_stream(spark, events, t.sales_invoice, t.sales_invoice_item, root)


# Price lists after all customer events: stored lists minus deleted names plus inserted insurers.
PRICE_LIST_SYNC_STREAM_SQL = """
WITH e AS (SELECT DISTINCT seq, event_time, docname, action, customer_group FROM doc_event
           WHERE doctype = 'Customer'),
l AS (SELECT docname, arg_max(action, (event_time, seq)) AS action,
             arg_max(customer_group, (event_time, seq)) AS grp FROM e GROUP BY docname),
s AS (SELECT DISTINCT price_list FROM item_price)
SELECT price_list, false AS provisioned FROM s
WHERE price_list NOT IN (SELECT docname FROM l WHERE action = 'delete')
UNION ALL
SELECT docname, true FROM l
WHERE action = 'insert' AND grp = 'Proveedores' AND docname NOT IN (SELECT price_list FROM s)
"""
