"""Streams equal their batch jobs: several micro-batches, and a restart with
more input arriving in between."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from billspark.operators import common
from billspark.plans import masterdata, reports, streams
from billspark.sources.schemas import TABLES
from billspark.streaming import jobs
from sqlcheck import duckdb_rows, normalize_rows


def _stage(spark, source, streamed, parts=6):
    """A data folder: static tables copied, the streamed table split in files.

    Returns the folder and a function that appends the second half of the files.
    """
    folder = tempfile.mkdtemp(prefix="stream-data-")
    for table in TABLES:
        if table != streamed:
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(
                f"{folder}/{table}.parquet")
    rows = spark.read.parquet(f"{source}/{streamed}.parquet")
    rows = rows.withColumn("_part", F.abs(F.hash(*rows.columns)) % parts)
    first = rows.where(F.col("_part") < parts // 2).drop("_part")
    second = rows.where(F.col("_part") >= parts // 2).drop("_part")
    first.repartition(parts // 2).write.parquet(f"{folder}/{streamed}.parquet")

    def more():
        second.repartition(parts - parts // 2).write.mode("append").parquet(
            f"{folder}/{streamed}.parquet")
    return folder, more


def _same(a, b):
    assert normalize_rows(tuple(r) for r in a.collect()) == \
        normalize_rows(tuple(r) for r in b.collect())


@pytest.mark.parametrize("stream,batch,table", [
    (streams.revenue_summary_stream, reports.revenue_summary, "sales_invoice_item"),
    (streams.price_list_sync_stream, None, "doc_event"),
])
def test_stream_equals_batch_after_restart(spark, odd, stream, batch, table):
    folder, more = _stage(spark, odd, table)
    root = tempfile.mkdtemp(prefix="stream-run-")
    stream(spark, folder, root=root, max_files_per_trigger=1)
    more()
    got = stream(spark, folder, root=root, max_files_per_trigger=2)
    if batch is None:
        from billspark.operators.masterdata import sync_price_lists
        from billspark.sources.tables import Tables
        t = Tables(spark, folder)
        want = sync_price_lists(t.doc_event, t.item_price)
    else:
        want = batch(spark, folder)
    _same(got, want)


def test_stream_joins_many_invoices_in_bounded_tasks(spark, odd, monkeypatch):
    joined = []
    monkeypatch.setattr(common, "TASK_LINES", 1000)
    monkeypatch.setattr(jobs, "with_invoices", lambda *args: joined.append(common.with_invoices(*args)) or joined[-1])
    got = streams.revenue_summary_stream(spark, odd)
    assert "strategy=merge" in joined[0]._jdf.queryExecution().analyzed().toString()
    _same(got, reports.revenue_summary(spark, odd))


def test_numbering_stream_is_gapless_across_batches(spark, sf01):
    folder, more = _stage(spark, sf01, "sales_invoice")
    root = tempfile.mkdtemp(prefix="stream-run-")
    streams.invoice_numbering_stream(spark, folder, root=root, max_files_per_trigger=1)
    more()
    got = streams.invoice_numbering_stream(spark, folder, root=root, max_files_per_trigger=2)
    inv = spark.read.parquet(f"{folder}/sales_invoice.parquet")
    n = inv.count()
    nums = got.select(F.regexp_extract("new_name", r"^FACT-(\d+)$", 1).cast("long").alias("k"))
    stats = nums.agg(F.min("k"), F.max("k"), F.countDistinct("k"), F.count("*")).first()
    assert tuple(stats) == (1, n, n, n)
    joined = got.join(inv.select("name", "naming_series", F.col("ncf").alias("old"), "is_return"),
                      "name")
    drew = joined.where(F.col("old").isNull() | (F.col("old") == "") | F.col("is_return"))
    kept = joined.subtract(drew)
    assert kept.where(~F.col("ncf").eqNullSafe(F.col("old"))).count() == 0
    per_series = drew.select("naming_series", F.expr(
        "cast(substring(ncf, length(substring_index(naming_series, '.', 1)) + 1) as long)")
        .alias("k")).groupBy("naming_series").agg(
        F.min("k").alias("lo"), F.max("k").alias("hi"), F.countDistinct("k").alias("d"),
        F.count("*").alias("n")).collect()
    for row in per_series:
        assert (row.lo, row.hi, row.d) == (1, row.n, row.n)


def test_price_list_stream_matches_sql(spark, odd):
    from sqlcheck import assert_same_rows
    assert_same_rows(streams.price_list_sync_stream(spark, odd), odd,
                     streams.PRICE_LIST_SYNC_STREAM_SQL)


def _alerts(events, listed):
    """The alerts of all events, taken one after the other in order of time."""
    found, open_ = set(), set()
    for _, seq, claim, action in sorted(events):
        if action == "cancel":
            open_.discard(claim)
        elif claim not in open_:
            found |= {(invoice, claim, seq, ",".join(sorted(others))) for invoice in listed.get(claim, ())
                      if (others := {c for c in open_ if invoice in listed.get(c, ())})}
            open_.add(claim)
    return found


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_double_claim_alerts_after_restart(spark, request, folder):
    data, more = _stage(spark, request.getfixturevalue(folder), "doc_event")
    root = tempfile.mkdtemp(prefix="stream-run-")
    streams.double_claim_alerts_stream(spark, data, root=root, max_files_per_trigger=1)
    more()
    got = streams.double_claim_alerts_stream(spark, data, root=root, max_files_per_trigger=2).collect()
    listed = {}
    for name, text in duckdb_rows(request.getfixturevalue(folder), """
            SELECT i.name, l.paid_sales_invoices FROM sales_invoice i JOIN sales_invoice_item l ON l.parent = i.name
            WHERE tipo_de_factura = 'Proveedores' AND NOT is_return AND l.paid_sales_invoices IS NOT NULL"""):
        listed.setdefault(name, set()).update(set(text.split(",")) - {""})
    events = {(r.event_time, r.seq, r.docname, r.action) for r in spark.read.parquet(
        f"{data}/doc_event.parquet").where("doctype = 'Sales Invoice' and action in ('submit', 'cancel')").collect()
        if r.docname in listed}
    assert {tuple(r) for r in got} == _alerts(events, listed) and len(got) == len({(r.invoice, r.seq) for r in got})


def test_a_late_cancel_withdraws_an_alert(spark):
    from billspark.streaming.alerts import alert_rows, invoice_alerts
    # Made-up events: K2 is submitted while K1 is open, unless K1's cancel turns up late.
    rows = [("Sales Invoice", "submit", "K1", 1, 1), ("Sales Invoice", "submit", "K2", 2, 5),
            ("Sales Invoice", "submit", "K2", 3, 6), ("Sales Invoice", "cancel", "K1", 4, 3)]
    events = spark.createDataFrame(rows, "doctype string, action string, docname string, seq long, t long").selectExpr(
        "*", "timestamp_seconds(t) as event_time")
    listed = spark.createDataFrame([("K1", "F"), ("K2", "F"), ("K2", "G")], "claim string, invoice string")
    found = lambda df: [tuple(r) for r in alert_rows(invoice_alerts(df, listed)).collect()]
    assert found(events.where("seq < 4")) == [("F", "K2", 2, "K1")] and found(events) == []


def test_registered_streams_run_on_tables(spark, sf001):
    assert streams.revenue_summary_stream(spark, sf001).count() > 0
    assert masterdata.price_list_removal(spark, sf001).count() > 0
    assert os.path.isdir(sf001)


def test_keyed_deltas_compact_and_tolerate_replays(spark):
    from billspark.streaming.common import KeyedDeltas
    store = KeyedDeltas(spark, tempfile.mkdtemp(prefix="deltas-"), key="name", compact_every=2)
    schema = "name string, status string, last_seq bigint"
    batches = [[("a", "PAID", 1), ("b", "PAID", 2)], [("a", "UNPAID", 3)],
               [("c", "PAID", 4)], [("b", "UNPAID", 5)], [("a", "PAID", 6)]]
    for batch_id, rows in enumerate(batches):
        store.write(spark.createDataFrame(rows, schema), batch_id)
    # Batch 3 replayed after a restart writes the same rows again.
    store.write(spark.createDataFrame(batches[3], schema), 3)
    got = sorted(map(tuple, store.read().collect()))
    assert got == [("a", "PAID", 6), ("b", "UNPAID", 5), ("c", "PAID", 4)]
    assert store.bases.last_batch() == 3
