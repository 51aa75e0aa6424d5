"""Streaming forms of the event-driven jobs.

* ``revenue_summary_stream`` -- invoice lines arrive as a stream; the
  revenue summary is kept by a streaming aggregation (state per item group)
  after a streaming de-duplication of ``(parent, idx)``.
* ``claim_settlement_stream`` -- claim submit/cancel events arrive as a
  stream; a streaming aggregation keeps, per invoice, the winning event
  (latest event time, then seq), so a late or replayed event never undoes a
  newer one.  No watermark is used: late events must not be dropped.  Each
  micro-batch writes only the changed statuses (``KeyedDeltas``).
* ``price_list_sync_stream`` -- customer insert/delete events; the latest
  event per customer is kept the same way and each micro-batch re-decides
  the price lists of the changed names only.
* ``invoice_numbering_stream`` -- new invoices are named and given fiscal
  numbers per micro-batch, continuing from the counters committed by the
  previous batch.

All state lives in checkpoints and in tables versioned by batch id
(``BatchVersions``), so a restart resumes where it stopped and a replayed
batch rewrites identical versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.operators import claims, masterdata, numbering
from billspark.operators.common import tasks_for, with_invoices
from billspark.operators.reports import LINE_AMOUNTS
from billspark.sources.storage import write_version
from billspark.streaming.common import BatchVersions, KeyedDeltas, run_to_end

SUMMARY_SCHEMA = ("item_group string, qty bigint, claimed_amount decimal(38,2), "
                  "authorized_amount decimal(38,2), cobertura decimal(38,2), "
                  "difference_amount decimal(38,2)")


def revenue_summary_stream(spark: SparkSession, lines_stream: DataFrame, invoices: DataFrame,
                           root: str) -> DataFrame:
    """Run the streaming revenue summary to the end of the input; return the summary."""
    # The static side is written once per run, so each micro-batch joins a
    # narrow stored table instead of re-filtering the invoice table.
    submitted = write_version(
        invoices.where(F.col("docstatus") == 1).select(F.col("name").alias("parent")),
        f"{root}/static/submitted-{uuid.uuid4().hex}")
    lines = lines_stream.select("parent", "idx", "item_group", *LINE_AMOUNTS)
    # Lines to come cannot be counted, so the tasks follow the invoices.
    kept = with_invoices(lines, submitted, tasks_for(submitted)).dropDuplicates(["parent", "idx"])
    summary = kept.groupBy("item_group").agg(
        F.count(F.lit(1)).alias("qty"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in LINE_AMOUNTS])
    versions = BatchVersions(spark, f"{root}/summary")
    writer = summary.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: versions.write(df, batch_id))
    run_to_end(writer, f"{root}/checkpoint")
    latest = versions.read_latest()
    return latest if latest is not None else spark.createDataFrame([], SUMMARY_SCHEMA)


def claim_settlement_stream(spark: SparkSession, events_stream: DataFrame,
                            invoices: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Run the streaming settlement to the end of the input; return every invoice's status."""
    # The claim headers and the invoices each claim reaches depend only on the
    # static tables: computed once per run instead of once per micro-batch.
    heads = write_version(
        claims.claims(invoices).select("name", "tipo_de_factura", "is_return"),
        f"{root}/static/claims-{uuid.uuid4().hex}")
    entries = write_version(claims.reached_entries(invoices, lines),
                            f"{root}/static/entries-{uuid.uuid4().hex}")
    touched = claims.claim_events_of(events_stream, heads)
    hits = touched.join(entries, "claim")
    winners = hits.groupBy(F.col("entry").alias("name")).agg(
        F.max_by(F.struct("status", "seq"), F.struct("event_time", "seq")).alias("w"))
    changes_of = winners.select("name", F.col("w.status").alias("status"),
                                F.col("w.seq").alias("last_seq"))
    settled = KeyedDeltas(spark, f"{root}/settled", key="name")
    writer = changes_of.writeStream.outputMode("update").foreachBatch(settled.write)
    run_to_end(writer, f"{root}/checkpoint")
    latest = settled.read()
    if latest is None:
        latest = spark.createDataFrame([], "name string, status string, last_seq bigint")
    return claims.apply_settlement(invoices, latest).select("name", "payment_status", "last_seq")


def price_list_sync_stream(spark: SparkSession, events_stream: DataFrame, prices: DataFrame,
                           root: str) -> DataFrame:
    """Run the streaming price-list sync to the end; return the resulting price lists.

    A name is a price list when it is one of the stored lists and its latest
    event is not a delete, or it is not stored and its latest event inserts an
    insurer.  Each micro-batch re-decides only the names whose latest event
    changed, so its cost follows the batch and the number of lists.
    """
    ev = events_stream.where(F.col("doctype") == "Customer")
    latest = ev.groupBy(F.col("docname").alias("name")).agg(
        F.max_by(F.struct("action", "customer_group", "seq"),
                 F.struct("event_time", "seq")).alias("w")).select(
        "name", F.col("w.action").alias("action"),
        F.col("w.customer_group").alias("customer_group"), F.col("w.seq").alias("seq"))
    stored = masterdata.existing_price_lists(prices).select(
        F.col("price_list").alias("name"), F.lit(True).alias("_stored"))
    lists = BatchVersions(spark, f"{root}/price_list")

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = lists.latest_before(batch_id)
        if previous:
            base = spark.read.parquet(previous)
        else:
            base = masterdata.existing_price_lists(prices).select(
                "price_list", F.lit(False).alias("provisioned"),
                *[F.lit(None).cast(t).alias(c) for c, t in (
                    ("currency", "string"), ("selling", "boolean"), ("enabled", "boolean"),
                    ("countries", "array<string>"))])
        decided = batch.join(stored, "name", "left").select(
            F.col("name").alias("price_list"),
            F.coalesce("_stored", F.lit(False)).alias("_stored"), "action", "customer_group")
        keep = ((F.col("_stored") & (F.col("action") != "delete"))
                | (~F.col("_stored") & (F.col("action") == "insert")
                   & (F.col("customer_group") == "Proveedores")))
        members = masterdata.new_price_list_rows(
            decided.where(keep).select(F.col("price_list").alias("price_list_name"),
                                       (~F.col("_stored")).alias("provisioned")))
        members = members.select(F.col("price_list_name").alias("price_list"), "provisioned",
                                 *[F.when(F.col("provisioned"), F.col(c)).alias(c)
                                   for c in ("currency", "selling", "enabled", "countries")])
        untouched = base.join(decided.select("price_list"), "price_list", "left_anti")
        lists.write(untouched.unionByName(members), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(apply)
    run_to_end(writer, f"{root}/checkpoint")
    final = lists.read_latest()
    if final is None:
        return masterdata.existing_price_lists(prices).select(
            "price_list", F.lit(False).alias("provisioned"))
    return final.select("price_list", "provisioned")


def invoice_numbering_stream(spark: SparkSession, invoices_stream: DataFrame,
                             root: str) -> DataFrame:
    """Name invoices and draw fiscal numbers per micro-batch; return all assignments."""
    inputs = BatchVersions(spark, f"{root}/inputs")
    outputs = BatchVersions(spark, f"{root}/numbers")
    counters = BatchVersions(spark, f"{root}/counters")

    def assign(batch: DataFrame, batch_id: int) -> None:
        rows = inputs.read(inputs.write(
            batch.select("name", "seq", "naming_series", "ncf", "is_return"), batch_id))
        previous = counters.latest_before(batch_id)
        stored = (spark.read.parquet(previous) if previous
                  else spark.createDataFrame([], "naming_series string, current bigint"))
        start_row = stored.where(F.col("naming_series") == numbering.INVOICE_SERIES).first()
        start = start_row.current if start_row else 0
        series = stored.where(F.col("naming_series") != numbering.INVOICE_SERIES)
        named = numbering.invoice_numbering(rows, start)
        fiscal = numbering.fiscal_number_assignment(rows, series)
        outputs.write(named.join(fiscal, "name").select("name", "new_name", "ncf", "drawn"),
                      batch_id)
        invoice_counter = numbering.advanced_invoice_counter(rows, start).select(
            F.col("name").alias("naming_series"), "current")
        counters.write(numbering.advanced_series_counters(rows, series)
                       .unionByName(invoice_counter), batch_id)

    writer = invoices_stream.writeStream.foreachBatch(assign)
    run_to_end(writer, f"{root}/checkpoint")
    result = outputs.read_all()
    if result is None:
        return spark.createDataFrame([], "name string, new_name string, ncf string")
    return result.select("name", "new_name", "ncf")
