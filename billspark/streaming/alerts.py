"""Alerts on invoices that a second open claim bills, from the log of claim events.

A submit opens a claim, a cancel closes it.  The stream keeps, per invoice, the
events of all claims that list it.  Each event leads to a fresh look at its
invoices' events in order of time, so an event that arrives late puts right
what was reported before it, and neither batches nor restarts show in the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.operators import claims
from billspark.operators.common import distinct_lines
from billspark.sources.storage import write_version
from billspark.streaming.common import KeyedDeltas, run_to_end

ALERTS = "array<struct<claim: string, seq: bigint, others: string>>"


def listed_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Each claim (returns left out) and the invoice names it lists, each pair once."""
    heads = claims.claims(invoices).where("not is_return").select(F.col("name").alias("parent"))
    own = distinct_lines(lines.select("parent", "idx", "paid_sales_invoices").join(heads, "parent"))
    return own.select(F.col("parent").alias("claim"), F.explode(F.split("paid_sales_invoices", ",")).alias(
        "invoice")).where("invoice <> ''").distinct()


def double_claims(events: Column) -> Column:
    """The submits that open a claim while others are open, from one invoice's claim events.

    ``events`` is an array of ``(event_time, seq, claim, submit)``.
    """
    start = F.struct(F.array().cast("array<string>").alias("open"), F.array().cast(ALERTS).alias("alerts"))

    def step(state: Column, event: Column) -> Column:
        claim, open_ = event["claim"], state["open"]
        opens = event["submit"] & ~F.array_contains(open_, claim)
        alert = F.struct(claim.alias("claim"), event["seq"].alias("seq"),
                         F.array_join(F.array_sort(open_), ",").alias("others"))
        return F.struct(
            F.when(event["submit"], F.array_union(open_, F.array(claim)))
            .otherwise(F.array_remove(open_, claim)).alias("open"),
            F.when(opens & (F.size(open_) > 0), F.concat(state["alerts"], F.array(alert)))
            .otherwise(state["alerts"]).alias("alerts"))

    return F.aggregate(F.array_sort(events), start, step, lambda state: state["alerts"])


def invoice_alerts(events: DataFrame, listed: DataFrame) -> DataFrame:
    """Per invoice (``name``), its alerts by all events so far; batch or stream."""
    own = events.where((F.col("doctype") == "Sales Invoice") & F.col("action").isin("submit", "cancel")).select(
        "event_time", "seq", F.col("docname").alias("claim"), (F.col("action") == "submit").alias("submit"))
    # A set, so that an event sent again counts once.
    return own.join(listed, "claim").groupBy(F.col("invoice").alias("name")).agg(
        F.collect_set(F.struct("event_time", "seq", "claim", "submit")).alias("events")).select(
        "name", double_claims(F.col("events")).alias("alerts"))


def alert_rows(alerts: DataFrame) -> DataFrame:
    """One row per alert."""
    return alerts.select(F.col("name").alias("invoice"), F.inline("alerts"))


def double_claim_alerts_stream(spark: SparkSession, events_stream: DataFrame, invoices: DataFrame,
                               lines: DataFrame, root: str) -> DataFrame:
    """Run the alerts to the end of the input; return those that stand.

    Each micro-batch writes the alerts of the invoices it touches as its
    delta, an emptied list standing for alerts withdrawn.
    """
    listed = write_version(listed_invoices(invoices, lines), f"{root}/static/listed-{uuid.uuid4().hex}")
    reported = KeyedDeltas(spark, f"{root}/alerts", key="name")
    writer = invoice_alerts(events_stream, listed).writeStream.outputMode("update").foreachBatch(reported.write)
    run_to_end(writer, f"{root}/checkpoint")
    latest = reported.read()
    return alert_rows(latest if latest is not None else spark.createDataFrame([], f"name string, alerts {ALERTS}"))
