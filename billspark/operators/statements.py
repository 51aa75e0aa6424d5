"""Statements of account for insurers and the monthly tax filing.

Everything is keyed by invoice or claim name.  The running balance of an
insurer with many claims is not summed in one task: entries are numbered in
date order, summed in parts of consecutive entries, and each part starts from
the total of the parts before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billspark.functions.text import strip_all_ws, strip_ws
from billspark.operators.claims import CANCEL_REASONS, claims
from billspark.operators.common import distinct_lines, mark_repeated, month_start
from billspark.operators.ordering import number_rows

PART = 10_000  # entries of one payer summed by one task


def submitted_claims(invoices: DataFrame) -> DataFrame:
    return claims(invoices).where("docstatus = 1").select(
        F.col("name").alias("claim"), F.col("customer").alias("payer"), "is_return", "posting_date")


def line_amounts(lines: DataFrame) -> DataFrame:
    """Per parent, the sum of ``amount`` over its distinct lines."""
    return distinct_lines(lines.select("parent", "idx", "amount")).groupBy("parent").agg(
        F.sum("amount").alias("total"))


def statement_entries(invoices: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Submitted claims (returns negative) and the payments made on them (negative)."""
    heads = submitted_claims(invoices)
    own = lines.join(heads.select(F.col("claim").alias("parent")), "parent", "left_semi")
    total = F.coalesce("total", F.lit(0))
    billed = heads.join(line_amounts(own).withColumnRenamed("parent", "claim"), "claim", "left").select(
        "payer", F.col("posting_date").alias("entry_date"), F.lit("claim").alias("kind"),
        F.col("claim").alias("document"),
        F.when(F.col("is_return"), -total).otherwise(total).cast("decimal(38,2)").alias("amount"))
    paid = payments.distinct().join(heads.select("claim", "payer"), "claim").select(
        "payer", F.col("received_on").alias("entry_date"), F.lit("payment").alias("kind"),
        F.col("payment_id").cast("string").alias("document"),
        (-F.coalesce("amount", F.lit(0))).cast("decimal(38,2)").alias("amount"))
    return billed.unionByName(paid)


def with_balance(entries: DataFrame, part: int = PART) -> DataFrame:
    """Entries numbered per payer (undated ones last) with the balance after each."""
    numbered = number_rows(entries.withColumn("undated", F.col("entry_date").isNull()),
                           ["undated", "entry_date", "kind", "document"], group_by="payer", out="ord")
    numbered = numbered.withColumn("part", F.floor((F.col("ord") - 1) / part))
    before = Window.partitionBy("payer").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opening = numbered.groupBy("payer", "part").agg(F.sum("amount").alias("moved")).select(
        "payer", "part", F.coalesce(F.sum("moved").over(before), F.lit(0)).alias("opening"))
    running = F.sum("amount").over(Window.partitionBy("payer", "part").orderBy("ord"))
    return numbered.withColumn("running", running).join(opening, ["payer", "part"]).select(
        "payer", "ord", "entry_date", "kind", "document", "amount",
        (F.col("opening") + F.col("running")).cast("decimal(38,2)").alias("balance"))


def unmatched_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments that name no submitted claim."""
    return payments.distinct().join(submitted_claims(invoices).select("claim"), "claim", "left_anti")


def claim_payment_lag(invoices: DataFrame, events: DataFrame, payments: DataFrame) -> DataFrame:
    """Per claim, the days from its first submission (a UTC date) to its first and last payment."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("event_time")) / 86400).cast("int"))
    submitted = events.where("doctype = 'Sales Invoice' and action = 'submit'").groupBy(
        F.col("docname").alias("name")).agg(day.alias("submitted_on"))
    paid = payments.groupBy(F.col("claim").alias("name")).agg(
        F.min("received_on").alias("first_paid_on"), F.max("received_on").alias("last_paid_on"))
    heads = claims(invoices).select("name", F.col("customer").alias("payer"))
    return heads.join(submitted, "name", "left").join(paid, "name", "left").select(
        "name", "payer", "submitted_on", "first_paid_on", "last_paid_on",
        F.datediff("first_paid_on", "submitted_on").alias("days_to_first"),
        F.datediff("last_paid_on", "submitted_on").alias("days_to_last"))


def fiscal_filing(invoices: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Issued and voided invoices as the tax office wants them, with what keeps one from being filed."""
    rows = invoices.where(F.col("docstatus").isin(1, 2)).select(
        "name", "customer", month_start("posting_date").alias("month"),
        F.when(F.col("docstatus") == 1, "issued").otherwise("voided").alias("section"),
        F.nullif(strip_ws("ncf"), F.lit("")).alias("ncf"),
        F.nullif(F.regexp_replace(strip_all_ws("tax_id"), "-", ""), F.lit("")).alias("tax_id"),
        F.when((F.col("docstatus") == 2) & F.col("tipo_de_anulacion").isin(*CANCEL_REASONS),
               F.substring("tipo_de_anulacion", 1, 2)).alias("void_code"))
    rows = mark_repeated(rows, "ncf", "repeated")
    types = customers.select(F.col("name").alias("customer"), F.col("tipo_rnc").alias("id_type"))
    rows = rows.join(line_amounts(lines).withColumnRenamed("parent", "name"), "name", "left").join(
        types, "customer", "left")
    problem = (F.when(F.col("ncf").isNull(), "missing number").when(F.col("repeated"), "repeated number")
               .when((F.col("section") == "voided") & F.col("void_code").isNull(), "missing reason"))
    return rows.select(
        "name", "month", "section", "ncf", "tax_id", "id_type",
        F.when(F.col("section") == "issued", F.coalesce("total", F.lit(0))).cast("decimal(38,2)")
        .alias("amount"), "void_code", problem.alias("problem"))
