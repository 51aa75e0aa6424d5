"""Submitting priced draft invoices, and the listing that goes out with each claim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.functions.text import normalize_name, strip_ws
from billspark.operators.claims import claims
from billspark.operators.common import distinct_lines
from billspark.operators.masterdata import eligible_customers
from billspark.operators.validation import invoice_validation

# What holds a draft back, the first reason first.
REASONS = ("no lines", "ineligible customer", "copay exceeds difference", "missing data")


def rejections(heads: DataFrame, priced: DataFrame, customers: DataFrame) -> DataFrame:
    """Every reason why a priced draft can't be submitted: ``name``, ``nth`` (its rank) and ``reason``."""
    names = heads.select("name")
    found = [names.join(priced.select(F.col("parent").alias("name")), "name", "left_anti"),
             eligible_customers(heads, customers).where("not eligible").select("name"),
             priced.where("error is not null").select(F.col("parent").alias("name")).distinct(),
             invoice_validation(heads).select("name").distinct()]
    out = None
    for nth, (reason, rows) in enumerate(zip(REASONS, found)):
        rows = rows.select("name", F.lit(nth).alias("nth"), F.lit(reason).alias("reason"))
        out = rows if out is None else out.unionByName(rows)
    return out


def first_reasons(reasons: DataFrame) -> DataFrame:
    return reasons.groupBy("name").agg(F.min_by("reason", "nth").alias("error"))


PRICED = ("discount_percentage", "cobertura", "claimed_amount", "authorized_amount", "difference_amount", "copago")


def with_prices(lines: DataFrame, priced: DataFrame) -> DataFrame:
    """The stored lines of the priced ones, each once, with the amounts that pricing gave them."""
    rest = [c for c in lines.columns if c not in PRICED]
    return distinct_lines(lines.select(rest).join(priced.select("parent").distinct(), "parent", "left_semi")).join(
        priced.select("parent", "idx", *PRICED), ["parent", "idx"])


def replace_rows(table: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``table`` with all rows of the keys in ``new`` replaced by those of ``new``."""
    return table.join(new.select(key).distinct(), key, "left_anti").select(table.columns).unionByName(
        new.select(*[F.col(c).cast(table.schema[c].dataType).alias(c) for c in table.columns]))


def listed_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Each submitted claim and the names it lists, each once."""
    heads = claims(invoices).where("docstatus = 1").select(
        F.col("name").alias("parent"), F.col("customer").alias("ars"), "ncf")
    return lines.select("parent", "paid_sales_invoices").join(heads, "parent").select(
        F.col("parent").alias("claim"), "ars", F.nullif(strip_ws("ncf"), F.lit("")).alias("factura"),
        F.explode(F.split("paid_sales_invoices", ",")).alias("invoice")).where("invoice <> ''").distinct()


def claim_details(listed: DataFrame, invoices: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line of the invoices that a claim lists, as the insurer wants to see it."""
    heads = invoices.select(
        F.col("name").alias("invoice"), F.col("customer").alias("patient"), "posting_date", "nss", "autorization",
        F.nullif(strip_ws("ncf"), F.lit("")).alias("ncf"))
    names = customers.select(F.col("name").alias("patient"), normalize_name("customer_name").alias("customer"))
    rows = distinct_lines(lines.select(
        F.col("parent").alias("invoice"), "idx", F.col("item_name").alias("servicio"),
        F.col("claimed_amount").alias("reclamado"), F.col("authorized_amount").alias("autorizado"),
        F.col("difference_amount").alias("diferencia")).join(listed.select("invoice").distinct(), "invoice", "left_semi"))
    return listed.join(heads, "invoice").join(names, "patient", "left").join(rows, "invoice").select(
        "claim", "invoice", "idx", "ars", "factura", "ncf", "posting_date", "nss", "autorization", "customer",
        "servicio", "reclamado", "autorizado", "diferencia")
