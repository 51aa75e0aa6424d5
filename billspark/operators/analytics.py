"""Management analytics over the billing tables: approximate distinct
patients, amount quantiles, top items per insurer, unpriced billed items,
daily cash close and the usual coverage read from the old extracts.

Approximate aggregates (HyperLogLog distinct counts, percentile sketches)
merge partial states, so a hot insurer or item group never gathers raw rows
on one task; top-k per insurer is a ranked window with a row filter, which
Spark runs as a per-task partial limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billspark.operators.common import month_start, not_empty, with_invoices
from billspark.operators.pricing import apply_weekday_offers, choose_price_list, lines_with_invoice

PRIVATE_PATIENT = "PACIENTE PRIVADO"


def distinct_patients_approx(invoices: DataFrame, precision: int = 16) -> DataFrame:
    """Estimated distinct patients per insurer and month on submitted insured invoices.

    One HyperLogLog sketch of 2^``precision`` registers per group; it is exact
    for small groups and off by about 0.4% for large ones.
    """
    inv = invoices.where((F.col("docstatus") == 1)
                         & F.col("tipo_de_factura").isin("Clientes Seguros", "Servimerd"))
    return inv.groupBy(F.when(F.col("ars") == "", None).otherwise(F.col("ars")).alias("ars"),
                       month_start("posting_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer", F.lit(precision))).cast("double")
        .alias("patients"))


def invoice_amount_quantiles(invoices: DataFrame, lines: DataFrame,
                             accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of line claimed amounts per item group (rank error 1/accuracy)."""
    inv = invoices.where(F.col("docstatus") == 1).select(F.col("name").alias("parent"))
    kept = lines.select("parent", "idx", "item_group", "claimed_amount").where(
        F.col("claimed_amount").isNotNull()).join(inv, "parent").distinct()
    q = F.percentile_approx(F.col("claimed_amount").cast("double"), [0.5, 0.9], accuracy)
    return kept.groupBy("item_group").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "item_group", "lines", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"))


def top_items_per_insurer(invoices: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items by claimed amount per insurer on submitted patient invoices."""
    inv = invoices.where((F.col("docstatus") == 1)
                         & (F.col("tipo_de_factura") != "Proveedores") & not_empty("ars")) \
        .select(F.col("name").alias("parent"), "ars")
    kept = lines.select("parent", "idx", "item_code", "claimed_amount").join(inv, "parent") \
        .distinct()
    per_item = kept.groupBy("ars", "item_code").agg(
        F.coalesce(F.sum("claimed_amount"), F.lit(0)).cast("decimal(38,2)").alias("claimed"),
        F.count(F.lit(1)).alias("lines"))
    order = Window.partitionBy("ars").orderBy(F.col("claimed").desc(), F.col("item_code").asc())
    return per_item.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("ars", F.col("rank").cast("int"), "item_code", "claimed",
                                   "lines")


def unpriced_billed_items(invoices: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Billed items with no price on the insured invoice's price list."""
    inv = invoices.where((F.col("docstatus") == 1)
                         & (F.col("tipo_de_factura") == "Clientes Seguros")).select(
        F.col("name").alias("parent"), choose_price_list(F.col("ars")).alias("price_list"))
    kept = lines.select("parent", "idx", "item_code", "claimed_amount").join(inv, "parent") \
        .distinct()
    priced = prices.select("price_list", "item_code").distinct()
    # Summed first: an item on many lines is one row when it meets the prices.
    billed = kept.groupBy("price_list", "item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("claimed_amount").cast("decimal(38,2)").alias("claimed"))
    return billed.join(priced, ["price_list", "item_code"], "left_anti")


def agreed_price_audit(invoices: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines billed above the highest or below the lowest agreed price, per price list and item.

    Lines are summed per rate first, so an item on many lines is a few rows
    when it meets its prices.
    """
    inv = invoices.where((F.col("docstatus") == 1)
                         & (F.col("tipo_de_factura") == "Clientes Seguros")).select(
        F.col("name").alias("parent"), choose_price_list(F.col("ars")).alias("price_list"))
    item = ["price_list", "item_code"]
    billed = with_invoices(lines.select("parent", "idx", "item_code", "qty", "rate"), inv).distinct() \
        .groupBy(*item, "rate").agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"))
    agreed = prices.where("price_list_rate is not null").groupBy(*item).agg(
        F.max("price_list_rate").alias("high"), F.min("price_list_rate").alias("low"))
    above, below = F.col("rate") > F.col("high"), F.col("rate") < F.col("low")

    def total(which, value, dtype):
        return F.sum(F.when(which, value).otherwise(0)).cast(dtype)

    return billed.join(agreed, item).groupBy(*item).agg(
        F.sum("n").alias("lines"), total(above, F.col("n"), "bigint").alias("above"),
        total(below, F.col("n"), "bigint").alias("below"),
        total(above, F.col("qty") * (F.col("rate") - F.col("high")), "decimal(38,4)").alias("overbilled"),
        total(below, F.col("qty") * (F.col("low") - F.col("rate")), "decimal(38,4)").alias("underbilled"))


def payment_mode_daily(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment totals by posting date and mode over submitted invoices."""
    inv = invoices.where(F.col("docstatus") == 1).select(F.col("name").alias("parent"),
                                                         "posting_date")
    rows = payments.join(inv, "parent")
    return rows.groupBy("posting_date", "mode_of_payment").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"))


def legacy_coverage_estimate(raw: DataFrame) -> DataFrame:
    """Most frequent coverage percent per insurer in the old extracts (ties to the smaller)."""
    rows = raw.distinct().where(
        (F.col("ars") != PRIVATE_PATIENT) & (F.col("reclamado") > 0))
    pct = F.round(F.lit(100.0) * F.col("autorizado") / F.col("reclamado"), 0).cast("int")
    per_pct = rows.groupBy("ars", pct.alias("pct")).agg(F.count(F.lit(1)).alias("n"))
    return per_pct.groupBy("ars").agg(
        F.max_by("pct", F.struct(F.col("n"), -F.col("pct"))).alias("coverage"),
        F.max_by("n", F.struct(F.col("n"), -F.col("pct"))).alias("_top"),
        F.sum("n").alias("rows")).select(
        "ars", F.col("coverage").cast("int"), (F.col("_top") / F.col("rows")).alias("share"),
        F.col("rows").cast("bigint"))


def doctor_referral_volume(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per doctor and month: referred submitted invoices from a health centre,
    their lines, line amount and mean discount percent."""
    inv = invoices.where((F.col("docstatus") == 1) & F.coalesce(F.col("referido"), F.lit(False))
                         & not_empty("centro_de_salud") & not_empty("medico")).select(
        F.col("name").alias("parent"), "medico", month_start("posting_date").alias("month"))
    kept = lines.select("parent", "idx", "amount", "discount_percentage").join(inv, "parent") \
        .distinct()
    # Per invoice first (lines are clustered by invoice after the join), then
    # per doctor and month: no distinct count next to the sums.
    per_invoice = kept.groupBy("parent", "medico", "month").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount"),
        F.sum("discount_percentage").alias("_disc"),
        F.count("discount_percentage").alias("_discounted"))
    mean = (F.sum("_disc") / F.sum("_discounted")).cast("decimal(13,6)")
    return per_invoice.groupBy("medico", "month").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("_lines").alias("lines"),
        F.sum("_amount").cast("decimal(38,2)").alias("amount"),
        F.round(mean, 2).cast("decimal(9,2)").alias("mean_discount"))


def copay_waivers(invoices: DataFrame, lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Per insurer and weekday: submitted insured lines on a weekday offer and the
    patient share such offers waive."""
    submitted = invoices.where(F.col("docstatus") == 1)
    priced = lines_with_invoice(submitted, lines,
                                ("parent", "idx", "item_code", "difference_amount", "copago"),
                                ("inv_tipo", "inv_ars", "inv_posting_date"))
    flagged = apply_weekday_offers(priced, rules).where("offer")
    return flagged.groupBy(
        F.when(F.col("inv_ars") == "", None).otherwise(F.col("inv_ars")).alias("ars"),
        F.date_format("inv_posting_date", "EEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("difference_amount"), F.lit(0)).cast("decimal(38,2)").alias("waived"))


def claim_submission_lag(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Per claim: its posting date, its first submit event and the days between."""
    heads = invoices.where(F.col("tipo_de_factura") == "Proveedores").select(
        "name", F.col("customer").alias("payer"), "posting_date")
    first = (events.where((F.col("doctype") == "Sales Invoice") & (F.col("action") == "submit"))
             .groupBy(F.col("docname").alias("name"))
             .agg(F.min("event_time").alias("first_submit")))
    out = heads.join(first, "name", "left")
    return out.select("name", "payer", "posting_date", "first_submit",
                      F.datediff(F.to_date("first_submit"), F.col("posting_date"))
                      .alias("days_to_submit"))
