"""Stored monthly summaries of insured invoices that merge into any range of months.

A summary holds a count, a sketch of the patients and a sketch of the invoice
amounts.  Sketches have a bounded size and merge without loss of accuracy, so
a question over many months reads a few rows per insurer, not the invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.operators.common import distinct_lines, month_start

PATIENT_BITS = 14  # about 0.8 % standard error of the patient count
AMOUNT_K = 800  # ranks of amounts within about 0.4 %


def monthly_summaries(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One summary per insurer and posting month of submitted insured invoices."""
    heads = invoices.where("docstatus = 1 and not is_return and "
                           "tipo_de_factura in ('Clientes Seguros', 'Servimerd')").select(
        "name", "customer", F.nullif("ars", F.lit("")).alias("ars"), month_start("posting_date").alias("month"))
    claimed = distinct_lines(lines.select("parent", "idx", "claimed_amount")).groupBy(
        F.col("parent").alias("name")).agg(F.sum("claimed_amount").alias("claimed"))
    amount = F.coalesce("claimed", F.lit(0)).cast("double")
    return heads.join(claimed, "name", "left").groupBy("ars", "month").agg(
        F.count(F.lit(1)).alias("invoices"), F.hll_sketch_agg("customer", PATIENT_BITS).alias("patients"),
        F.kll_sketch_agg_double(amount, AMOUNT_K).alias("amounts"))


def over_months(summaries: DataFrame, months: DataFrame, length: int = 12) -> DataFrame:
    """Each insurer's invoices, patients and typical amounts over ranges of ``length`` months.

    ``months`` holds the last month of each range in its column ``month``.
    """
    ahead = F.sequence(F.lit(0), F.lit(length - 1))
    ends = F.transform(ahead, lambda n: F.add_months("month", n))
    rows = summaries.select("ars", "invoices", "patients", "amounts", F.explode(ends).alias("month")).join(
        months.select("month").distinct(), "month")
    merged = rows.groupBy("ars", "month").agg(
        F.sum("invoices").alias("invoices"), F.hll_union_agg("patients").alias("patients"),
        F.kll_merge_agg_double("amounts", AMOUNT_K).alias("amounts"))
    return merged.select(
        "ars", "month", "invoices", F.hll_sketch_estimate("patients").cast("double").alias("patients"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.9)).alias("p90"))
