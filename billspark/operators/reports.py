"""Revenue and doctor-commission reports.

Both reports join invoice lines to their submitted invoices on
``parent = name``.  The line table is the largest table, so the plans:

* filter invoices (docstatus, dates) and project narrow columns before the
  join, so the predicates reach the Parquet scan;
* join first and drop repeated ``(parent, idx)`` rows afterwards (they are
  whole-row copies, so a ``distinct`` of the projected columns is exact):
  a sort-merge join already clusters lines by ``parent``, so the
  de-duplication then needs no shuffle of its own;
* aggregate with partial (map-side) aggregation, so a hot item group or
  doctor never concentrates raw rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.operators.common import month_start, small, tasks_for, with_invoices
from billspark.operators.ordering import number_rows
from billspark.sources.layout import MONTH

LINE_AMOUNTS = ("claimed_amount", "authorized_amount", "cobertura", "difference_amount")


def _month_bounds(df: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Filter the ``posting_month`` partition column, when there is one, to the dates."""
    if MONTH not in df.columns:
        return df
    if from_date is not None:
        df = df.where(F.col(MONTH) >= F.trunc(F.lit(from_date).cast("date"), "month"))
    if to_date is not None:
        df = df.where(F.col(MONTH) <= F.trunc(F.lit(to_date).cast("date"), "month"))
    return df


def revenue_filter(invoices: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Submitted invoices; the inclusive date range applies only if both ends are given."""
    kept = invoices.where(F.col("docstatus") == 1)
    if from_date is not None and to_date is not None:
        kept = _month_bounds(kept, from_date, to_date).where(F.col("posting_date").between(
            F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
    return kept


def commission_filter(invoices: DataFrame, from_date=None, to_date=None,
                      medico=None) -> DataFrame:
    """Submitted invoices; each filter applies on its own."""
    kept = _month_bounds(invoices.where(F.col("docstatus") == 1), from_date, to_date)
    if from_date is not None:
        kept = kept.where(F.col("posting_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        kept = kept.where(F.col("posting_date") <= F.lit(to_date).cast("date"))
    if medico is not None:
        kept = kept.where(F.col("medico") == F.lit(medico))
    return kept


def _kept_lines(invoices: DataFrame, lines: DataFrame, invoice_cols, line_cols,
                item_group=None, from_date=None, to_date=None) -> DataFrame:
    inv = invoices.select(F.col("name").alias("parent"), *invoice_cols)
    ln = _month_bounds(lines, from_date, to_date)
    if item_group is not None:
        ln = ln.where(F.col("item_group") == F.lit(item_group))
    ln = ln.select("parent", "idx", *line_cols)
    return with_invoices(ln, inv).distinct()


def revenue_detail(invoices: DataFrame, lines: DataFrame, from_date=None, to_date=None,
                   item_group=None) -> DataFrame:
    """One row per kept line: invoice, customer, date, group and the four line amounts."""
    both = from_date is not None and to_date is not None
    kept = _kept_lines(revenue_filter(invoices, from_date, to_date), lines,
                       ["customer", "posting_date"], ["item_group", *LINE_AMOUNTS], item_group,
                       *((from_date, to_date) if both else (None, None)))
    return kept.select(F.col("parent").alias("name"), "customer", "posting_date",
                       "item_group", *LINE_AMOUNTS)


def summarize_revenue(detail: DataFrame) -> DataFrame:
    """Group revenue detail rows by item group: line count and sums."""
    return detail.groupBy("item_group").agg(
        F.count(F.lit(1)).alias("qty"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in LINE_AMOUNTS])


def revenue_summary(invoices: DataFrame, lines: DataFrame, from_date=None, to_date=None,
                    item_group=None) -> DataFrame:
    """Per item group: number of kept lines and sums of the four amounts.

    Same rows as ``revenue_detail`` regrouped, but only the columns the sums
    need are read and de-duplicated.
    """
    both = from_date is not None and to_date is not None
    kept = _kept_lines(revenue_filter(invoices, from_date, to_date), lines, [],
                       ["item_group", *LINE_AMOUNTS], item_group,
                       *((from_date, to_date) if both else (None, None)))
    return summarize_revenue(kept)


def revenue_summary_with_total(summary: DataFrame) -> DataFrame:
    """Append a grand-total row (``is_total``) to a revenue summary.

    The summary has one row per item group, so the total is an aggregate of a
    small frame; an empty summary yields no total.
    """
    groups = summary.select("item_group", F.lit(False).alias("is_total"), "qty",
                            *LINE_AMOUNTS)
    total = summary.agg(
        F.count(F.lit(1)).alias("_groups"),
        F.sum("qty").cast("bigint").alias("qty"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in LINE_AMOUNTS],
    ).where(F.col("_groups") > 0).select(
        F.lit(None).cast("string").alias("item_group"), F.lit(True).alias("is_total"),
        "qty", *LINE_AMOUNTS)
    return groups.unionByName(total)


def revenue_detail_with_total(detail: DataFrame) -> DataFrame:
    """Append the report's total row to revenue detail rows (amounts summed)."""
    rows = detail.select("name", F.lit(False).alias("is_total"), "customer", "posting_date",
                         "item_group", *[F.col(c).cast("decimal(38,2)").alias(c)
                                         for c in LINE_AMOUNTS])
    total = detail.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in LINE_AMOUNTS],
    ).where(F.col("_rows") > 0).select(
        F.lit(None).cast("string").alias("name"), F.lit(True).alias("is_total"),
        F.lit(None).cast("string").alias("customer"), F.lit(None).cast("date")
        .alias("posting_date"), F.lit(None).cast("string").alias("item_group"), *LINE_AMOUNTS)
    return rows.unionByName(total)


def commission_lines(invoices: DataFrame, lines: DataFrame, doctors: DataFrame,
                     from_date=None, to_date=None, medico=None, item_group=None) -> DataFrame:
    """Kept lines of submitted invoices with a known doctor, with the commission."""
    inv = commission_filter(invoices, from_date, to_date, medico)
    docs = small(doctors.select(F.col("name").alias("medico"), "referido"))
    inv = inv.select("name", "posting_date", "customer", "medico").join(docs, "medico")
    kept = _kept_lines(inv, lines, ["posting_date", "customer", "medico", "referido"],
                       ["item_name", "item_group", "amount"], item_group, from_date, to_date)
    comision = (F.col("amount") * F.col("referido") * F.lit(0.01).cast("decimal(2,2)"))
    return kept.select(
        F.col("parent").alias("invoice"), "idx", "posting_date", "customer", "medico",
        "item_name", "item_group", "amount", "referido",
        comision.cast("decimal(38,6)").alias("comision"))


def doctor_commissions(invoices: DataFrame, lines: DataFrame, doctors: DataFrame,
                       from_date=None, to_date=None, medico=None, item_group=None) -> DataFrame:
    """Commission report rows, numbered by posting date, invoice and line."""
    rows = commission_lines(invoices, lines, doctors, from_date, to_date, medico, item_group)
    slices = max(tasks_for(lines), int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    numbered = number_rows(rows, ["posting_date", "invoice", "idx"], out="ord", slices=slices)
    return numbered.select(
        F.col("ord").cast("bigint").alias("ord"), "invoice", "posting_date", "customer",
        "medico", "item_name", "item_group", "amount", "referido", "comision")


def commission_report_with_total(report: DataFrame) -> DataFrame:
    """Append the total row: summed amount and commission, mean commission percent."""
    detail = report.select(
        "ord", F.lit(False).alias("is_total"), "invoice", "posting_date", "customer",
        "medico", "item_name", "item_group", F.col("amount").cast("decimal(38,2)").alias("amount"),
        "referido", "comision")
    total = report.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.avg("referido").alias("_mean"),
        F.sum("comision").cast("decimal(38,6)").alias("comision"),
    ).where(F.col("_rows") > 0).select(
        F.lit(None).cast("bigint").alias("ord"), F.lit(True).alias("is_total"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("invoice", "string"), ("posting_date", "date"), ("customer", "string"),
            ("medico", "string"), ("item_name", "string"), ("item_group", "string"))],
        "amount",
        F.round(F.col("_mean"), 2).cast("decimal(9,2)").alias("referido"),
        "comision")
    return detail.unionByName(total)


def doctor_commission_monthly(commissions: DataFrame) -> DataFrame:
    """Commission statement per doctor and posting month."""
    return commissions.groupBy("medico", month_start("posting_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.max("referido").alias("referido"),
        F.sum("comision").cast("decimal(38,6)").alias("comision"))


def revenue_by_insurer_month(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly revenue per insurer over submitted patient invoices (claims excluded)."""
    inv = invoices.where((F.col("docstatus") == 1)
                         & (F.col("tipo_de_factura") != F.lit("Proveedores")))
    inv = inv.select("name", F.when(F.col("ars") == "", None).otherwise(F.col("ars")).alias("ars"),
                     month_start("posting_date").alias("month"))
    amounts = ("claimed_amount", "authorized_amount", "difference_amount")
    kept = _kept_lines(inv, lines, ["ars", "month"], list(amounts))
    # Sum per invoice first (the join already clusters lines by invoice), then
    # count invoices per insurer and month; a distinct count next to sums
    # would instead expand every line row before the shuffle.
    per_invoice = kept.groupBy("parent", "ars", "month").agg(
        *[F.sum(c).alias(c) for c in amounts])
    return per_invoice.groupBy("ars", "month").agg(
        F.count(F.lit(1)).alias("invoices"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in amounts])


def leaf_item_groups(items: DataFrame) -> DataFrame:
    """Item groups used by service items, none of which is a parent group.

    The item master carries only leaf groups (``is_group`` is 0 for every
    group an item can belong to), so the leaves are its distinct groups.
    """
    return items.select("item_group").where(F.col("item_group").isNotNull()).distinct()


def report_default_period(invoices: DataFrame) -> DataFrame:
    """Default periods for each posting day: this month, and month to date."""
    days = invoices.select(F.col("posting_date").alias("as_of")).where(
        F.col("as_of").isNotNull()).distinct()
    first = F.trunc("as_of", "month")
    periods = F.array(
        F.struct(F.lit("this_month").alias("period"), first.alias("from_date"),
                 F.last_day("as_of").alias("to_date")),
        F.struct(F.lit("month_to_date").alias("period"), first.alias("from_date"),
                 F.col("as_of").alias("to_date")))
    return days.select("as_of", F.inline(periods))
