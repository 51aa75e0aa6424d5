"""Report jobs: revenue and doctor commissions, over whole tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs with their
declared schemas and returns the report as a DataFrame.  The SQL constants
state the same reports for an independent SQL engine over views named after
the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billspark.operators import reports as ops
from billspark.sources.tables import Tables


def revenue_summary(spark: SparkSession, data_dir: str, from_date=None, to_date=None,
                    item_group=None) -> DataFrame:
    """Revenue per item group over submitted invoices (the flagship report)."""
    t = Tables(spark, data_dir)
    return ops.revenue_summary(t.sales_invoice, t.sales_invoice_item, from_date, to_date,
                               item_group)


def revenue_detail(spark: SparkSession, data_dir: str, from_date=None, to_date=None,
                   item_group=None) -> DataFrame:
    """One row per kept line of the revenue report."""
    t = Tables(spark, data_dir)
    return ops.revenue_detail(t.sales_invoice, t.sales_invoice_item, from_date, to_date,
                              item_group)


def revenue_summary_with_total(spark: SparkSession, data_dir: str, from_date=None,
                               to_date=None, item_group=None) -> DataFrame:
    """Revenue summary plus its grand-total row."""
    return ops.revenue_summary_with_total(
        revenue_summary(spark, data_dir, from_date, to_date, item_group))


def revenue_detail_with_total(spark: SparkSession, data_dir: str, from_date=None,
                              to_date=None, item_group=None) -> DataFrame:
    """Revenue detail rows plus the report's total row."""
    return ops.revenue_detail_with_total(
        revenue_detail(spark, data_dir, from_date, to_date, item_group))


def doctor_commissions(spark: SparkSession, data_dir: str, from_date=None, to_date=None,
                       medico=None, item_group=None) -> DataFrame:
    """Doctor commission report, ordered by date, invoice and line."""
    t = Tables(spark, data_dir)
    return ops.doctor_commissions(t.sales_invoice, t.sales_invoice_item, t.medico,
                                  from_date, to_date, medico, item_group)


def commission_report_with_total(spark: SparkSession, data_dir: str, from_date=None,
                                 to_date=None, medico=None, item_group=None) -> DataFrame:
    """Commission report plus its total row."""
    return ops.commission_report_with_total(
        doctor_commissions(spark, data_dir, from_date, to_date, medico, item_group))


def doctor_commission_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission statement per doctor and month over the full history."""
    t = Tables(spark, data_dir)
    return ops.doctor_commission_monthly(
        ops.commission_lines(t.sales_invoice, t.sales_invoice_item, t.medico))


def revenue_by_insurer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per insurer over submitted patient invoices."""
    t = Tables(spark, data_dir)
    return ops.revenue_by_insurer_month(t.sales_invoice, t.sales_invoice_item)


def leaf_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choices of the revenue report's item-group filter."""
    return ops.leaf_item_groups(Tables(spark, data_dir).service_item)


def report_default_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default report periods for each posting day."""
    return ops.report_default_period(Tables(spark, data_dir).sales_invoice)


# Revenue per item group over submitted invoices; repeated lines count once.
REVENUE_SUMMARY_SQL = """
SELECT l.item_group,
       count(*) AS qty,
       CAST(sum(l.claimed_amount) AS DECIMAL(38,2)) AS claimed_amount,
       CAST(sum(l.authorized_amount) AS DECIMAL(38,2)) AS authorized_amount,
       CAST(sum(l.cobertura) AS DECIMAL(38,2)) AS cobertura,
       CAST(sum(l.difference_amount) AS DECIMAL(38,2)) AS difference_amount
FROM (SELECT DISTINCT * FROM sales_invoice_item) l
JOIN sales_invoice i ON l.parent = i.name
WHERE i.docstatus = 1
GROUP BY l.item_group
"""

# One row per kept line of the revenue report.
REVENUE_DETAIL_SQL = """
SELECT i.name, i.customer, i.posting_date, l.item_group, l.claimed_amount,
       l.authorized_amount, l.cobertura, l.difference_amount
FROM (SELECT DISTINCT * FROM sales_invoice_item) l
JOIN sales_invoice i ON l.parent = i.name
WHERE i.docstatus = 1
"""

# Commission rows with their position by date, invoice and line.
DOCTOR_COMMISSIONS_SQL = """
SELECT row_number() OVER (ORDER BY i.posting_date, i.name, l.idx) AS ord,
       i.name AS invoice, i.posting_date, i.customer, i.medico, l.item_name, l.item_group,
       l.amount, m.referido,
       CAST(l.amount * m.referido * 0.01 AS DECIMAL(38,6)) AS comision
FROM (SELECT DISTINCT * FROM sales_invoice_item) l
JOIN sales_invoice i ON l.parent = i.name
JOIN medico m ON i.medico = m.name
WHERE i.docstatus = 1
"""

# Revenue summary with a grand-total row.
REVENUE_SUMMARY_WITH_TOTAL_SQL = f"""
WITH s AS ({REVENUE_SUMMARY_SQL})
SELECT item_group, false AS is_total, qty, claimed_amount, authorized_amount, cobertura,
       difference_amount FROM s
UNION ALL
SELECT NULL, true, CAST(sum(qty) AS BIGINT),
       CAST(sum(claimed_amount) AS DECIMAL(38,2)), CAST(sum(authorized_amount) AS DECIMAL(38,2)),
       CAST(sum(cobertura) AS DECIMAL(38,2)), CAST(sum(difference_amount) AS DECIMAL(38,2))
FROM s HAVING count(*) > 0
"""

# Commission report with its total row (mean percent rounded half up).
COMMISSION_REPORT_WITH_TOTAL_SQL = f"""
WITH r AS ({DOCTOR_COMMISSIONS_SQL})
SELECT ord, false AS is_total, invoice, posting_date, customer, medico, item_name, item_group,
       CAST(amount AS DECIMAL(38,2)) AS amount, referido, comision FROM r
UNION ALL
SELECT NULL, true, NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(sum(amount) AS DECIMAL(38,2)),
       CAST(round(avg(referido), 2) AS DECIMAL(9,2)),
       CAST(sum(comision) AS DECIMAL(38,6))
FROM r HAVING count(*) > 0
"""

# Commission per doctor and posting month.
DOCTOR_COMMISSION_MONTHLY_SQL = f"""
WITH r AS ({DOCTOR_COMMISSIONS_SQL})
SELECT medico, CAST(date_trunc('month', posting_date) AS DATE) AS month,
       count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       max(referido) AS referido, CAST(sum(comision) AS DECIMAL(38,6)) AS comision
FROM r GROUP BY 1, 2
"""

# Monthly revenue per insurer over submitted patient invoices.
REVENUE_BY_INSURER_MONTH_SQL = """
SELECT NULLIF(i.ars, '') AS ars, CAST(date_trunc('month', i.posting_date) AS DATE) AS month,
       count(DISTINCT i.name) AS invoices,
       CAST(sum(l.claimed_amount) AS DECIMAL(38,2)) AS claimed_amount,
       CAST(sum(l.authorized_amount) AS DECIMAL(38,2)) AS authorized_amount,
       CAST(sum(l.difference_amount) AS DECIMAL(38,2)) AS difference_amount
FROM (SELECT DISTINCT * FROM sales_invoice_item) l
JOIN sales_invoice i ON l.parent = i.name
WHERE i.docstatus = 1 AND i.tipo_de_factura <> 'Proveedores'
GROUP BY 1, 2
"""

# Two default periods per distinct posting day.
REPORT_DEFAULT_PERIOD_SQL = """
WITH d AS (SELECT DISTINCT posting_date AS as_of FROM sales_invoice WHERE posting_date IS NOT NULL)
SELECT as_of, 'this_month' AS period, CAST(date_trunc('month', as_of) AS DATE) AS from_date,
       CAST(last_day(as_of) AS DATE) AS to_date FROM d
UNION ALL
SELECT as_of, 'month_to_date', CAST(date_trunc('month', as_of) AS DATE), as_of FROM d
"""

# Revenue detail rows with the report's total row.
REVENUE_DETAIL_WITH_TOTAL_SQL = f"""
WITH d AS ({REVENUE_DETAIL_SQL})
SELECT name, false AS is_total, customer, posting_date, item_group,
       CAST(claimed_amount AS DECIMAL(38,2)) AS claimed_amount,
       CAST(authorized_amount AS DECIMAL(38,2)) AS authorized_amount,
       CAST(cobertura AS DECIMAL(38,2)) AS cobertura,
       CAST(difference_amount AS DECIMAL(38,2)) AS difference_amount FROM d
UNION ALL
SELECT NULL, true, NULL, NULL, NULL, CAST(sum(claimed_amount) AS DECIMAL(38,2)),
       CAST(sum(authorized_amount) AS DECIMAL(38,2)), CAST(sum(cobertura) AS DECIMAL(38,2)),
       CAST(sum(difference_amount) AS DECIMAL(38,2))
FROM d HAVING count(*) > 0
"""

# Distinct item groups used by service items.
LEAF_ITEM_GROUPS_SQL = """
SELECT DISTINCT item_group FROM service_item WHERE item_group IS NOT NULL
"""
