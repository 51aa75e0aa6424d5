"""Analytics jobs over the billing tables and the old extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billspark.operators import analytics as ops
from billspark.operators import companions, episodes, rollup
from billspark.sources.storage import new_run_dir, write_version
from billspark.sources.tables import Tables


def distinct_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per insurer and month on submitted insured invoices."""
    return ops.distinct_patients_approx(Tables(spark, data_dir).sales_invoice)


def invoice_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of claimed line amounts per item group."""
    t = Tables(spark, data_dir)
    return ops.invoice_amount_quantiles(t.sales_invoice, t.sales_invoice_item)


def top_items_per_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the largest claimed amount for each insurer."""
    t = Tables(spark, data_dir)
    return ops.top_items_per_insurer(t.sales_invoice, t.sales_invoice_item)


def agreed_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was billed above or below the insurers' agreed prices, per price list and item."""
    t = Tables(spark, data_dir)
    return ops.agreed_price_audit(t.sales_invoice, t.sales_invoice_item, t.item_price)


def unpriced_billed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items billed on insured invoices that have no price on the invoice's list."""
    t = Tables(spark, data_dir)
    return ops.unpriced_billed_items(t.sales_invoice, t.sales_invoice_item, t.item_price)


def payment_mode_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cash close: payment count and amount by posting date and mode."""
    t = Tables(spark, data_dir)
    return ops.payment_mode_daily(t.sales_invoice, t.invoice_payment)


def legacy_coverage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each insurer's usual coverage percent in the old extracts."""
    return ops.legacy_coverage_estimate(Tables(spark, data_dir).legacy_invoice)


def doctor_referral_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referred invoices per doctor and month, with line amount and mean discount."""
    t = Tables(spark, data_dir)
    return ops.doctor_referral_volume(t.sales_invoice, t.sales_invoice_item)


def copay_waivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines on weekday offers and the patient share waived, per insurer and weekday."""
    t = Tables(spark, data_dir)
    return ops.copay_waivers(t.sales_invoice, t.sales_invoice_item, t.pricing_rule)


def claim_submission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each claim's posting date to its first submission."""
    t = Tables(spark, data_dir)
    return ops.claim_submission_lag(t.sales_invoice, t.doc_event)


# Referred invoices per doctor and month.
DOCTOR_REFERRAL_VOLUME_SQL = """
WITH k AS (SELECT DISTINCT l.parent, l.idx, l.amount, l.discount_percentage, i.medico,
                  CAST(date_trunc('month', i.posting_date) AS DATE) AS month
           FROM sales_invoice_item l JOIN sales_invoice i ON l.parent = i.name
           WHERE i.docstatus = 1 AND i.referido AND coalesce(i.centro_de_salud, '') <> ''
             AND coalesce(i.medico, '') <> '')
SELECT medico, month, count(DISTINCT parent) AS invoices, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(round(avg(discount_percentage), 2) AS DECIMAL(9,2)) AS mean_discount
FROM k GROUP BY 1, 2
"""

# Lines on weekday offers and the waived patient share, per insurer and weekday.
COPAY_WAIVERS_SQL = """
WITH o AS (SELECT DISTINCT item, coalesce(day, 'Thu') AS day FROM pricing_rule
           WHERE rule_type = 'oferta'),
l AS (SELECT DISTINCT l.*, i.ars, strftime(i.posting_date, '%a') AS weekday
      FROM sales_invoice_item l JOIN sales_invoice i ON l.parent = i.name
      WHERE i.docstatus = 1 AND i.tipo_de_factura = 'Clientes Seguros'
        AND coalesce(i.ars <> 'ARS UNIVERSAL', true))
SELECT NULLIF(ars, '') AS ars, weekday, count(*) AS lines,
       CAST(coalesce(sum(difference_amount), 0) AS DECIMAL(38,2)) AS waived
FROM l WHERE EXISTS (SELECT 1 FROM o WHERE o.item = l.item_code AND o.day = l.weekday)
GROUP BY 1, 2
"""

def companion_items(spark: SparkSession, data_dir: str, min_invoices: int = 20,
                    min_share: float = 0.3) -> DataFrame:
    """Invoices that lack an item often billed together with one they hold."""
    t = Tables(spark, data_dir)
    sets = write_version(companions.baskets(t.sales_invoice, t.sales_invoice_item),
                         f"{new_run_dir(spark, 'companion_items')}/baskets")
    return companions.missing_companions(sets, companions.companions(sets, min_invoices, min_share))


def care_episodes(spark: SparkSession, data_dir: str, idle_days: int = 30) -> DataFrame:
    """Each patient's visits in episodes separated by longer pauses, with doctors and cost."""
    t = Tables(spark, data_dir)
    return episodes.care_episodes(t.sales_invoice, t.sales_invoice_item, idle_days)


def coverage_change_points(spark: SparkSession, data_dir: str, penalty: float = 50.0) -> DataFrame:
    """When each insurer's usual coverage changed, and what it was before and after."""
    t = Tables(spark, data_dir)
    return episodes.coverage_periods(episodes.monthly_coverage(t.sales_invoice, t.sales_invoice_item), penalty)


def revenue_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and typical amounts per insurer over the twelve months up to each month.

    Writes one summary per insurer and month; the ranges are answered from these alone.
    """
    t = Tables(spark, data_dir)
    summaries = write_version(rollup.monthly_summaries(t.sales_invoice, t.sales_invoice_item),
                              f"{new_run_dir(spark, 'revenue_sketch_rollup')}/summaries")
    return rollup.over_months(summaries, summaries)


# First submit event of every claim.
CLAIM_SUBMISSION_LAG_SQL = """
WITH f AS (SELECT docname, min(event_time) AS first_submit FROM doc_event
           WHERE doctype = 'Sales Invoice' AND action = 'submit' GROUP BY docname)
SELECT i.name, i.customer AS payer, i.posting_date, f.first_submit,
       CAST(date_diff('day', i.posting_date, CAST(f.first_submit AS DATE)) AS INT)
         AS days_to_submit
FROM sales_invoice i LEFT JOIN f ON f.docname = i.name
WHERE i.tipo_de_factura = 'Proveedores'
"""


# Exact distinct patients per insurer and month (the approximate job stays within 5%).
DISTINCT_PATIENTS_EXACT_SQL = """
SELECT NULLIF(ars, '') AS ars, CAST(date_trunc('month', posting_date) AS DATE) AS month,
       CAST(count(DISTINCT customer) AS DOUBLE) AS patients
FROM sales_invoice WHERE docstatus = 1 AND tipo_de_factura IN ('Clientes Seguros', 'Servimerd')
GROUP BY 1, 2
"""

# Top ten items by claimed amount per insurer.
TOP_ITEMS_PER_INSURER_SQL = """
WITH k AS (SELECT DISTINCT l.*, i.ars FROM sales_invoice_item l JOIN sales_invoice i
           ON l.parent = i.name WHERE i.docstatus = 1 AND i.tipo_de_factura <> 'Proveedores'
           AND coalesce(i.ars, '') <> ''),
a AS (SELECT ars, item_code, CAST(coalesce(sum(claimed_amount), 0) AS DECIMAL(38,2)) AS claimed,
             count(*) AS lines FROM k GROUP BY ars, item_code),
r AS (SELECT *, row_number() OVER (PARTITION BY ars ORDER BY claimed DESC, item_code) AS rk
      FROM a)
SELECT ars, CAST(rk AS INT) AS rank, item_code, claimed, lines FROM r WHERE rk <= 10
"""

# Billed items without a price on the invoice's list.
UNPRICED_BILLED_ITEMS_SQL = """
WITH k AS (SELECT DISTINCT l.*, CASE WHEN coalesce(i.ars, '') <> '' THEN i.ars
                                     ELSE 'Venta estándar' END AS price_list
           FROM sales_invoice_item l JOIN sales_invoice i ON l.parent = i.name
           WHERE i.docstatus = 1 AND i.tipo_de_factura = 'Clientes Seguros')
SELECT price_list, item_code, count(*) AS lines,
       CAST(sum(claimed_amount) AS DECIMAL(38,2)) AS claimed
FROM k WHERE NOT EXISTS (SELECT 1 FROM item_price p WHERE p.price_list = k.price_list
                         AND p.item_code = k.item_code)
GROUP BY price_list, item_code
"""

# Payment totals by posting date and mode.
PAYMENT_MODE_DAILY_SQL = """
SELECT i.posting_date, p.mode_of_payment, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(38,2)) AS amount
FROM invoice_payment p JOIN sales_invoice i ON p.parent = i.name
WHERE i.docstatus = 1 GROUP BY 1, 2
"""

# Usual coverage per insurer in the old extracts.
LEGACY_COVERAGE_ESTIMATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM legacy_invoice
           WHERE ars <> 'PACIENTE PRIVADO' AND reclamado > 0),
p AS (SELECT ars, CAST(round(100.0 * autorizado / reclamado) AS INT) AS pct, count(*) AS n
      FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ars ORDER BY n DESC, pct) AS rk,
             sum(n) OVER (PARTITION BY ars) AS total FROM p)
SELECT ars, pct AS coverage, n / total AS share, CAST(total AS BIGINT) AS rows FROM r
WHERE rk = 1
"""

# Lines outside the range of agreed prices, and the money that makes.
AGREED_PRICE_AUDIT_SQL = """
WITH k AS (SELECT DISTINCT l.parent, l.idx, l.item_code, l.qty, l.rate,
                  CASE WHEN coalesce(i.ars, '') <> '' THEN i.ars ELSE 'Venta estándar' END AS price_list
           FROM sales_invoice_item l JOIN sales_invoice i ON l.parent = i.name
           WHERE i.docstatus = 1 AND i.tipo_de_factura = 'Clientes Seguros'),
a AS (SELECT price_list, item_code, max(price_list_rate) AS high, min(price_list_rate) AS low
      FROM item_price WHERE price_list_rate IS NOT NULL GROUP BY 1, 2)
SELECT price_list, item_code, count(*) AS lines, count(*) FILTER (rate > high) AS above,
       count(*) FILTER (rate < low) AS below,
       coalesce(sum(qty * (rate - high)) FILTER (rate > high), 0) AS overbilled,
       coalesce(sum(qty * (low - rate)) FILTER (rate < low), 0) AS underbilled
FROM k JOIN a USING (price_list, item_code) GROUP BY 1, 2
"""

# Invoices that lack a usual companion of an item they hold.
COMPANION_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT i.name, l.item_code AS item FROM sales_invoice i JOIN sales_invoice_item l
           ON l.parent = i.name WHERE docstatus = 1 AND NOT is_return AND customer_group = 'Clientes'),
n AS (SELECT item, count(*) AS n FROM b GROUP BY item HAVING n >= 20),
p AS (SELECT x.item AS held_item, y.item AS missing_item, count(*)::DOUBLE / any_value(n.n) AS share
      FROM b x JOIN b y ON x.name = y.name AND x.item <> y.item JOIN n ON n.item = x.item
      GROUP BY 1, 2 HAVING share >= 0.3)
SELECT b.name, missing_item, held_item, share FROM b JOIN p ON p.held_item = b.item
WHERE (b.name, missing_item) NOT IN (SELECT (name, item) FROM b)
QUALIFY row_number() OVER (PARTITION BY b.name, missing_item ORDER BY share DESC, held_item) = 1
"""

# A patient's visits, a new episode after each pause of more than 30 days.
CARE_EPISODES_SQL = """
WITH l AS (SELECT parent, sum(amount) AS amount
           FROM (SELECT DISTINCT parent, idx, amount FROM sales_invoice_item) GROUP BY parent),
v AS (SELECT customer, posting_date AS d, nullif(medico, '') AS medico, amount,
             posting_date - lag(posting_date) OVER (PARTITION BY customer ORDER BY posting_date) > 30 AS fresh
      FROM sales_invoice i LEFT JOIN l ON l.parent = i.name
      WHERE docstatus = 1 AND NOT is_return AND customer_group = 'Clientes'),
e AS (SELECT *, count(CASE WHEN fresh THEN 1 END) OVER (PARTITION BY customer ORDER BY d) AS nth FROM v)
SELECT customer, min(d) AS started_on, max(d) AS ended_on, count(*) AS invoices,
       count(DISTINCT medico) AS doctors, coalesce(sum(amount), 0) AS amount
FROM e GROUP BY customer, nth
"""
