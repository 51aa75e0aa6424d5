"""Pricing jobs: each pricing step over the stored tables, and the whole
chain for draft patient invoices (which writes priced lines, headers,
payment rows and validation violations as new versions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.operators import numbering, submission
from billspark.operators import pricing as ops
from billspark.operators.validation import invoice_validation
from billspark.sources.storage import new_run_dir, write_version
from billspark.sources.tables import Tables


def invoice_pricing(spark: SparkSession, data_dir: str,
                    default_coverage=ops.DEFAULT_COVERAGE) -> DataFrame:
    """Price every draft patient invoice end to end in the fixed step order.

    Each stage is written once and the next stage reads the written version,
    so no stage is recomputed by the ones after it.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "invoice_pricing")
    heads = write_version(ops.apply_invoice_defaults(
        ops.draft_patient_invoices(t.sales_invoice), t.billing_customer, default_coverage),
        f"{run}/invoice_defaults")
    priced = write_version(
        ops.price_lines(heads, t.sales_invoice_item, t.pricing_rule)
        .drop(*ops.HEADER_COLUMNS.values()), f"{run}/priced_lines")
    heads = write_version(ops.with_totals(heads, priced), f"{run}/invoice_headers")
    write_version(ops.priced_payments(heads, t.invoice_payment), f"{run}/payments")
    write_version(invoice_validation(heads), f"{run}/violations")
    return ops.pricing_output(priced)


def invoice_submission_run(spark: SparkSession, data_dir: str,
                           default_coverage=ops.DEFAULT_COVERAGE) -> DataFrame:
    """Price and check every draft patient invoice and submit those that pass, with a fiscal number.

    Writes the invoice, line and payment tables with the submitted ones in
    them, every reason that holds an invoice back, and the advanced counters.
    A second run over the written tables submits nothing.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "invoice_submission_run")
    heads = write_version(ops.apply_invoice_defaults(
        ops.draft_patient_invoices(t.sales_invoice), t.billing_customer, default_coverage), f"{run}/defaults")
    priced = write_version(ops.price_lines(heads, t.sales_invoice_item, t.pricing_rule)
                           .drop(*ops.HEADER_COLUMNS.values()), f"{run}/priced_lines")
    heads = write_version(ops.with_totals(heads, priced), f"{run}/totals")
    reasons = write_version(submission.rejections(heads, priced, t.billing_customer), f"{run}/rejections")
    passed = heads.join(reasons, "name", "left_anti")
    numbers = write_version(numbering.fiscal_number_assignment(passed).select("name", "ncf"), f"{run}/numbers")
    write_version(numbering.advanced_series_counters(passed), f"{run}/series")
    submitted = write_version(passed.drop("ncf").join(numbers, "name").withColumn("docstatus", F.lit(1)),
                              f"{run}/submitted")
    own = submitted.select(F.col("name").alias("parent"))
    for table, rows, key in (
            ("sales_invoice", submitted, "name"),
            ("sales_invoice_item", submission.with_prices(
                t.sales_invoice_item, priced.join(own, "parent", "left_semi")), "parent"),
            ("invoice_payment", ops.priced_payments(submitted, t.invoice_payment), "parent")):
        write_version(submission.replace_rows(t.read(table), rows, key), f"{run}/{table}")
    found = heads.drop("docstatus").join(submission.first_reasons(reasons), "name", "left").join(
        numbers.withColumnRenamed("ncf", "drawn"), "name", "left")
    return found.select(
        "name", F.when(F.col("error").isNull(), 1).otherwise(0).alias("docstatus"),
        F.when(F.col("error").isNull(), F.col("drawn")).otherwise(F.col("ncf")).alias("ncf"),
        *[F.col(c).cast("decimal(38,2)").alias(c) for c in ("monto_reclamado", "monto_autorizado", "diferencia", "copago")],
        "error")


def invoice_defaults(spark: SparkSession, data_dir: str,
                     default_coverage=ops.DEFAULT_COVERAGE) -> DataFrame:
    """Insurer, member number, coverage and price list set by invoice type."""
    t = Tables(spark, data_dir)
    return ops.invoice_defaults(t.sales_invoice, t.billing_customer, default_coverage)


def price_list_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's selling price list."""
    return ops.price_list_choice(Tables(spark, data_dir).sales_invoice)


def coverage_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice's coverage percent on each of its lines."""
    t = Tables(spark, data_dir)
    return ops.coverage_propagation(t.sales_invoice, t.sales_invoice_item)


def referral_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral discounts on lines of referred invoices from a health centre."""
    t = Tables(spark, data_dir)
    return ops.referral_discount(t.sales_invoice, t.sales_invoice_item, t.pricing_rule)


def coverage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed, authorized and patient amounts of each line."""
    t = Tables(spark, data_dir)
    return ops.coverage_split(t.sales_invoice, t.sales_invoice_item)


def rental_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed and patient amounts of rent lines."""
    t = Tables(spark, data_dir)
    return ops.rental_amounts(t.sales_invoice, t.sales_invoice_item)


def weekday_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines on a weekday offer and their waived copay."""
    t = Tables(spark, data_dir)
    return ops.weekday_offers(t.sales_invoice, t.sales_invoice_item, t.pricing_rule)


def copay_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copay subtracted from the patient's difference, or an error."""
    return ops.copay_apply(Tables(spark, data_dir).sales_invoice_item)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header totals from each invoice's lines."""
    t = Tables(spark, data_dir)
    return ops.invoice_totals(t.sales_invoice, t.sales_invoice_item)


def default_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default payment rows of Servimerd invoices."""
    t = Tables(spark, data_dir)
    return ops.default_payment_rows(t.sales_invoice, t.invoice_payment)


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amounts filled from invoice totals by mode."""
    t = Tables(spark, data_dir)
    return ops.payment_allocation(t.sales_invoice, t.sales_invoice_item, t.invoice_payment)


def flat_discount(spark: SparkSession, data_dir: str, pct=50, invoice_names=None) -> DataFrame:
    """Fixed discount on the lines of the given invoices (default: every invoice)."""
    t = Tables(spark, data_dir)
    names = invoice_names if invoice_names is not None else t.sales_invoice.select("name")
    return ops.flat_discount(t.sales_invoice_item, pct, names)


def config_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective referral discount per item and distinct weekday offers."""
    return ops.config_load(Tables(spark, data_dir).pricing_rule)


def offer_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekday offer with its item's group."""
    t = Tables(spark, data_dir)
    return ops.offer_item_groups(t.pricing_rule, t.service_item)


def posting_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting weekday and Thursday flag of each invoice."""
    return ops.posting_weekday(Tables(spark, data_dir).sales_invoice)


_LINES = """(SELECT DISTINCT l.*, i.tipo_de_factura AS tipo, i.ars AS inv_ars,
                    i.referido AS inv_referido, i.centro_de_salud AS inv_centro,
                    i.posting_date AS inv_date, i.cobertura AS inv_cobertura
             FROM sales_invoice_item l JOIN sales_invoice i ON l.parent = i.name)"""

# Price list per invoice.
PRICE_LIST_CHOICE_SQL = """
SELECT name, CASE WHEN coalesce(ars, '') <> '' THEN ars ELSE 'Venta estándar' END
  AS selling_price_list FROM sales_invoice
"""

# Insurer, member number, coverage and price list by invoice type.
INVOICE_DEFAULTS_SQL = """
WITH j AS (
  SELECT i.*, c.ars AS c_ars, c.nss AS c_nss,
         coalesce(c.ars, '') <> '' AND coalesce(c.nss, '') <> '' AS both_set
  FROM sales_invoice i LEFT JOIN billing_customer c ON c.name = i.customer),
d AS (
  SELECT name, tipo_de_factura AS t, both_set, selling_price_list,
    CASE WHEN tipo_de_factura = 'Clientes Seguros' THEN c_ars
         WHEN tipo_de_factura = 'Servimerd' AND both_set THEN c_ars
         WHEN tipo_de_factura IN ('Servimerd', 'Clientes Privados') THEN NULL
         WHEN tipo_de_factura = 'Meds' THEN 'Meds' ELSE ars END AS ars,
    CASE WHEN tipo_de_factura = 'Clientes Seguros' THEN c_nss
         WHEN tipo_de_factura = 'Servimerd' AND both_set THEN c_nss
         WHEN tipo_de_factura IN ('Servimerd', 'Clientes Privados', 'Meds') THEN NULL
         ELSE nss END AS nss,
    CAST(CASE WHEN tipo_de_factura = 'Clientes Seguros'
              THEN CASE WHEN docstatus = 0 THEN 85 ELSE cobertura END
         WHEN tipo_de_factura = 'Servimerd' AND both_set THEN 85
         WHEN tipo_de_factura IN ('Servimerd', 'Clientes Privados') THEN 0
         WHEN tipo_de_factura = 'Meds' THEN 100 ELSE cobertura END AS DECIMAL(9,2)) AS cobertura
  FROM j)
SELECT name, ars, nss, cobertura,
  CASE WHEN t = 'Servimerd' AND NOT both_set THEN 'Venta estándar'
       WHEN t = 'Meds' THEN 'Meds'
       WHEN t IN ('Clientes Seguros', 'Servimerd', 'Clientes Privados')
         THEN CASE WHEN coalesce(ars, '') <> '' THEN ars ELSE 'Venta estándar' END
       ELSE selling_price_list END AS selling_price_list
FROM d
"""

# Header coverage on every line of a known invoice.
COVERAGE_PROPAGATION_SQL = f"SELECT parent, idx, inv_cobertura AS cobertura FROM {_LINES}"

# Referral discount: last rule per item on referred invoices from a centre.
REFERRAL_DISCOUNT_SQL = f"""
WITH r AS (SELECT item, arg_max(discount, idx) AS discount FROM pricing_rule
           WHERE rule_type = 'descuento' GROUP BY item)
SELECT l.parent, l.idx,
  CAST(CASE WHEN coalesce(l.inv_referido, false) AND coalesce(l.inv_centro, '') <> ''
            THEN coalesce(r.discount, 0) ELSE l.discount_percentage END AS DECIMAL(9,2))
    AS discount_percentage
FROM {_LINES} l LEFT JOIN r ON r.item = l.item_code
"""

# Claimed, authorized and difference amounts of non-claim lines.
COVERAGE_SPLIT_SQL = f"""
WITH c AS (
  SELECT parent, idx, item_name,
    CAST(round(CAST(qty * rate AS DECIMAL(24,4))
               * CAST(1 - coalesce(discount_percentage, 0) * 0.01 AS DECIMAL(8,4)), 2)
         AS DECIMAL(18,2)) AS claimed,
    CAST(coalesce(cobertura, 0) * 0.01 AS DECIMAL(9,4)) AS share
  FROM {_LINES} WHERE tipo <> 'Proveedores'),
a AS (SELECT parent, idx, claimed,
        CAST(CASE WHEN starts_with(item_name, 'Diferencia') THEN 0
                  ELSE round(CAST(claimed AS DECIMAL(20,2)) * share, 2) END AS DECIMAL(18,2))
          AS authorized FROM c)
SELECT parent, idx, claimed AS claimed_amount, authorized AS authorized_amount,
       CAST(claimed - authorized AS DECIMAL(18,2)) AS difference_amount FROM a
"""

# Rent lines charge their rate.
RENTAL_AMOUNTS_SQL = f"""
SELECT parent, idx, rate AS claimed_amount, 0 AS authorized_amount, rate AS difference_amount
FROM {_LINES}
WHERE tipo = 'Alquiler'
"""

# Weekday offers on insured lines waive the difference as copay.
WEEKDAY_OFFERS_SQL = f"""
WITH o AS (SELECT DISTINCT item, coalesce(day, 'Thu') AS day FROM pricing_rule
           WHERE rule_type = 'oferta'),
f AS (SELECT l.parent, l.idx, l.copago, l.difference_amount,
        l.tipo = 'Clientes Seguros' AND coalesce(l.inv_ars <> 'ARS UNIVERSAL', true)
        AND EXISTS (SELECT 1 FROM o WHERE o.item = l.item_code
                    AND o.day = strftime(l.inv_date, '%a')) AS offer
      FROM {_LINES} l)
SELECT parent, idx, offer, CASE WHEN offer THEN difference_amount ELSE copago END AS copago
FROM f
"""

# Copay subtracted from the difference, or an error.
COPAY_APPLY_SQL = """
SELECT parent, idx,
  CASE WHEN coalesce(copago, 0) > coalesce(difference_amount, 0) THEN difference_amount
       ELSE CAST(coalesce(difference_amount, 0) - coalesce(copago, 0) AS DECIMAL(18,2)) END
    AS difference_amount,
  CASE WHEN coalesce(copago, 0) > coalesce(difference_amount, 0)
       THEN 'copay exceeds difference' END AS error
FROM (SELECT DISTINCT * FROM sales_invoice_item)
"""

# Header totals from the distinct lines.
INVOICE_TOTALS_SQL = """
SELECT i.name, CAST(sum(l.claimed_amount) AS DECIMAL(38,2)) AS monto_reclamado,
       CAST(sum(l.authorized_amount) AS DECIMAL(38,2)) AS monto_autorizado,
       CAST(sum(l.difference_amount) AS DECIMAL(38,2)) AS diferencia,
       CAST(sum(l.copago) AS DECIMAL(38,2)) AS copago
FROM sales_invoice i LEFT JOIN (SELECT DISTINCT * FROM sales_invoice_item) l
  ON l.parent = i.name GROUP BY i.name
"""

# Default payment rows of Servimerd invoices.
DEFAULT_PAYMENT_ROWS_SQL = """
WITH s AS (SELECT name, coalesce(ars, '') <> '' AND coalesce(nss, '') <> '' AS insured
           FROM sales_invoice WHERE tipo_de_factura = 'Servimerd' AND NOT is_return)
SELECT parent, idx, mode_of_payment, amount FROM invoice_payment
WHERE parent NOT IN (SELECT name FROM s)
UNION ALL SELECT name, 1, CASE WHEN insured THEN 'Seguro' ELSE 'Servimerd' END,
                 CAST(NULL AS DECIMAL(18,2)) FROM s
UNION ALL SELECT name, 2, 'Servimerd', CAST(NULL AS DECIMAL(18,2)) FROM s WHERE insured
"""

# Payment amounts from the invoice totals by mode.
PAYMENT_ALLOCATION_SQL = f"""
WITH t AS ({INVOICE_TOTALS_SQL})
SELECT p.parent, p.idx, p.mode_of_payment,
  CAST(CASE WHEN p.mode_of_payment IN ('Efectivo', 'Servimerd') THEN t.diferencia
            WHEN p.mode_of_payment = 'Co-Pago' THEN t.copago
            WHEN p.mode_of_payment IN ('Seguro', 'Meds') THEN t.monto_autorizado
            ELSE p.amount END AS DECIMAL(38,2)) AS amount
FROM invoice_payment p LEFT JOIN t ON t.name = p.parent
"""

# One discount on every line of every invoice.
FLAT_DISCOUNT_SQL = """
SELECT DISTINCT parent, idx, CAST(50 AS DECIMAL(9,2)) AS discount_percentage
FROM sales_invoice_item WHERE parent IN (SELECT name FROM sales_invoice)
"""

# Effective discounts per item and distinct weekday offers.
CONFIG_LOAD_SQL = """
SELECT 'descuento' AS rule_type, item, CAST(NULL AS VARCHAR) AS day,
       CAST(arg_max(discount, idx) AS DECIMAL(9,2)) AS discount
FROM pricing_rule WHERE rule_type = 'descuento' GROUP BY item
UNION ALL
SELECT DISTINCT 'oferta', item, coalesce(day, 'Thu'), CAST(NULL AS DECIMAL(9,2))
FROM pricing_rule WHERE rule_type = 'oferta'
"""

# Offers with their item's group.
OFFER_ITEM_GROUPS_SQL = """
SELECT r.idx, r.item, r.day, s.item_group FROM pricing_rule r
LEFT JOIN service_item s ON s.item_code = r.item WHERE r.rule_type = 'oferta'
"""

# Posting weekday and Thursday flag.
POSTING_WEEKDAY_SQL = """
SELECT name, strftime(posting_date, '%a') AS weekday,
       strftime(posting_date, '%a') = 'Thu' AS is_thursday FROM sales_invoice
"""

# The whole chain for draft patient invoices, each step on the previous one's values.
INVOICE_PRICING_SQL = """
WITH d0 AS (
  SELECT i.*, c.ars AS c_ars, c.nss AS c_nss,
         coalesce(c.ars, '') <> '' AND coalesce(c.nss, '') <> '' AS both_set
  FROM sales_invoice i LEFT JOIN billing_customer c ON c.name = i.customer
  WHERE i.docstatus = 0 AND i.tipo_de_factura <> 'Proveedores'),
h AS (
  SELECT name, tipo_de_factura AS tipo, referido, centro_de_salud, posting_date,
    CASE WHEN tipo_de_factura = 'Clientes Seguros' THEN c_ars
         WHEN tipo_de_factura = 'Servimerd' AND both_set THEN c_ars
         WHEN tipo_de_factura IN ('Servimerd', 'Clientes Privados') THEN NULL
         WHEN tipo_de_factura = 'Meds' THEN 'Meds' ELSE ars END AS ars,
    CAST(CASE WHEN tipo_de_factura = 'Clientes Seguros' THEN 85
         WHEN tipo_de_factura = 'Servimerd' AND both_set THEN 85
         WHEN tipo_de_factura IN ('Servimerd', 'Clientes Privados') THEN 0
         WHEN tipo_de_factura = 'Meds' THEN 100 ELSE cobertura END AS DECIMAL(9,2)) AS cobertura
  FROM d0),
r AS (SELECT item, arg_max(discount, idx) AS discount FROM pricing_rule
      WHERE rule_type = 'descuento' GROUP BY item),
o AS (SELECT DISTINCT item, coalesce(day, 'Thu') AS day FROM pricing_rule
      WHERE rule_type = 'oferta'),
l0 AS (SELECT DISTINCT parent, idx, item_code, item_name, qty, rate, discount_percentage, copago
       FROM sales_invoice_item),
l1 AS (SELECT l0.*, h.tipo, h.ars, h.posting_date, h.cobertura,
         CAST(CASE WHEN coalesce(h.referido, false) AND coalesce(h.centro_de_salud, '') <> ''
                   THEN coalesce(r.discount, 0) ELSE l0.discount_percentage END
              AS DECIMAL(9,2)) AS disc
       FROM l0 JOIN h ON l0.parent = h.name LEFT JOIN r ON r.item = l0.item_code),
l2 AS (SELECT *, CAST(round(CAST(qty * rate AS DECIMAL(24,4))
                            * CAST(1 - coalesce(disc, 0) * 0.01 AS DECIMAL(8,4)), 2)
                      AS DECIMAL(18,2)) AS claimed0 FROM l1),
l3 AS (SELECT *, CAST(CASE WHEN starts_with(item_name, 'Diferencia') THEN 0
                      ELSE round(CAST(claimed0 AS DECIMAL(20,2))
                                 * CAST(coalesce(cobertura, 0) * 0.01 AS DECIMAL(9,4)), 2) END
                      AS DECIMAL(18,2)) AS auth0 FROM l2),
l4 AS (SELECT *,
         CAST(CASE WHEN tipo = 'Alquiler' THEN rate ELSE claimed0 END AS DECIMAL(18,2)) AS claimed,
         CAST(CASE WHEN tipo = 'Alquiler' THEN 0 ELSE auth0 END AS DECIMAL(18,2)) AS auth,
         CAST(CASE WHEN tipo = 'Alquiler' THEN rate ELSE claimed0 - auth0 END AS DECIMAL(18,2))
           AS diff
       FROM l3),
l5 AS (SELECT *, tipo = 'Clientes Seguros' AND coalesce(ars <> 'ARS UNIVERSAL', true)
                 AND EXISTS (SELECT 1 FROM o WHERE o.item = l4.item_code
                             AND o.day = strftime(l4.posting_date, '%a')) AS offer FROM l4),
l6 AS (SELECT *, CASE WHEN offer THEN diff ELSE copago END AS cop FROM l5)
SELECT parent, idx, disc AS discount_percentage, cobertura, claimed AS claimed_amount,
       auth AS authorized_amount,
       CASE WHEN coalesce(cop, 0) > coalesce(diff, 0) THEN diff
            ELSE CAST(coalesce(diff, 0) - coalesce(cop, 0) AS DECIMAL(18,2)) END
         AS difference_amount,
       cop AS copago,
       CASE WHEN coalesce(cop, 0) > coalesce(diff, 0) THEN 'copay exceeds difference' END
         AS error
FROM l6
"""

# Draft invoices submitted with a fiscal number, or what holds them back.
INVOICE_SUBMISSION_RUN_SQL = f"""
WITH p AS ({INVOICE_PRICING_SQL}),
t AS (SELECT parent, sum(claimed_amount) AS monto_reclamado, sum(authorized_amount) AS monto_autorizado,
             sum(difference_amount) AS diferencia, sum(copago) AS copago, count(error) AS wrong
      FROM p GROUP BY parent),
h AS (SELECT i.name, i.seq, i.naming_series, i.ncf, i.is_return, tipo_de_factura AS tipo, d.nss, d.cobertura,
             coalesce(i.medico, '') = '' OR coalesce(i.autorization, '') = '' AS unsigned,
             coalesce(c.customer_group = CASE tipo_de_factura WHEN 'Alquiler' THEN 'Alquiler' ELSE 'Clientes' END,
                      false) AS eligible
      FROM sales_invoice i JOIN ({INVOICE_DEFAULTS_SQL}) d USING (name)
      LEFT JOIN billing_customer c ON c.name = i.customer
      WHERE i.docstatus = 0 AND tipo_de_factura <> 'Proveedores'),
e AS (SELECT h.*, t.*, CASE
        WHEN t.parent IS NULL THEN 'no lines' WHEN NOT eligible THEN 'ineligible customer'
        WHEN wrong > 0 THEN 'copay exceeds difference'
        WHEN tipo = 'Clientes Seguros' AND (unsigned OR cobertura IS NULL)
          OR tipo = 'Servimerd' AND coalesce(nss, '') <> '' AND unsigned THEN 'missing data' END AS error
      FROM h LEFT JOIN t ON t.parent = h.name),
n AS (SELECT name, split_part(naming_series, '.', 1) || lpad(CAST(row_number() OVER (
               PARTITION BY naming_series ORDER BY seq, name) AS VARCHAR), (length(naming_series)
               - length(replace(naming_series, '#', '')))::INT, '0') AS drawn
      FROM e WHERE error IS NULL AND (coalesce(ncf, '') = '' OR is_return))
SELECT name, CASE WHEN error IS NULL THEN 1 ELSE 0 END AS docstatus, coalesce(drawn, ncf) AS ncf,
       monto_reclamado, monto_autorizado, diferencia, copago, error
FROM e LEFT JOIN n USING (name)
"""
