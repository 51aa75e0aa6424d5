"""Jobs on what insurers owe and have paid, and the monthly tax filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.operators import allocation, submission
from billspark.operators import statements as ops
from billspark.sources.storage import new_run_dir, write_version
from billspark.sources.tables import Tables


def insurer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of account per insurer; writes payments of no submitted claim to a side table."""
    t = Tables(spark, data_dir)
    write_version(ops.unmatched_payments(t.sales_invoice, t.claim_payment),
                  f"{new_run_dir(spark, 'insurer_statement')}/unmatched_payments")
    return ops.with_balance(ops.statement_entries(t.sales_invoice, t.sales_invoice_item, t.claim_payment))


def claim_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each claim's submission to its first and last payment."""
    t = Tables(spark, data_dir)
    return ops.claim_payment_lag(t.sales_invoice, t.doc_event, t.claim_payment)


def fiscal_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax filing of every month; writes the filings by month and a list of what cannot be filed."""
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "fiscal_filing")
    rows = write_version(ops.fiscal_filing(t.sales_invoice, t.sales_invoice_item, t.billing_customer),
                         f"{run}/checked")
    write_version(rows.where("problem is null").repartition("month"), f"{run}/filings",
                  partition_by=["month"])
    write_version(rows.where("problem is not null"), f"{run}/problems")
    return rows


def claim_detail_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list that goes to the insurer with each claim: every patient, service and amount it bills.

    Writes a folder per claim, and the listed names that are no invoice.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "claim_detail_listing")
    listed = write_version(submission.listed_invoices(t.sales_invoice, t.sales_invoice_item), f"{run}/listed")
    write_version(listed.join(t.sales_invoice.select(F.col("name").alias("invoice")), "invoice", "left_anti"),
                  f"{run}/unknown")
    rows = write_version(submission.claim_details(
        listed, t.sales_invoice, t.sales_invoice_item, t.billing_customer), f"{run}/lines")
    write_version(rows.repartition("claim"), f"{run}/claims", partition_by=["claim"])
    return rows


def payment_allocation_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each insurer paid, spread over its oldest claims: what is covered and what stays open."""
    t = Tables(spark, data_dir)
    return allocation.spread_payments(*allocation.claims_and_payments(
        t.sales_invoice, t.sales_invoice_item, t.claim_payment))


# Submitted claims and their payments in date order, with the running balance.
INSURER_STATEMENT_SQL = """
WITH c AS (SELECT name, customer AS payer, is_return, posting_date FROM sales_invoice
           WHERE tipo_de_factura = 'Proveedores' AND docstatus = 1),
l AS (SELECT parent, sum(amount) AS total
      FROM (SELECT DISTINCT parent, idx, amount FROM sales_invoice_item) GROUP BY parent),
r AS (SELECT payer, posting_date AS entry_date, 'claim' AS kind, name AS document,
             coalesce(total, 0) * CASE WHEN is_return THEN -1 ELSE 1 END AS amount
      FROM c LEFT JOIN l ON l.parent = c.name
      UNION ALL
      SELECT payer, received_on, 'payment', CAST(payment_id AS VARCHAR), -coalesce(amount, 0)
      FROM (SELECT DISTINCT * FROM claim_payment) p JOIN c ON c.name = p.claim)
SELECT payer, row_number() OVER w AS ord, entry_date, kind, document, amount, sum(amount) OVER w AS balance
FROM r WINDOW w AS (PARTITION BY payer ORDER BY entry_date NULLS LAST, kind, document)
"""

# Days from each claim's first submission to its first and last payment.
CLAIM_PAYMENT_LAG_SQL = """
SELECT i.name, i.customer AS payer, s.d AS submitted_on, p.a AS first_paid_on, p.z AS last_paid_on,
       p.a - s.d AS days_to_first, p.z - s.d AS days_to_last
FROM sales_invoice i
LEFT JOIN (SELECT docname, CAST(min(event_time) AS DATE) AS d FROM doc_event
           WHERE doctype = 'Sales Invoice' AND action = 'submit' GROUP BY 1) s ON s.docname = i.name
LEFT JOIN (SELECT claim, min(received_on) AS a, max(received_on) AS z FROM claim_payment GROUP BY 1) p
  ON p.claim = i.name
WHERE i.tipo_de_factura = 'Proveedores'
"""

# Issued and voided invoices with what keeps them from being filed.
FISCAL_FILING_SQL = r"""
WITH f AS (SELECT name, customer, date_trunc('month', posting_date)::DATE AS month, docstatus,
                  nullif(regexp_replace(ncf, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS ncf,
                  nullif(regexp_replace(tax_id, '[\s\p{Z}-]', '', 'g'), '') AS tax_id,
                  CASE WHEN docstatus = 2 AND tipo_de_anulacion IN (
                    '01 Deterioro de Factura Pre-Impresa', '02 Errores de Impresión(Factura Pre-Impresa)',
                    '03 Impresión defectuosa', '04 Duplicidad de Factura', '05 Corrección de la Información',
                    '06 Cambio de Productos', '07 Devolución de Productos', '08 Omisión de Productos',
                    '09 Errores en Secuencias NCF') THEN tipo_de_anulacion[:2] END AS void_code
           FROM sales_invoice WHERE docstatus IN (1, 2)),
l AS (SELECT parent, sum(amount) AS total
      FROM (SELECT DISTINCT parent, idx, amount FROM sales_invoice_item) GROUP BY parent)
SELECT f.name, month, CASE docstatus WHEN 1 THEN 'issued' ELSE 'voided' END AS section, ncf, f.tax_id,
       c.tipo_rnc AS id_type, CASE docstatus WHEN 1 THEN coalesce(total, 0) END AS amount, void_code,
       CASE WHEN ncf IS NULL THEN 'missing number'
            WHEN count(*) OVER (PARTITION BY ncf) > 1 THEN 'repeated number'
            WHEN docstatus = 2 AND void_code IS NULL THEN 'missing reason' END AS problem
FROM f LEFT JOIN l ON l.parent = f.name LEFT JOIN billing_customer c ON c.name = f.customer
"""

# Payments over claims: both laid end to end per payer, matched where they overlap.
PAYMENT_ALLOCATION_FIFO_SQL = """
WITH c AS (SELECT name AS claim, customer AS payer, posting_date FROM sales_invoice
           WHERE tipo_de_factura = 'Proveedores' AND docstatus = 1 AND NOT is_return),
l AS (SELECT parent, sum(amount) AS amount
      FROM (SELECT DISTINCT parent, idx, amount FROM sales_invoice_item) GROUP BY parent),
a AS (SELECT payer, claim, amount, sum(amount) OVER (PARTITION BY payer ORDER BY posting_date, claim) AS z
      FROM c JOIN l ON l.parent = c.claim WHERE amount > 0),
b AS (SELECT payer, payment_id, amount,
             sum(amount) OVER (PARTITION BY payer ORDER BY received_on NULLS LAST, payment_id) AS z
      FROM (SELECT DISTINCT * FROM claim_payment) p JOIN c USING (claim) WHERE amount > 0),
m AS (SELECT a.payer, claim, payment_id, least(a.z, b.z) - greatest(a.z - a.amount, b.z - b.amount) AS amount
      FROM a JOIN b ON a.payer = b.payer AND a.z > b.z - b.amount AND b.z > a.z - a.amount)
SELECT * FROM m
UNION ALL SELECT payer, claim, NULL, any_value(a.amount) - coalesce(sum(m.amount), 0) AS rest
          FROM a LEFT JOIN m USING (payer, claim) GROUP BY payer, claim HAVING rest > 0
UNION ALL SELECT payer, NULL, payment_id, any_value(b.amount) - coalesce(sum(m.amount), 0) AS rest
          FROM b LEFT JOIN m USING (payer, payment_id) GROUP BY payer, payment_id HAVING rest > 0
"""

# Every line of the invoices that submitted claims list.
CLAIM_DETAIL_LISTING_SQL = r"""
WITH k AS (SELECT DISTINCT c.name AS claim, c.customer AS ars, c.ncf AS factura,
                  unnest(string_split(l.paid_sales_invoices, ',')) AS invoice
           FROM sales_invoice c JOIN sales_invoice_item l ON l.parent = c.name
           WHERE c.tipo_de_factura = 'Proveedores' AND c.docstatus = 1),
l AS (SELECT DISTINCT parent, idx, item_name, claimed_amount, authorized_amount, difference_amount
      FROM sales_invoice_item)
SELECT claim, invoice, idx, k.ars, nullif(regexp_replace(factura, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS factura,
       nullif(regexp_replace(i.ncf, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS ncf, posting_date, i.nss, autorization,
       upper(regexp_replace(customer_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS customer,
       item_name AS servicio, claimed_amount AS reclamado, authorized_amount AS autorizado,
       difference_amount AS diferencia
FROM k JOIN sales_invoice i ON i.name = k.invoice JOIN l ON l.parent = i.name
LEFT JOIN billing_customer c ON c.name = i.customer
"""
