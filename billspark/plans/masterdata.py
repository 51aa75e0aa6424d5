"""Master-data jobs: pickers, eligibility, defaults, price lists, normalization."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.operators import cleanup, merging
from billspark.operators import masterdata as ops
from billspark.plans.quality import PATIENT_DUPLICATES_SQL
from billspark.sources.storage import new_run_dir, write_version
from billspark.sources.tables import Tables

# The day ages are computed for when no date is given: the end of the live data.
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def customer_search(spark: SparkSession, data_dir: str, txt: str = "",
                    customer_group: str = "Clientes") -> DataFrame:
    """Customers of a group whose key fits the ordered search words."""
    return ops.customer_search(Tables(spark, data_dir).billing_customer, txt, customer_group)


def billed_insurer_search(spark: SparkSession, data_dir: str, txt: str = "",
                          customer_group: str = "Clientes") -> DataFrame:
    """Insurers found on invoices of a customer group, labelled as payers."""
    return ops.billed_insurer_search(Tables(spark, data_dir).sales_invoice, txt, customer_group)


def billable_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items offered on an invoice without insurer."""
    return ops.billable_items(Tables(spark, data_dir).service_item)


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each invoice's customer is in the group its type requires."""
    t = Tables(spark, data_dir)
    return ops.eligible_customers(t.sales_invoice, t.billing_customer)


def eligible_items(spark: SparkSession, data_dir: str, invoice_type: str = "Clientes Seguros",
                   ars: str | None = None) -> DataFrame:
    """Items allowed on an invoice of a type and insurer."""
    t = Tables(spark, data_dir)
    return ops.eligible_items(t.service_item, t.item_price, invoice_type, ars)


def item_price_search(spark: SparkSession, data_dir: str, txt: str = "",
                      ars: str | None = None) -> DataFrame:
    """First twenty matching items of each price list with a price label."""
    return ops.item_price_search(Tables(spark, data_dir).item_price, txt, ars)


def customer_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax id type and naming series of each customer from its group."""
    return ops.customer_defaults(Tables(spark, data_dir).billing_customer)


def customer_group_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested group changes; write the changed customer table.

    A customer moved and moved back counts as changed: its patient fields are
    cleared all the same.
    """
    t = Tables(spark, data_dir)
    requests = spark.read.parquet(f"{data_dir.rstrip('/')}/group_change.parquet")
    customers = t.billing_customer
    last = ops.last_group_requests(customers, requests)
    table = write_version(ops.apply_group_changes(customers, last),
                          f"{new_run_dir(spark, 'customer_group_change')}/billing_customer")
    return table.join(last.select("name", "changes"), "name").select(
        "name", "customer_group", "changes", "tipo_rnc", "naming_series", "nss", "ars", "gender",
        "edad")


def patient_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge patients recorded twice into one record and move their invoices to it.

    Writes the customer and invoice tables after the merge, and a list of the
    absorbed names with the ones that remain.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "patient_merge")
    members = write_version(merging.merge_groups(t.billing_customer), f"{run}/members")
    merged = write_version(merging.merged_patients(t.billing_customer, members), f"{run}/merged")
    gone = write_version(merging.absorbed(members), f"{run}/absorbed")
    write_version(merging.apply_merge(t.billing_customer, merged, gone), f"{run}/billing_customer")
    invoices = write_version(merging.move_invoices(t.sales_invoice, gone), f"{run}/sales_invoice")
    held = invoices.groupBy(F.col("customer").alias("name")).agg(F.count(F.lit(1)).alias("invoices"))
    return merged.join(held, "name", "left").select(
        "name", "records", "conflict", *merging.FIELDS, F.coalesce("invoices", F.lit(0)).alias("invoices"))


def patient_info_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh nss, tax_id and ars on submitted invoices; write the new invoice version."""
    t = Tables(spark, data_dir)
    refreshed = ops.refresh_patient_info(t.sales_invoice, t.billing_customer)
    run = new_run_dir(spark, "patient_info_refresh")
    table = write_version(refreshed, f"{run}/sales_invoice")
    return table.select("name", "nss", "tax_id", "ars", "changed")


def price_list_provisioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """New selling price lists for insurers that have none."""
    t = Tables(spark, data_dir)
    return ops.price_list_provisioning(t.billing_customer, t.item_price)


def price_list_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lists left after removing those of deleted customers."""
    t = Tables(spark, data_dir)
    return ops.price_list_removal(t.doc_event, t.item_price)


def tax_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer tax ids stripped and masked."""
    return ops.tax_id_format(Tables(spark, data_dir).billing_customer)


def phone_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor phone numbers masked as (XXX) XXX-XXXX."""
    return ops.phone_format(Tables(spark, data_dir).medico)


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names trimmed and upper-cased."""
    return ops.name_normalize(Tables(spark, data_dir).billing_customer)


def item_code_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized item codes and the codes that then collide."""
    return ops.item_code_normalize(Tables(spark, data_dir).service_item)


def user_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """User names capitalized, e-mail lower-cased and usernames built."""
    return ops.user_normalize(Tables(spark, data_dir).billing_customer)


def master_data_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean names, tax ids and phones of all master tables; list every changed value.

    Writes the cleaned tables as new versions.  Columns of other tables that
    name a centre keep the name as they have it.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "master_data_cleanup")
    for table in cleanup.RULES:
        write_version(cleanup.clean_table(t.read(table), table), f"{run}/{table}")
    return cleanup.master_data_changes(t.billing_customer, t.medico, t.master_record)


def patient_age(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient ages in whole years as of a day."""
    return ops.patient_age(Tables(spark, data_dir).billing_customer, as_of)


# Customers of group Clientes, blank search.
CUSTOMER_SEARCH_SQL = """
SELECT DISTINCT name, customer_group FROM billing_customer WHERE customer_group = 'Clientes'
"""

# Insurers on Clientes invoices, blank search.
BILLED_INSURER_SEARCH_SQL = """
SELECT DISTINCT ars, 'Proveedores' AS customer_group FROM sales_invoice
WHERE customer_group = 'Clientes' AND ars IS NOT NULL
"""

# Items other than the claim and rent items.
BILLABLE_ITEMS_SQL = """
SELECT item_code FROM service_item WHERE item_code NOT IN ('Consultas', 'ALQUILER')
"""

# Customer group each invoice type requires, and whether the customer is in it.
ELIGIBLE_CUSTOMERS_SQL = """
WITH r AS (SELECT name, customer, CASE tipo_de_factura WHEN 'Proveedores' THEN 'Proveedores'
                                  WHEN 'Alquiler' THEN 'Alquiler' ELSE 'Clientes' END AS g
           FROM sales_invoice)
SELECT r.name, r.customer, r.g AS required_group, coalesce(c.customer_group = r.g, false)
  AS eligible
FROM r LEFT JOIN billing_customer c ON c.name = r.customer
"""

# Items for an insured invoice without an insurer.
ELIGIBLE_ITEMS_SQL = """
SELECT DISTINCT item_code FROM service_item WHERE item_code NOT IN ('Consultas', 'ALQUILER')
"""

# First twenty items of every price list with a price label (blank search).
ITEM_PRICE_SEARCH_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY price_list ORDER BY item_code NULLS LAST,
                                         price_list_rate NULLS LAST, currency NULLS LAST) AS rk
           FROM item_price)
SELECT price_list AS ars, CAST(rk AS INT) AS rank, item_code AS item,
       CASE WHEN currency IS NULL OR price_list_rate IS NULL THEN NULL
            ELSE currency || ' $ ' || printf('%.2f', round(price_list_rate, 2)) END AS label
FROM r WHERE rk <= 20
"""

# Tax id type and naming series by customer group.
CUSTOMER_DEFAULTS_SQL = """
SELECT name, CASE WHEN customer_group = 'Clientes' THEN '2' ELSE '1' END AS tipo_rnc,
       CASE WHEN customer_group = 'Clientes' THEN 'CEDULA' ELSE 'RNC' END AS tipo_rnc_label,
       CASE WHEN customer_group = 'Clientes' THEN 'CUST-' ELSE 'PROV-' END AS naming_series
FROM billing_customer
"""

# Submitted invoices take the customer's current values.
PATIENT_INFO_REFRESH_SQL = """
WITH j AS (SELECT i.name, i.nss, i.tax_id, i.ars, c.nss AS c_nss, c.tax_id AS c_tax_id,
                  c.ars AS c_ars, i.docstatus = 1 AND c.name IS NOT NULL AS take
           FROM sales_invoice i LEFT JOIN billing_customer c ON c.name = i.customer)
SELECT name, CASE WHEN take THEN c_nss ELSE nss END AS nss,
       CASE WHEN take THEN c_tax_id ELSE tax_id END AS tax_id,
       CASE WHEN take THEN c_ars ELSE ars END AS ars,
       take AND NOT (nss IS NOT DISTINCT FROM c_nss AND tax_id IS NOT DISTINCT FROM c_tax_id
                     AND ars IS NOT DISTINCT FROM c_ars) AS changed
FROM j
"""

# New price lists for insurers without one.
PRICE_LIST_PROVISIONING_SQL = """
SELECT DISTINCT name AS price_list_name, 'DOP' AS currency, true AS selling, true AS enabled,
       ['República Dominicana'] AS countries
FROM billing_customer WHERE customer_group = 'Proveedores'
  AND name NOT IN (SELECT price_list FROM item_price)
"""

# Price lists left after deleting those named after deleted customers.
PRICE_LIST_REMOVAL_SQL = """
WITH e AS (SELECT DISTINCT seq, event_time, docname, action FROM doc_event
           WHERE doctype = 'Customer'),
l AS (SELECT docname, arg_max(action, (event_time, seq)) AS action FROM e GROUP BY docname)
SELECT DISTINCT price_list FROM item_price
WHERE price_list NOT IN (SELECT docname FROM l WHERE action = 'delete')
"""

# Masked tax ids.
TAX_ID_FORMAT_SQL = r"""
WITH s AS (SELECT name, replace(regexp_replace(tax_id, '^\s+|\s+$', '', 'g'), '-', '') AS t
           FROM billing_customer)
SELECT name, CASE WHEN length(t) = 11 THEN t[1:3] || '-' || t[4:10] || '-' || t[11:11]
                  WHEN length(t) = 9 THEN t[1:1] || '-' || t[2:3] || '-' || t[4:8] || '-' || t[9:9]
                  ELSE t END AS tax_id
FROM s
"""

# Masked ten-character phone numbers.
PHONE_FORMAT_SQL = r"""
WITH s AS (SELECT name, telefono, replace(regexp_replace(telefono, '^\s+|\s+$', '', 'g'), '-', '')
             AS t FROM medico)
SELECT name, CASE WHEN length(t) = 10 THEN '(' || t[1:3] || ') ' || t[4:6] || '-' || t[7:10]
                  ELSE telefono END AS telefono
FROM s
"""

# Trimmed, upper-cased customer names.
NAME_NORMALIZE_SQL = r"""
SELECT name, upper(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) AS customer_name
FROM billing_customer
"""

# Normalized item codes and collisions.
ITEM_CODE_NORMALIZE_SQL = r"""
WITH n AS (SELECT item_code,
                  upper(regexp_replace(regexp_replace(item_code, '^\s+|\s+$', '', 'g'),
                                       '  ', ' ')) AS normalized
           FROM service_item)
SELECT item_code, normalized,
       count(DISTINCT item_code) OVER (PARTITION BY normalized) > 1 AS collides FROM n
"""

# Ages as of 2024-12-31.
PATIENT_AGE_SQL = """
SELECT name, CAST(trunc(date_diff('day', date_of_birth, DATE '2024-12-31') / 365) AS INT) AS edad
FROM billing_customer
"""

# Users derived from customers: first word and the rest, capitalized; username first_last.
USER_NORMALIZE_SQL = r"""
WITH c AS (SELECT name, regexp_replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'),
                                       '\s+', ' ', 'g') AS cn FROM billing_customer),
u AS (SELECT name, split_part(cn, ' ', 1) AS f,
             CASE WHEN strpos(cn, ' ') > 0 THEN substr(cn, strpos(cn, ' ') + 1) END AS l
      FROM c),
n AS (SELECT name, lower(regexp_replace(coalesce(f, ''), '^\s+|\s+$', '', 'g')) AS fl,
             lower(regexp_replace(coalesce(l, ''), '^\s+|\s+$', '', 'g')) AS ll FROM u),
k AS (SELECT name,
             CASE WHEN regexp_matches(left(fl, 1), '^[a-z]$') THEN upper(left(fl, 1)) || substr(fl, 2)
                  ELSE fl END AS first_name,
             CASE WHEN regexp_matches(left(ll, 1), '^[a-z]$') THEN upper(left(ll, 1)) || substr(ll, 2)
                  ELSE ll END AS last_name
      FROM n)
SELECT name, first_name, last_name, '' AS email,
       regexp_replace(first_name, ' ', '_') || '_' || regexp_replace(last_name, ' ', '_')
         AS username
FROM k
"""

# Every value of the master tables that cleaning changes.
MASTER_DATA_CLEANUP_SQL = r"""
WITH v AS (
  SELECT 'billing_customer' AS "table", name, 'customer_name' AS "column", 'name' AS kind, customer_name AS v
  FROM billing_customer
  UNION ALL SELECT 'billing_customer', name, 'tax_id', 'tax', tax_id FROM billing_customer
  UNION ALL SELECT 'medico', name, 'telefono', 'phone', telefono FROM medico
  UNION ALL SELECT 'master_record', name, 'name', 'name', name FROM master_record
            WHERE doctype = 'Centro de Salud'
  UNION ALL SELECT 'master_record', name, 'telefono', 'phone', telefono FROM master_record
            WHERE doctype = 'Centro de Salud'
  UNION ALL SELECT 'master_record', name, 'tax_id', 'tax', tax_id FROM master_record
            WHERE doctype = 'Supplier'),
s AS (SELECT *, CASE WHEN kind = 'name' THEN v ELSE replace(v, '-', '') END AS bare FROM v),
b AS (SELECT * REPLACE (regexp_replace(bare, '^\s+|\s+$', '', 'g') AS bare) FROM s),
c AS (SELECT *, CASE
        WHEN kind = 'name' THEN upper(bare)
        WHEN kind = 'phone' AND length(bare) = 10
          THEN '(' || bare[1:3] || ') ' || bare[4:6] || '-' || bare[7:]
        WHEN kind = 'phone' THEN v
        WHEN length(bare) = 11 THEN bare[1:3] || '-' || bare[4:10] || '-' || bare[11:]
        WHEN length(bare) = 9 THEN bare[1:1] || '-' || bare[2:3] || '-' || bare[4:8] || '-' || bare[9:]
        ELSE bare END AS n FROM b)
SELECT "table", name, "column", v AS old_value, n AS new_value,
       "column" = 'name' AND (SELECT count(*) FROM c o WHERE o."column" = 'name' AND o.n = c.n) > 1 AS conflict
FROM c WHERE v <> n
"""

# Patients recorded twice: what one record would hold, unless their member numbers differ.
PATIENT_MERGE_SQL = f"""
WITH d AS ({PATIENT_DUPLICATES_SQL}),
m AS (SELECT d.*, nullif(nss, '') AS nss, nullif(tax_id, '') AS tax_id, nullif(ars, '') AS ars,
             nullif(gender, '') AS gender FROM d JOIN billing_customer c USING (name)),
g AS (SELECT cluster, any_value(size) AS records, count(DISTINCT nss) > 1 AS conflict,
             arg_min(nss, name) AS nss, arg_min(tax_id, name) AS tax_id, arg_min(ars, name) AS ars,
             arg_min(gender, name) AS gender FROM m GROUP BY cluster)
SELECT g.cluster AS name, records, conflict, if(conflict, c.nss, g.nss) AS nss,
       if(conflict, c.tax_id, g.tax_id) AS tax_id, if(conflict, c.ars, g.ars) AS ars,
       if(conflict, c.gender, g.gender) AS gender,
       (SELECT count(*) FROM sales_invoice i WHERE i.customer = g.cluster OR
          (NOT conflict AND i.customer IN (SELECT name FROM m WHERE m.cluster = g.cluster))) AS invoices
FROM g JOIN billing_customer c ON c.name = g.cluster
"""
