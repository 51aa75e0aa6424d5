"""Import, export and storage jobs: legacy extracts, tariffs, JSON documents,
upserts, schema conformance and daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billspark.operators import masterdata
from billspark.sources import documents, legacy
from billspark.sources.changes import changes_of_tables
from billspark.sources.conform import conform_schema
from billspark.sources.schemas import TABLES
from billspark.sources.snapshot import read_snapshot, snapshot_stamp, snapshot_tables
from billspark.sources.storage import new_run_dir, work_dir, write_version
from billspark.sources.tables import Tables
from billspark.sources.upsert import upsert_rows

DEFAULT_TARIFF_LIST = "ARS UNIVERSAL"
# Stamp used when no snapshot time is given: the close of the live data.
DEFAULT_SNAPSHOT_AT = dt.datetime(2024, 12, 31, 23, 0)


def legacy_invoice_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified old invoices; writes the table and a quarantine of flagged rows."""
    imported = legacy.legacy_invoice_import(Tables(spark, data_dir).legacy_invoice)
    run = new_run_dir(spark, "legacy_invoice_import")
    table = write_version(imported, f"{run}/legacy_invoice_unified")
    write_version(legacy.quarantined(table), f"{run}/quarantine")
    return table


def legacy_customer_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """New (name, insurer) pairs; writes the customer table with them added."""
    t = Tables(spark, data_dir)
    customers = t.billing_customer
    pairs = legacy.legacy_customer_import(t.legacy_invoice, customers)
    run = new_run_dir(spark, "legacy_customer_import")
    pairs = write_version(pairs, f"{run}/new_pairs")
    write_version(customers.unionByName(legacy.new_customer_rows(pairs, customers)),
                  f"{run}/billing_customer")
    return pairs


def legacy_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the old extracts into the live invoice tables; rejected rows get a reason.

    Writes invoices, lines and customers with the loaded rows added, and a
    quarantine of the rejected ones.  A second run over those tables loads
    nothing.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "legacy_history_load")
    imported = write_version(legacy.legacy_invoice_import(t.legacy_invoice), f"{run}/imported")
    rows = write_version(legacy.legacy_history(imported, t.sales_invoice, t.service_item), f"{run}/rows")
    loaded = rows.where("error is null")
    customers = write_version(
        t.billing_customer.unionByName(legacy.history_customers(loaded, t.billing_customer)),
        f"{run}/billing_customer")
    added = {"sales_invoice": legacy.history_invoices(loaded, t.sales_invoice, customers),
             "sales_invoice_item": legacy.history_lines(loaded, t.service_item)}
    for table, new in added.items():
        write_version(t.read(table).select(new.columns).unionByName(new), f"{run}/{table}")
    write_version(rows.where("error is not null"), f"{run}/quarantine")
    return rows


def tariff_import(spark: SparkSession, data_dir: str,
                  price_list: str = DEFAULT_TARIFF_LIST) -> DataFrame:
    """Raw tariff as item prices; writes accepted prices and rejected rows."""
    t = Tables(spark, data_dir)
    rows = legacy.tariff_import(t.legacy_tariff, price_list)
    run = new_run_dir(spark, "tariff_import")
    rows = write_version(rows, f"{run}/tariff_rows")
    accepted = rows.where(F.col("reason").isNull()).select(
        "price_list", "item_code", F.lit("DOP").alias("currency"), "price_list_rate")
    write_version(t.item_price.unionByName(accepted), f"{run}/item_price")
    write_version(rows.where(F.col("reason").isNotNull()), f"{run}/rejected")
    return rows


def export_invoice_documents(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write every invoice as a JSON document (JSON lines under ``path/documents``)."""
    t = Tables(spark, data_dir)
    docs = documents.invoice_documents(t.sales_invoice, t.sales_invoice_item, t.invoice_payment)
    documents.write_documents(docs, f"{path}/documents")
    return documents.stored_documents(spark, f"{path}/documents")


def invoice_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices as JSON documents; writes them as JSON lines files."""
    return export_invoice_documents(spark, data_dir, new_run_dir(spark, "invoice_document_export"))


def invoice_document_import(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Parse JSON lines documents at ``path``; writes headers, lines, payments, rejects.

    The documents are parsed once into a stored nested table; the four
    outputs are split from it.
    """
    run = new_run_dir(spark, "invoice_document_import")
    parsed = write_version(documents.read_documents(spark, path), f"{run}/parsed")
    headers, lines, payments, rejects = documents.split_documents(parsed)
    return {
        "sales_invoice": write_version(headers, f"{run}/sales_invoice"),
        "sales_invoice_item": write_version(lines, f"{run}/sales_invoice_item"),
        "invoice_payment": write_version(payments, f"{run}/invoice_payment"),
        "rejects": write_version(rejects, f"{run}/rejects"),
    }


def invoice_upsert(spark: SparkSession, data_dir: str, changes: DataFrame) -> DataFrame:
    """Merge a change set into the invoice table by name; writes the new version."""
    invoices = Tables(spark, data_dir).sales_invoice
    merged = upsert_rows(invoices, changes, key="name", order_by="seq")
    run = new_run_dir(spark, "invoice_upsert")
    return write_version(merged, f"{run}/sales_invoice")


def schema_conform(df: DataFrame) -> DataFrame:
    """An older invoice table brought to the current schema."""
    return conform_schema(df, "sales_invoice")


def table_snapshot(spark: SparkSession, data_dir: str,
                   at: dt.datetime = DEFAULT_SNAPSHOT_AT, root: str | None = None) -> DataFrame:
    """Compressed snapshot of every billing table under one stamp; returns row counts.

    Snapshots gather under ``root``, by default one folder in the work folder;
    one with the same stamp is replaced, others stay.
    """
    t = Tables(spark, data_dir)
    root = root or f"{work_dir(spark)}/table_snapshot"
    counts = snapshot_tables({name: t.read(name) for name in TABLES}, root, at)
    return write_version(counts, f"{new_run_dir(spark, 'snapshot_counts')}/counts")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record added, removed or changed between two backups, value by value.

    The older backup holds the invoices that were no drafts and the customers
    as stored.  Before the newer one, submitted invoices take their customers'
    present data, requested group changes are applied and cancelled invoices
    are cleared away.
    """
    t = Tables(spark, data_dir)
    invoices, customers = t.sales_invoice, t.billing_customer
    requests = spark.read.parquet(f"{data_dir.rstrip('/')}/group_change.parquet")
    refreshed = masterdata.refresh_patient_info(invoices, customers).drop("changed")
    moved = masterdata.apply_group_changes(customers, masterdata.last_group_requests(customers, requests))
    versions = [
        (DEFAULT_SNAPSHOT_AT - dt.timedelta(days=1),
         {"sales_invoice": invoices.where("docstatus <> 0"), "billing_customer": customers}),
        (DEFAULT_SNAPSHOT_AT,
         {"sales_invoice": refreshed.where("docstatus <> 2"), "billing_customer": moved})]
    root = new_run_dir(spark, "snapshot_changes")
    backups = []
    for at, tables in versions:
        snapshot_tables(tables, root, at)
        backups.append({name: read_snapshot(spark, root, name, snapshot_stamp(at)) for name in tables})
    return changes_of_tables(*backups)


# Unified old invoices with their flags.
LEGACY_INVOICE_IMPORT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM legacy_invoice),
t AS (SELECT row_no, extract,
        CASE WHEN extract = 'old' THEN try_strptime(posting_date, '%d-%m-%Y')
             ELSE try_strptime(fecha, '%Y-%m-%d') END AS pd,
        CASE WHEN coalesce(customer, '') <> '' THEN customer ELSE paciente END AS customer,
        ars, servicio, regexp_replace(ncf, '^\s+|\s+$', '', 'g') AS ncf, factura AS claim,
        CAST(round(reclamado, 2) AS DECIMAL(18,2)) AS reclamado,
        CAST(round(autorizado, 2) AS DECIMAL(18,2)) AS autorizado,
        CAST(round(coalesce(pagado, diferencia), 2) AS DECIMAL(18,2)) AS diferencia FROM d),
r AS (SELECT ncf FROM t WHERE coalesce(ncf, '') <> '' GROUP BY ncf HAVING count(*) > 1)
SELECT row_no, extract, CAST(pd AS DATE) AS posting_date, customer, ars, servicio, ncf, claim,
       reclamado, autorizado, diferencia, pd IS NULL AS bad_date,
       coalesce(ncf, '') = '' AS ncf_blank, ncf IN (SELECT ncf FROM r) AS ncf_repeated,
       coalesce(abs(reclamado - autorizado - diferencia) > 0.01, false) AS shares_mismatch
FROM t
"""

# Old invoices as loaded into the live tables, with the error that keeps one out.
LEGACY_HISTORY_LOAD_SQL = rf"""
WITH i AS ({LEGACY_INVOICE_IMPORT_SQL})
SELECT row_no, posting_date, upper(regexp_replace(customer, '^\s+|\s+$', '', 'g')) AS customer_name,
       CASE ars WHEN 'PACIENTE PRIVADO' THEN 'Clientes Privados' WHEN 'SERVIMERD' THEN 'Servimerd'
                WHEN 'Meds' THEN 'Meds' ELSE 'Clientes Seguros' END AS tipo_de_factura,
       nullif(ars, 'PACIENTE PRIVADO') AS ars,
       (SELECT min(item_code) FROM service_item s
        WHERE upper(trim(s.item_name)) = upper(trim(i.servicio))) AS item_code,
       ncf, reclamado, autorizado, diferencia,
       CASE WHEN bad_date THEN 'bad date' WHEN ncf_blank THEN 'blank number'
            WHEN ncf_repeated THEN 'repeated number' WHEN shares_mismatch THEN 'shares mismatch'
            WHEN ncf IN (SELECT regexp_replace(ncf, '^\s+|\s+$', '', 'g') FROM sales_invoice
                         WHERE ncf IS NOT NULL) THEN 'already loaded' END AS error
FROM i
"""

# Old (name, insurer) pairs whose name is not a customer yet.
LEGACY_CUSTOMER_IMPORT_SQL = r"""
WITH n AS (SELECT upper(regexp_replace(CASE WHEN coalesce(customer, '') <> '' THEN customer
                                            ELSE paciente END, '^\s+|\s+$', '', 'g')) AS nm,
                  regexp_replace(ars, '^\s+|\s+$', '', 'g') AS ars FROM legacy_invoice)
SELECT DISTINCT nm AS customer_name, ars FROM n
WHERE coalesce(nm, '') <> ''
  AND nm NOT IN (SELECT upper(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'))
                 FROM billing_customer WHERE customer_name IS NOT NULL)
"""

# Tariff rows as prices of ARS UNIVERSAL, with rejection reasons.
TARIFF_IMPORT_SQL = r"""
WITH c AS (SELECT cups, item, replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), ',', '') AS p
           FROM legacy_tariff)
SELECT cups,
       upper(regexp_replace(regexp_replace(item, '^\s+|\s+$', '', 'g'), '  ', ' ')) AS item_code,
       'ARS UNIVERSAL' AS price_list,
       CASE WHEN regexp_full_match(p, '[0-9]+(\.[0-9]{0,2})?') THEN CAST(p AS DECIMAL(18,2))
       END AS price_list_rate,
       CASE WHEN coalesce(p, '') = '' THEN 'empty price'
            WHEN NOT regexp_full_match(p, '[0-9]+(\.[0-9]{0,2})?') THEN 'malformed price' END
         AS reason
FROM c
"""

# Row count of every table under the default stamp.
TABLE_SNAPSHOT_SQL = """
SELECT 'sales_invoice' AS "table", '2024_12_31_2300' AS snapshot, count(*) AS rows FROM sales_invoice
UNION ALL SELECT 'sales_invoice_item', '2024_12_31_2300', count(*) FROM sales_invoice_item
UNION ALL SELECT 'invoice_payment', '2024_12_31_2300', count(*) FROM invoice_payment
UNION ALL SELECT 'billing_customer', '2024_12_31_2300', count(*) FROM billing_customer
UNION ALL SELECT 'medico', '2024_12_31_2300', count(*) FROM medico
UNION ALL SELECT 'service_item', '2024_12_31_2300', count(*) FROM service_item
UNION ALL SELECT 'item_price', '2024_12_31_2300', count(*) FROM item_price
UNION ALL SELECT 'pricing_rule', '2024_12_31_2300', count(*) FROM pricing_rule
UNION ALL SELECT 'doc_event', '2024_12_31_2300', count(*) FROM doc_event
UNION ALL SELECT 'legacy_invoice', '2024_12_31_2300', count(*) FROM legacy_invoice
UNION ALL SELECT 'legacy_tariff', '2024_12_31_2300', count(*) FROM legacy_tariff
UNION ALL SELECT 'cheque_entry', '2024_12_31_2300', count(*) FROM cheque_entry
"""
