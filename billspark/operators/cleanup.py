"""Cleaning of names, tax ids and phone numbers across the master tables.

``RULES`` says per table which column is cleaned how, and in
``master_record``, which holds several kinds of records, for which kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.functions.text import format_phone, format_tax_id, normalize_name
from billspark.operators.common import small

CENTRE, SUPPLIER = "doctype = 'Centro de Salud'", "doctype = 'Supplier'"

RULES = {
    "billing_customer": [("customer_name", normalize_name, "true"), ("tax_id", format_tax_id, "true")],
    "medico": [("telefono", format_phone, "true")],
    "master_record": [("name", normalize_name, CENTRE), ("telefono", format_phone, CENTRE),
                      ("tax_id", format_tax_id, SUPPLIER)],
}


def clean_table(rows: DataFrame, table: str) -> DataFrame:
    """The table with its values cleaned; no row is dropped, also if names become equal."""
    return rows.withColumns({
        column: F.when(F.expr(which), clean(column)).otherwise(F.col(column))
        for column, clean, which in RULES[table]})


def changed_values(rows: DataFrame, table: str) -> DataFrame:
    """One row per value of a table that cleaning changes, with its key as stored."""
    values = F.array(*[
        F.struct(F.lit(column).alias("column"), F.col(column).alias("old_value"),
                 F.when(F.expr(which), clean(column)).alias("new_value"))
        for column, clean, which in RULES[table]])
    return rows.select(F.lit(table).alias("table"), "name", F.inline(values)).where(
        "old_value <> new_value")


def master_data_changes(customers: DataFrame, doctors: DataFrame, records: DataFrame) -> DataFrame:
    """All values that cleaning changes; ``conflict`` marks centres whose names become equal."""
    shared = (records.where(CENTRE).groupBy(normalize_name("name").alias("new_value"))
              .agg(F.count(F.lit(1)).alias("centres")).where("centres > 1")
              .select("new_value", F.lit("name").alias("column"), F.lit(True).alias("conflict")))
    of_records = changed_values(records, "master_record").join(
        small(shared), ["column", "new_value"], "left").withColumn(
        "conflict", F.coalesce("conflict", F.lit(False)))
    others = changed_values(customers, "billing_customer").unionByName(
        changed_values(doctors, "medico")).withColumn("conflict", F.lit(False))
    return others.unionByName(of_records).select(
        "table", "name", "column", "old_value", "new_value", "conflict")
