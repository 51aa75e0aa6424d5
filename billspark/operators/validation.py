"""Validation: every violation as a ``(table, name, rule)`` row.

Rules are evaluated as an array of optional rule names per row and exploded,
so one scan of a table yields all of its violations; cross-table checks are
anti-joins and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.functions.text import match_key
from billspark.operators.common import distinct_lines, is_empty, not_empty

INVOICE_TYPES = ("Clientes Seguros", "Clientes Privados", "Proveedores", "Meds", "Servimerd",
                 "Alquiler")
PAYMENT_STATUSES = ("PAID", "UNPAID", "PARTIALLY PAID")
TAX_ID_TYPE_CODES = ("1", "2", "3")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _violations(df: DataFrame, table: str, key, rules) -> DataFrame:
    """Explode ``rules`` (list of (condition, rule name)) into violation rows."""
    checks = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for cond, rule in rules]))
    return df.select(F.lit(table).alias("table"), key.alias("name"),
                     F.explode(checks).alias("rule"))


def invoice_validation(invoices: DataFrame) -> DataFrame:
    """Submission checks for draft and submitted invoices."""
    inv = invoices.where(F.col("docstatus").isin(0, 1))
    seguros = F.col("tipo_de_factura") == "Clientes Seguros"
    servimerd = (F.col("tipo_de_factura") == "Servimerd") & not_empty("nss")
    return _violations(inv, "sales_invoice", F.col("name"), [
        (seguros & is_empty("medico"), "medico_required"),
        (seguros & is_empty("autorization"), "autorization_required"),
        (seguros & F.col("cobertura").isNull(), "cobertura_required"),
        (servimerd & is_empty("autorization"), "autorization_required"),
        (servimerd & is_empty("medico"), "medico_required"),
    ]).distinct()


def customer_validation(customers: DataFrame) -> DataFrame:
    """Patient fields required for patients and forbidden for other groups."""
    patient = F.col("customer_group") == "Clientes"
    edad_empty = F.col("edad").isNull() | (F.col("edad") == 0)
    return _violations(customers, "billing_customer", F.col("name"), [
        (patient & edad_empty, "edad_required"),
        (patient & is_empty("gender"), "gender_required"),
        (not_empty("ars") & is_empty("nss"), "nss_required"),
        (~patient & not_empty("nss"), "nss_not_allowed"),
        (~patient & not_empty("ars"), "ars_not_allowed"),
        (~patient & not_empty("gender"), "gender_not_allowed"),
        (~patient & ~edad_empty, "edad_not_allowed"),
    ])


def _dupes(df: DataFrame, column: str, table: str, key: str = "name") -> DataFrame:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return df.join(counts.select(column), column, "left_semi").select(
        F.lit(table).alias("table"), F.col(key).alias("name"),
        F.lit(f"unique:{column}").alias("rule"))


def _missing_link(df: DataFrame, column: str, target: DataFrame, target_key: str, table: str,
                  key) -> DataFrame:
    ref = target.select(F.col(target_key).alias(column)).distinct()
    return df.join(ref, column, "left_anti").select(
        F.lit(table).alias("table"), key.alias("name"), F.lit(f"link:{column}").alias("rule"))


def constraint_validation(invoices: DataFrame, lines: DataFrame, customers: DataFrame,
                          doctors: DataFrame, items: DataFrame, rules: DataFrame) -> DataFrame:
    """Unique, enum and link constraints across the billing tables."""
    unique = _dupes(doctors, "name", "medico").unionByName(
        _dupes(customers.where(not_empty("nss")), "nss", "billing_customer"))
    enums = _violations(invoices, "sales_invoice", F.col("name"), [
        (~F.coalesce(F.col("tipo_de_factura").isin(*INVOICE_TYPES), F.lit(False)),
         "enum:tipo_de_factura"),
        (F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(*PAYMENT_STATUSES),
         "enum:payment_status"),
    ]).unionByName(_violations(customers, "billing_customer", F.col("name"), [
        (F.col("tipo_rnc").isNotNull() & ~F.col("tipo_rnc").isin(*TAX_ID_TYPE_CODES),
         "enum:tipo_rnc"),
    ])).unionByName(_violations(rules, "pricing_rule", F.col("idx").cast("string"), [
        (F.col("day").isNotNull() & ~F.col("day").isin(*WEEKDAYS), "enum:day"),
    ]))
    line_key = F.concat(F.col("parent"), F.lit("#"), F.col("idx").cast("string"))
    dl = distinct_lines(lines.select("parent", "idx", "item_code"))
    links = (_missing_link(invoices.where(not_empty("medico")), "medico", doctors, "name",
                           "sales_invoice", F.col("name"))
             .unionByName(_missing_link(invoices, "customer", customers, "name",
                                        "sales_invoice", F.col("name")))
             .unionByName(_missing_link(dl, "parent", invoices, "name", "sales_invoice_item",
                                        line_key))
             .unionByName(_missing_link(dl, "item_code", items, "item_code",
                                        "sales_invoice_item", line_key)))
    return unique.unionByName(enums).unionByName(links).distinct()


def patient_duplicates(customers: DataFrame) -> DataFrame:
    """Patients whose folded names and birth dates agree, grouped under the smallest name."""
    patients = customers.where((F.col("customer_group") == "Clientes")
                               & F.col("customer_name").isNotNull()).select(
        "name", match_key("customer_name").alias("_key"), "date_of_birth")
    groups = patients.groupBy("_key", "date_of_birth").agg(
        F.min("name").alias("cluster"), F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    joined = patients.join(groups, (patients["_key"] == groups["_key"])
                           & patients["date_of_birth"].eqNullSafe(groups["date_of_birth"]))
    return joined.select("name", "cluster", "size")
