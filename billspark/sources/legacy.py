"""Imports of the older system's raw extracts: invoices, customers, tariffs.

The extracts are read with explicit schemas (see ``schemas``) and cleaned
with built-in expressions; ANSI mode is on, so parsing uses ``try_*``
functions and turns unreadable values into flags instead of failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.functions.text import normalize_item_code, normalize_name, strip_ws
from billspark.operators.common import is_empty, mark_repeated, not_empty, small
from billspark.sources.conform import conform_schema

OLD_EXTRACT = "old"


def _set(a: str, b: str):
    """The first of two columns that holds a value (not NULL, not '')."""
    return F.when(F.col(a).isNotNull() & (F.col(a) != ""), F.col(a)).otherwise(F.col(b))


def _money(col):
    """A double from the old extracts as money, rounded half up to cents.

    ``try_cast`` turns a value too large for the money type into NULL rather
    than failing the import.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).try_cast("decimal(18,2)")


def legacy_invoice_import(raw: DataFrame) -> DataFrame:
    """Unify the three invoice extracts into one typed, flagged table (one row per row_no)."""
    rows = raw.distinct()
    date = F.when(F.col("extract") == OLD_EXTRACT,
                  F.try_to_date(F.col("posting_date"), "dd-MM-yyyy")) \
        .otherwise(F.try_to_date(F.col("fecha"), "yyyy-MM-dd"))
    ncf = strip_ws("ncf")
    typed = rows.select(
        "row_no", "extract", date.alias("posting_date"),
        _set("customer", "paciente").alias("customer"), "ars", "servicio",
        ncf.alias("ncf"), F.col("factura").alias("claim"),
        _money("reclamado").alias("reclamado"), _money("autorizado").alias("autorizado"),
        _money(F.coalesce("pagado", "diferencia")).alias("diferencia"))
    out = mark_repeated(typed, "ncf", "ncf_repeated")
    gap = F.abs(F.col("reclamado") - F.col("autorizado") - F.col("diferencia"))
    return out.select(
        "row_no", "extract", "posting_date", "customer", "ars", "servicio", "ncf", "claim",
        "reclamado", "autorizado", "diferencia",
        F.col("posting_date").isNull().alias("bad_date"),
        is_empty("ncf").alias("ncf_blank"), "ncf_repeated",
        F.coalesce(gap > F.lit(0.01), F.lit(False)).alias("shares_mismatch"))


def quarantined(imported: DataFrame) -> DataFrame:
    """Imported rows with any flag set."""
    return imported.where(F.col("bad_date") | F.col("ncf_blank") | F.col("ncf_repeated")
                          | F.col("shares_mismatch"))


def legacy_customer_import(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_name, ars) pairs of names that are not yet customers."""
    names = raw.select(normalize_name(_set("customer", "paciente")).alias("customer_name"),
                       strip_ws("ars").alias("ars")).where(
        F.col("customer_name").isNotNull() & (F.col("customer_name") != ""))
    known = customers.select(normalize_name("customer_name").alias("customer_name")).distinct()
    return names.join(known, "customer_name", "left_anti").distinct()


def new_customer_rows(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer rows for imported patients, shaped like the customer table.

    A name seen with several insurers gets the first of them in alphabetical order.
    """
    rows = pairs.groupBy("customer_name").agg(F.min("ars").alias("ars")).select(
        F.col("customer_name").alias("name"), "customer_name",
        F.lit("Clientes").alias("customer_group"), F.lit("CUST-").alias("naming_series"),
        F.lit("2").alias("tipo_rnc"), "ars")
    return rows.select(*[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(customers.schema[c].dataType)
        .alias(c) for c in customers.columns])


PRIVATE_PATIENT = "PACIENTE PRIVADO"


def legacy_history(imported: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Imported rows as they go into the invoice tables, with the error that keeps one out.

    Rows already loaded are known by their fiscal number.  Only rows without
    another error are looked up, so blank or repeated numbers meet nowhere.
    """
    fault = (F.when(F.col("bad_date"), "bad date").when(F.col("ncf_blank"), "blank number")
             .when(F.col("ncf_repeated"), "repeated number")
             .when(F.col("shares_mismatch"), "shares mismatch"))
    codes = items.groupBy(normalize_name("item_name").alias("service")).agg(
        F.min("item_code").alias("item_code")).where("service is not null")
    ars = F.col("ars")
    rows = imported.withColumns({"error": fault, "service": normalize_name("servicio")}).join(
        small(codes), "service", "left").select(
        "row_no", "posting_date", normalize_name("customer").alias("customer_name"),
        F.when(ars == PRIVATE_PATIENT, "Clientes Privados").when(ars == "SERVIMERD", "Servimerd")
        .when(ars == "Meds", "Meds").otherwise("Clientes Seguros").alias("tipo_de_factura"),
        F.when(ars != PRIVATE_PATIENT, ars).alias("ars"), "item_code", "ncf",
        "reclamado", "autorizado", "diferencia", "error")
    loaded = invoices.select(strip_ws("ncf").alias("ncf")).where(not_empty("ncf")).distinct()
    sound = rows.where("error is null").drop("error").join(
        loaded.withColumn("error", F.lit("already loaded")), "ncf", "left")
    return rows.where("error is not null").unionByName(sound)


def history_customers(loaded: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer rows for patients of loaded rows who are not yet customers."""
    known = customers.select(normalize_name("customer_name").alias("customer_name"))
    pairs = loaded.select("customer_name", "ars").where(not_empty("customer_name"))
    return new_customer_rows(pairs.join(known, "customer_name", "left_anti"), customers)


def history_invoices(loaded: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """A submitted invoice for each loaded row, named by its fiscal number.

    They continue the sequence of the stored invoices.
    """
    last = invoices.agg(F.max("seq")).first()[0] or 0
    keys = customers.groupBy(normalize_name("customer_name").alias("customer_name")).agg(
        F.min("name").alias("customer"))
    return conform_schema(loaded.join(keys, "customer_name", "left").select(
        _history_name().alias("name"), (F.col("row_no") + last).alias("seq"), "customer",
        F.lit("Clientes").alias("customer_group"), "posting_date", F.lit(1).alias("docstatus"),
        F.lit(False).alias("is_return"), "ncf", "tipo_de_factura", "ars",
        F.col("reclamado").alias("monto_reclamado"), F.col("autorizado").alias("monto_autorizado"),
        "diferencia"))


def history_lines(loaded: DataFrame, items: DataFrame) -> DataFrame:
    """The one line of each loaded row's invoice."""
    known = items.groupBy("item_code").agg(
        F.min(F.struct("item_name", "description", "item_group")).alias("item"))
    return conform_schema(loaded.join(small(known), "item_code", "left").select(
        _history_name().alias("parent"), F.lit(1).alias("idx"), "item_code", "item.*",
        F.lit(1).alias("qty"), F.col("reclamado").alias("rate"), F.col("reclamado").alias("amount"),
        F.col("reclamado").alias("claimed_amount"), F.col("autorizado").alias("authorized_amount"),
        F.col("diferencia").alias("difference_amount")), "sales_invoice_item")


def _history_name():
    return F.concat(F.lit("HIST-"), F.col("ncf"))


PRICE_PATTERN = r"^[0-9]+(\.[0-9]{0,2})?$"


def tariff_import(raw: DataFrame, price_list: str) -> DataFrame:
    """Raw tariff rows as item prices; malformed prices rejected with a reason."""
    cleaned = F.regexp_replace(strip_ws("price"), ",", "")
    good = cleaned.rlike(PRICE_PATTERN)
    reason = (F.when(F.coalesce(cleaned, F.lit("")) == "", F.lit("empty price"))
              .when(~good, F.lit("malformed price")))
    return raw.select(
        "cups", normalize_item_code("item").alias("item_code"),
        F.lit(price_list).alias("price_list"),
        F.when(reason.isNull(), cleaned.try_cast("decimal(18,2)")).alias("price_list_rate"),
        reason.alias("reason"))
