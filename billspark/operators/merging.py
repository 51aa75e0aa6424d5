"""Patients recorded twice, merged into one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.operators.common import not_empty
from billspark.operators.validation import patient_duplicates

FIELDS = ("nss", "tax_id", "ars", "gender")


def merge_groups(customers: DataFrame) -> DataFrame:
    """Every patient recorded more than once: ``name``, the record that stays (``cluster``) and ``conflict``.

    Records with two different member numbers may be different people; such a
    group is marked as a conflict and stays as it is.
    """
    members = patient_duplicates(customers).join(customers.select("name", "nss"), "name")
    filled = F.when(not_empty("nss"), F.col("nss"))
    groups = members.groupBy("cluster").agg(
        F.coalesce(F.min(filled) < F.max(filled), F.lit(False)).alias("conflict"))
    return members.select("name", "cluster", "size").join(groups, "cluster")


def merged_patients(customers: DataFrame, members: DataFrame) -> DataFrame:
    """One row per group with the first filled value of each field; as stored in a conflict."""
    # In a conflict only the record that stays counts, which leaves its values alone.
    own = members.where("not conflict or name = cluster").join(customers.select("name", *FIELDS), "name")
    first = lambda c: F.min_by(c, F.when(not_empty(c), F.col("name")))
    stored = lambda c: F.max(F.when(F.col("name") == F.col("cluster"), F.col(c)))
    return own.groupBy(F.col("cluster").alias("name")).agg(
        F.max("size").alias("records"), F.max("conflict").alias("conflict"),
        *[F.when(F.max("conflict"), stored(c)).otherwise(first(c)).alias(c) for c in FIELDS])


def absorbed(members: DataFrame) -> DataFrame:
    """The records that are given up, each with the one that takes its place."""
    return members.where("not conflict and name <> cluster").select("name", F.col("cluster").alias("kept"))


def apply_merge(customers: DataFrame, merged: DataFrame, gone: DataFrame) -> DataFrame:
    """Customers without the absorbed records, the remaining ones with the merged values."""
    new = merged.where("not conflict").select("name", F.struct(*FIELDS).alias("_new"))
    rest = customers.join(gone.select("name"), "name", "left_anti").join(new, "name", "left")
    return rest.select(*[(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) if c in FIELDS
                          else F.col(c)).alias(c) for c in customers.columns])


def move_invoices(invoices: DataFrame, gone: DataFrame) -> DataFrame:
    """Invoices of absorbed records under the record that remains."""
    to = gone.select(F.col("name").alias("customer"), "kept")
    return invoices.join(to, "customer", "left").withColumn(
        "customer", F.coalesce("kept", "customer")).select(invoices.columns)
