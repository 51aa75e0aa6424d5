"""Items that are usually billed together, and invoices that lack one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.operators.common import small


def baskets(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """The set of item codes on each submitted patient invoice that has lines."""
    heads = invoices.where("docstatus = 1 and not is_return and customer_group = 'Clientes'").select(
        F.col("name").alias("parent"))
    return lines.select("parent", "item_code").join(heads, "parent").groupBy(
        F.col("parent").alias("name")).agg(F.collect_set("item_code").alias("items"))


def companions(sets: DataFrame, min_invoices: int = 20, min_share: float = 0.3) -> DataFrame:
    """Items found on at least ``min_share`` of the invoices with another item.

    ``held_item``, ``missing_item`` and ``share``; only items on at least
    ``min_invoices`` invoices count as held.  Pairs are counted within each
    task first, so what is shuffled grows with the catalogue, not the invoices.
    """
    held = sets.select(F.explode("items").alias("held_item"), "items")
    pairs = held.select("held_item", F.explode("items").alias("missing_item")).groupBy(
        "held_item", "missing_item").agg(F.count(F.lit(1)).alias("both"))
    alone = pairs.where("held_item = missing_item").select("held_item", F.col("both").alias("n")).where(
        F.col("n") >= min_invoices)
    share = F.col("both").cast("double") / F.col("n")
    return pairs.where("held_item <> missing_item").join(alone, "held_item").select(
        "held_item", "missing_item", share.alias("share")).where(F.col("share") >= min_share)


def missing_companions(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per invoice, the companions that it lacks, each with the held item that speaks most for it."""
    rules = pairs.groupBy("held_item").agg(
        F.collect_list(F.struct("missing_item", "share")).alias("expected"))
    held = sets.select("name", "items", F.explode("items").alias("held_item")).join(small(rules), "held_item")
    lacking = held.select("name", "held_item", F.explode(F.filter(
        "expected", lambda e: ~F.array_contains("items", e["missing_item"]))).alias("e"))
    best = F.min(F.struct((-F.col("e.share")).alias("less"), "held_item"))
    return lacking.groupBy("name", F.col("e.missing_item").alias("missing_item")).agg(best.alias("best")).select(
        "name", "missing_item", "best.held_item", (-F.col("best.less")).alias("share"))
