"""Money an insurer paid, spread over its claims in order of age.

Claims and payments of a payer each fill a line of money, one after the
other.  A payment covers a claim where their stretches overlap.  Every
overlap ends where a claim or a payment ends, so it is found from those ends
alone: in their common order, the claim and the payment that an end belongs
to are the next ones to end.  No claim is compared with every payment.

A payer may hold a third of all claims, so sums and look-aheads run over
parts of consecutive rows and are carried from part to part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billspark.operators.claims import claims
from billspark.operators.ordering import number_rows
from billspark.operators.statements import line_amounts

PART = 10_000  # rows of one payer handled by one task
_MONEY = "decimal(38,2)"


def _stretches(rows: DataFrame, order_by: list[str], part: int) -> DataFrame:
    """Rows (``payer``, ``amount``, ...) with where each begins and ends on its payer's line."""
    numbered = number_rows(rows, order_by, group_by="payer", out="ord").withColumn(
        "part", F.floor((F.col("ord") - 1) / part))
    before = Window.partitionBy("payer").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opening = numbered.groupBy("payer", "part").agg(F.sum("amount").alias("moved")).select(
        "payer", "part", F.coalesce(F.sum("moved").over(before), F.lit(0)).alias("opening"))
    running = F.sum("amount").over(Window.partitionBy("payer", "part").orderBy("ord"))
    end = (F.col("opening") + F.col("running")).cast(_MONEY)
    return numbered.withColumn("running", running).join(opening, ["payer", "part"]).withColumn(
        "end", end).withColumn("begin", (F.col("end") - F.col("amount")).cast(_MONEY))


def _next_in_order(rows: DataFrame, columns: list[str], part: int) -> DataFrame:
    """Fill each of ``columns`` with its next value at or after the row, per payer in order of ``ord``."""
    rows = rows.withColumn("part", F.floor((F.col("ord") - 1) / part))
    ahead = Window.partitionBy("payer", "part").orderBy("ord").rowsBetween(0, Window.unboundedFollowing)
    later = Window.partitionBy("payer").orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    firsts = rows.groupBy("payer", "part").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("ord"))).alias(c) for c in columns])
    firsts = firsts.select("payer", "part", *[
        F.first(c, ignorenulls=True).over(later).alias(f"later_{c}") for c in columns])
    rows = rows.select("payer", "part", *[F.first(c, ignorenulls=True).over(ahead).alias(c) for c in columns])
    return rows.join(firsts, ["payer", "part"]).select(
        "payer", *[F.coalesce(c, f"later_{c}").alias(c) for c in columns])


def spread_payments(owed: DataFrame, paid: DataFrame, part: int = PART) -> DataFrame:
    """Per payer, payments covering claims one after the other.

    ``owed`` has ``payer``, ``claim``, ``posting_date`` and ``amount``, ``paid``
    has ``payer``, ``payment_id``, ``received_on`` and ``amount``; amounts are
    above 0.  A row of the result is money going from a payment to a claim.
    What stays open of a claim has no payment, what is left of a payment no claim.
    """
    owed = _stretches(owed, ["posting_date", "claim"], part).select(
        "payer", F.struct("claim", "begin", "end").alias("debt"))
    paid = _stretches(paid.withColumn("undated", F.col("received_on").isNull()),
                      ["undated", "received_on", "payment_id"], part).select(
        "payer", F.struct("payment_id", "begin", "end").alias("money"))
    ends = owed.withColumn("money", F.lit(None).cast(paid.schema["money"].dataType)).unionByName(
        paid.withColumn("debt", F.lit(None).cast(owed.schema["debt"].dataType)))
    ends = ends.select("payer", "debt", "money", F.coalesce("debt.end", "money.end").alias("at"),
                       F.col("debt").isNull().alias("is_money"))
    totals = ends.groupBy("payer").agg(
        F.coalesce(F.max("debt.end"), F.lit(0)).cast(_MONEY).alias("all_debt"),
        F.coalesce(F.max("money.end"), F.lit(0)).cast(_MONEY).alias("all_money"))
    met = _next_in_order(number_rows(ends, ["at", "is_money"], group_by="payer", out="ord"),
                         ["debt", "money"], part).join(totals, "payer")
    # Past its last claim, a payer's money meets no debt, and the other way round.
    begin = F.greatest(F.coalesce("debt.begin", "all_debt"), F.coalesce("money.begin", "all_money"))
    amount = F.least("debt.end", "money.end") - begin
    return met.select("payer", "debt.claim", "money.payment_id", amount.cast(_MONEY).alias("amount")).where(
        "amount > 0")


def claims_and_payments(invoices: DataFrame, lines: DataFrame,
                        payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Submitted claims with their amounts, and the payments that name one of them."""
    heads = claims(invoices).where("docstatus = 1 and not is_return").select(
        F.col("name").alias("claim"), F.col("customer").alias("payer"), "posting_date")
    own = lines.join(heads.select(F.col("claim").alias("parent")), "parent", "left_semi")
    owed = heads.join(line_amounts(own).withColumnRenamed("parent", "claim"), "claim").select(
        "payer", "claim", "posting_date", F.col("total").cast(_MONEY).alias("amount"))
    paid = payments.distinct().join(heads.select("claim", "payer"), "claim").select(
        "payer", "payment_id", "received_on", F.col("amount").cast(_MONEY).alias("amount"))
    return owed.where("amount > 0"), paid.where("amount > 0")
