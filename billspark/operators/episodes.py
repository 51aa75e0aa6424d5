"""Invoices over time: missing fiscal numbers, episodes of care, changes of coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billspark.functions.text import strip_ws
from billspark.operators.common import distinct_lines, month_start, not_empty
from billspark.operators.statements import line_amounts

NUMBERS = 1 << 16  # consecutive fiscal numbers searched by one task


def issued_numbers(invoices: DataFrame, legacy: DataFrame) -> DataFrame:
    """Well-formed fiscal numbers of live and old invoices: ``series`` and ``number``, each once."""
    typed = invoices.select("ncf").union(legacy.select("ncf")).union(legacy.select("factura"))
    text = typed.select(strip_ws("ncf").alias("ncf")).where(F.col("ncf").rlike("^[A-Z][0-9]{10}$"))
    return text.select(F.substring("ncf", 1, 3).alias("series"),
                       F.substring("ncf", 4, 8).cast("long").alias("number")).distinct()


def fiscal_number_gaps(numbers: DataFrame) -> DataFrame:
    """Per series, the ranges of numbers between its lowest and highest that were never issued.

    Numbers are searched in blocks of consecutive ones, so a series that holds
    most invoices is the work of many tasks; then the blocks' own first and
    last numbers, at most 1,526 a series, show the gaps that cross a border.
    """
    block = F.floor(F.col("number") / NUMBERS)
    rows = numbers.withColumn("block", block)
    inside = rows.select("series", "number", F.lag("number").over(
        Window.partitionBy("series", "block").orderBy("number")).alias("before"))
    edges = rows.groupBy("series", "block").agg(F.min("number").alias("number"), F.max("number").alias("last"))
    between = edges.select("series", "number", F.lag("last").over(
        Window.partitionBy("series").orderBy("block")).alias("before"))
    whole = lambda number: F.concat("series", F.lpad(number.cast("string"), 8, "0"))
    return inside.union(between).where("number - before > 1").select(
        "series", whole(F.col("before") + 1).alias("first_missing"),
        whole(F.col("number") - 1).alias("last_missing"),
        (F.col("number") - F.col("before") - 1).alias("missing"))


def care_episodes(invoices: DataFrame, lines: DataFrame, idle_days: int = 30) -> DataFrame:
    """Each patient's submitted invoices in episodes; a pause of over ``idle_days`` begins a new one."""
    visits = invoices.where("docstatus = 1 and not is_return and customer_group = 'Clientes'").select(
        "name", "customer", "posting_date", F.nullif("medico", F.lit("")).alias("medico"))
    visits = visits.join(line_amounts(lines).withColumnRenamed("parent", "name"), "name", "left")
    # Dates are whole days apart, so half a day beyond the longest pause decides
    # every case.  Counting in hours keeps daylight saving time out of it.
    at = F.timestamp_seconds(F.unix_date("posting_date") * 86400)
    session = F.session_window(at, f"{24 * idle_days + 12} hours")
    return visits.groupBy("customer", session).agg(
        F.min("posting_date").alias("started_on"), F.max("posting_date").alias("ended_on"),
        F.count(F.lit(1)).alias("invoices"), F.size(F.collect_set("medico")).cast("long").alias("doctors"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("amount")).drop("session_window")


def monthly_coverage(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Percent of the claimed amounts that each insurer authorized, per posting month."""
    heads = invoices.where((F.col("docstatus") == 1) & ~F.col("is_return") & not_empty("ars")
                           & (F.col("tipo_de_factura") == "Clientes Seguros")).select(
        F.col("name").alias("parent"), "ars", month_start("posting_date").alias("month"))
    amounts = lines.select("parent", "idx", "claimed_amount", "authorized_amount").join(heads, "parent")
    sums = distinct_lines(amounts).groupBy("ars", "month").agg(
        F.sum("authorized_amount").alias("authorized"), F.sum("claimed_amount").alias("claimed"))
    share = 100 * F.coalesce(F.col("authorized"), F.lit(0)).cast("double") / F.col("claimed").cast("double")
    return sums.where("claimed > 0").select("ars", "month", share.alias("coverage"))


def _cheapest_cuts(values: Column, penalty: float) -> Column:
    """Start positions of the periods that cost least; see ``coverage_periods``.

    The best way to cut the first months is worked out for every number of
    months, each from the ways for fewer.  Costs are compared to six decimals,
    then the number of periods, then their starts, so ties fall as stated.
    """
    # The squared differences from a mean follow from two running sums.  Taking
    # the first value off all others keeps those sums small, hence exact.
    shifted = F.transform(values, lambda v: v - F.get(values, F.lit(0)))
    way = lambda cost, starts, total, squares: F.struct(
        F.round(cost, 6).alias("rounded"), F.size(starts).alias("periods"), starts.alias("starts"),
        cost.alias("cost"), total.alias("total"), squares.alias("squares"))
    none = way(F.lit(-float(penalty)), F.array().cast("array<int>"), F.lit(0.0), F.lit(0.0))

    def add(ways: Column, value: Column) -> Column:
        last = F.element_at(ways, -1)
        total, squares = last["total"] + value, last["squares"] + value * value
        n = F.size(ways)

        def cut(before: Column, start: Column) -> Column:
            gone = total - before["total"]
            spread = F.greatest(squares - before["squares"] - gone * gone / (n - start), F.lit(0.0))
            return way(before["cost"] + spread + penalty, F.concat(before["starts"], F.array(start)),
                       total, squares)

        return F.concat(ways, F.array(F.array_min(F.transform(ways, cut))))

    return F.aggregate(shifted, F.array(none), add, lambda ways: F.element_at(ways, -1)["starts"])


def coverage_periods(monthly: DataFrame, penalty: float = 50.0) -> DataFrame:
    """Each insurer's months in periods of steady coverage.

    Periods are chosen so that the squared differences between the months'
    coverage and the mean of their period, plus ``penalty`` for each cut, are
    least.  Of equal choices the one with fewest cuts, then with the earliest
    first cut, and so on, is taken.
    """
    series = monthly.groupBy("ars").agg(F.sort_array(F.collect_list(F.struct("month", "coverage"))).alias("s"))
    cut = series.withColumn("starts", _cheapest_cuts(F.col("s.coverage"), penalty))
    periods = cut.select("ars", "s", "starts", F.posexplode("starts").alias("nth", "start"))
    stop = F.coalesce(F.get("starts", F.col("nth") + 1), F.size("s"))
    part = periods.select("ars", F.slice("s", F.col("start") + 1, stop - F.col("start")).alias("s"))
    mean = F.aggregate("s", F.lit(0.0), lambda total, m: total + m["coverage"]) / F.size("s")
    return part.select("ars", F.get("s.month", F.lit(0)).alias("from_month"),
                       F.element_at("s.month", -1).alias("to_month"), F.size("s").alias("months"),
                       mean.alias("coverage"))
