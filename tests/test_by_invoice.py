"""Lines are dealt to more tasks as a table grows, whatever they compress to."""

from decimal import Decimal

import pytest

from billspark.operators import common, pricing, reports


def test_tasks_follow_the_number_of_lines(spark, monkeypatch):
    lines = spark.range(4000).selectExpr(
        "cast(id % 500 as string) as parent", "cast(id % 8 as int) as idx", "'Sonar' as item_group",
        *[f"cast(2 as decimal(18,2)) as {c}" for c in reports.LINE_AMOUNTS])
    invoices = spark.range(250).selectExpr("cast(id as string) as name", "1 as docstatus")
    detail = lambda: reports._kept_lines(invoices, lines, [], ["item_group", *reports.LINE_AMOUNTS])
    assert detail().rdd.getNumPartitions() < 40
    monkeypatch.setattr(common, "TASK_LINES", 100)
    assert detail().rdd.getNumPartitions() == 40
    assert detail().count() == lines.join(invoices, lines.parent == invoices.name).select("parent", "idx").distinct().count()
    assert reports.revenue_summary(invoices, lines).first().claimed_amount == 2 * Decimal(detail().count())


@pytest.fixture
def billing(spark, monkeypatch):
    """Made-up invoices and lines, enough lines for 40 tasks."""
    monkeypatch.setattr(common, "TASK_LINES", 100)
    money = [f"cast({n} as decimal(18,2)) as {c}" for n, c in enumerate(
        ("rate", "amount", "claimed_amount", "authorized_amount", "difference_amount"), 2)]
    lines = spark.range(4000).selectExpr(
        "cast(id % 500 as string) as parent", "cast(id % 8 as int) as idx", "'S1' as item_code", "'Sonar' as item_name",
        "'Sonar' as item_group", "cast(1 as decimal(9,2)) as qty", "cast(0 as decimal(9,2)) as discount_percentage",
        "cast(85 as decimal(9,2)) as cobertura", *money)
    invoices = spark.range(250).selectExpr(
        "cast(id as string) as name", "1 as docstatus", "'Ana' as customer", "date'2024-05-06' as posting_date",
        "'D1' as medico", "true as referido", "'Centro' as centro_de_salud", "'Clientes Seguros' as tipo_de_factura",
        "'ARS X' as ars", "cast(85 as decimal(9,2)) as cobertura")
    return invoices, lines


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def _sorted_join(rows):
    """Whether lines and invoices are both dealt and sorted, with neither sent to every task."""
    return "SortMergeJoin [parent" in _plan(rows) and "BroadcastHashJoin [parent" not in _plan(rows)


def test_referral_discount_joins_in_bounded_tasks(spark, billing):
    rules = spark.createDataFrame([("S1", "descuento", 1, 15)], "item string, rule_type string, idx int, discount int")
    priced = pricing.referral_discount(*billing, rules)
    assert _sorted_join(priced)
    assert [tuple(r) for r in priced.groupBy("discount_percentage").count().collect()] == [(15, 500)]


def test_revenue_summary_joins_in_bounded_tasks(billing):
    summary = reports.revenue_summary(*billing)
    assert _sorted_join(summary)
    assert summary.first().qty == 500


def test_revenue_total_joins_in_bounded_tasks(billing):
    report = reports.revenue_summary_with_total(reports.revenue_summary(*billing))
    assert _sorted_join(report)
    assert [(r.is_total, r.qty) for r in report.orderBy("is_total").collect()] == [(False, 500), (True, 500)]


def _commissions(spark, billing):
    return reports.doctor_commissions(*billing, spark.createDataFrame([("D1", 10)], "name string, referido int"))


def test_commissions_are_numbered_in_as_many_tasks_as_the_lines_need(spark, billing):
    report = _commissions(spark, billing)
    assert report.rdd.getNumPartitions() == 40
    assert [r.ord for r in report.orderBy("ord").collect()] == list(range(1, 501))


def test_commission_total_reads_as_many_tasks_as_the_lines_need(spark, billing):
    report = reports.commission_report_with_total(_commissions(spark, billing))
    assert report.rdd.getNumPartitions() >= 40
    assert report.where("is_total").first().amount == 3 * 500


def test_coverage_split_joins_in_bounded_tasks(billing):
    split = pricing.coverage_split(*billing)
    assert _sorted_join(split)
    assert split.count() == split.where("claimed_amount = 2 and authorized_amount = 1.7").count() == 500
