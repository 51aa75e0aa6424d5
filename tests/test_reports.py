import datetime as dt
import decimal

from pyspark.sql import functions as F

from billspark.operators import reports as ops
from billspark.plans import reports as plans
from sqlcheck import assert_same_rows

D = decimal.Decimal


def test_revenue_summary_matches_sql(spark, sf01):
    assert_same_rows(plans.revenue_summary(spark, sf01), sf01, plans.REVENUE_SUMMARY_SQL)


def test_revenue_summary_odd_rows(spark, odd):
    assert_same_rows(plans.revenue_summary(spark, odd), odd, plans.REVENUE_SUMMARY_SQL)


def test_revenue_detail_matches_sql(spark, sf001):
    assert_same_rows(plans.revenue_detail(spark, sf001), sf001, plans.REVENUE_DETAIL_SQL)


def test_summary_equals_detail_regrouped(spark, sf01):
    detail = plans.revenue_detail(spark, sf01, "2023-03-01", "2024-02-29")
    regrouped = ops.summarize_revenue(detail)
    summary = plans.revenue_summary(spark, sf01, "2023-03-01", "2024-02-29")
    assert sorted(map(tuple, regrouped.collect()), key=str) == sorted(
        map(tuple, summary.collect()), key=str)


def test_with_total_matches_sql(spark, sf01):
    assert_same_rows(plans.revenue_summary_with_total(spark, sf01), sf01,
                     plans.REVENUE_SUMMARY_WITH_TOTAL_SQL)


def test_detail_with_total_matches_sql(spark, odd):
    assert_same_rows(plans.revenue_detail_with_total(spark, odd), odd,
                     plans.REVENUE_DETAIL_WITH_TOTAL_SQL)


def test_commissions_match_sql(spark, sf01):
    assert_same_rows(plans.doctor_commissions(spark, sf01), sf01, plans.DOCTOR_COMMISSIONS_SQL)


def test_commission_total_and_monthly_match_sql(spark, odd):
    assert_same_rows(plans.commission_report_with_total(spark, odd), odd,
                     plans.COMMISSION_REPORT_WITH_TOTAL_SQL)
    assert_same_rows(plans.doctor_commission_monthly(spark, odd), odd,
                     plans.DOCTOR_COMMISSION_MONTHLY_SQL)


def test_insurer_month_and_periods_match_sql(spark, odd):
    assert_same_rows(plans.revenue_by_insurer_month(spark, odd), odd,
                     plans.REVENUE_BY_INSURER_MONTH_SQL)
    assert_same_rows(plans.report_default_period(spark, odd), odd,
                     plans.REPORT_DEFAULT_PERIOD_SQL)


def _invoices(spark, rows):
    return spark.createDataFrame(rows, "name string, customer string, posting_date date, "
                                       "docstatus int, medico string")


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "parent string, idx int, item_name string, item_group string, amount decimal(18,2), "
              "claimed_amount decimal(18,2), authorized_amount decimal(18,2), "
              "cobertura decimal(9,2), difference_amount decimal(18,2)")


def test_date_filters_differ_between_reports(spark):
    inv = _invoices(spark, [("A", "c", dt.date(2024, 1, 1), 1, "Dr"),
                            ("B", "c", dt.date(2024, 3, 1), 1, "Dr")])
    lines = _lines(spark, [("A", 1, "x", "G", D("10"), D("10"), D("8"), D("80"), D("2")),
                           ("B", 1, "x", "G", D("10"), D("10"), D("8"), D("85"), D("2"))])
    docs = spark.createDataFrame([("Dr", D("12.5"))], "name string, referido decimal(9,2)")
    # Revenue ignores a lone from_date; commissions apply it.
    assert ops.revenue_detail(inv, lines, from_date="2024-02-01").count() == 2
    assert ops.commission_lines(inv, lines, docs, from_date="2024-02-01").count() == 1


def test_summary_counts_lines_and_sums_percent(spark):
    inv = _invoices(spark, [("A", "c", dt.date(2024, 1, 1), 1, None)])
    lines = _lines(spark, [("A", 1, "x", "G", D("1"), D("1"), D("1"), D("80"), D("0")),
                           ("A", 2, "x", "G", D("1"), D("1"), D("1"), D("85"), D("0")),
                           ("A", 2, "x", "G", D("1"), D("1"), D("1"), D("85"), D("0"))])
    row = ops.revenue_summary(inv, lines).collect()[0]
    assert row.qty == 2 and row.cobertura == D("165.00")


def test_commission_amount_and_unknown_doctor(spark):
    inv = _invoices(spark, [("A", "c", dt.date(2024, 1, 1), 1, "Dr"),
                            ("B", "c", dt.date(2024, 1, 1), 1, "Nobody")])
    lines = _lines(spark, [("A", 1, "x", "G", D("1000"), None, None, None, None),
                           ("B", 1, "x", "G", D("1000"), None, None, None, None)])
    docs = spark.createDataFrame([("Dr", D("12.5"))], "name string, referido decimal(9,2)")
    rows = ops.doctor_commissions(inv, lines, docs).collect()
    assert len(rows) == 1 and rows[0].comision == D("125") and rows[0].ord == 1


def test_empty_summary_has_no_total(spark):
    inv = _invoices(spark, [("A", "c", dt.date(2024, 1, 1), 0, None)])
    lines = _lines(spark, [("A", 1, "x", "G", D("1"), D("1"), D("1"), D("1"), D("0"))])
    assert ops.revenue_summary_with_total(ops.revenue_summary(inv, lines)).count() == 0


def test_commission_order_is_gapless_under_any_slicing(spark, sf01):
    from billspark.operators.ordering import number_rows
    t = spark.read.parquet(f"{sf01}/sales_invoice.parquet").select("name", "posting_date")
    for slices in (1, 3, 7):
        got = number_rows(t, ["posting_date", "name"], out="rn", slices=slices)
        ranks = got.agg(F.min("rn"), F.max("rn"), F.countDistinct("rn"), F.count("*")).first()
        n = t.count()
        assert tuple(ranks) == (1, n, n, n)


def test_commission_rows_come_out_in_order(spark, sf01):
    ords = [r.ord for r in plans.doctor_commissions(spark, sf01).select("ord").collect()]
    assert ords == sorted(ords) and ords[0] == 1
