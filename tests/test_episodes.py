"""Gaps in numbers, changes of coverage and merged summaries, against plain versions."""

import datetime as dt
import decimal
import itertools
import random
from collections import defaultdict

import pytest

from billspark.operators import allocation, episodes, rollup
from billspark.plans import analytics
from sqlcheck import duckdb_rows

D = decimal.Decimal


def test_gaps_reach_over_blocks(spark):
    issued = [5, 6, 9, episodes.NUMBERS - 1, episodes.NUMBERS + 2, 5 * episodes.NUMBERS, 5 * episodes.NUMBERS + 1]
    rows = spark.createDataFrame([("B01", n) for n in issued] + [("B02", 7)], "series string, number long")
    got = {tuple(r) for r in episodes.fiscal_number_gaps(rows).collect()}
    assert got == {("B01", f"B01{a + 1:08d}", f"B01{b - 1:08d}", b - a - 1)
                   for a, b in itertools.pairwise(issued) if b - a > 1}


def _best_periods(values, penalty):
    """Every way to cut the months, the best first by cost, number of cuts and their places."""
    ways = []
    for k in range(len(values)):
        for cuts in itertools.combinations(range(1, len(values)), k):
            parts = [values[a:b] for a, b in itertools.pairwise((0, *cuts, len(values)))]
            cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + penalty * k
            ways.append((round(cost, 6), k, cuts))
    return [0, *min(ways)[2]]


def test_coverage_periods_cost_least(spark):
    rng = random.Random(3)
    months = [dt.date(2023, m, 1) for m in range(1, 10)]
    series = {"constant": [80.0] * 9, "one": [85.0], "tie": [0.0, 10.0, 0.0], "step": [80.0] * 4 + [95.0] * 5}
    for i in range(30):
        series[f"random {i}"] = [float(rng.choice((70, 75, 80, 90, 100))) for _ in range(rng.randint(2, 9))]
    rows = [(name, month, v) for name, values in series.items() for month, v in zip(months, values)]
    rng.shuffle(rows)
    found = defaultdict(list)
    for r in episodes.coverage_periods(spark.createDataFrame(
            rows, "ars string, month date, coverage double"), penalty=50).collect():
        found[r.ars].append((r.from_month, r.to_month, r.months, round(r.coverage, 6)))
    for name, values in series.items():
        starts = _best_periods(values, 50)
        want = [(months[a], months[b - 1], b - a, round(sum(values[a:b]) / (b - a), 6))
                for a, b in itertools.pairwise((*starts, len(values)))]
        assert sorted(found[name]) == want, name


def test_payments_cover_the_oldest_claims_in_parts(spark):
    rng = random.Random(8)
    day = lambda: dt.date(2024, 1, rng.randint(1, 28))
    owed = [(p, f"{p}{i:03d}", day(), D(rng.randint(1, 40))) for p in "AB" for i in range(60)]
    paid = [(p, 1000 * ord(p) + i, rng.choice([None, day()]), D(rng.randint(1, 60))) for p in "ABC" for i in range(40)]
    want = {}
    for payer in "ABC":
        queue = [[c, a] for p, c, d, a in sorted(owed, key=lambda r: (r[2], r[1])) if p == payer]
        for p, key, _, money in sorted(paid, key=lambda r: (r[2] is None, r[2] or 0, r[1])):
            while p == payer and money:
                claim, open_ = queue[0] if queue else (None, money)
                want[payer, claim, key] = part = min(open_, money)
                money -= part
                if queue:
                    queue[0][1] -= part
                    if not queue[0][1]:
                        queue.pop(0)
        want |= {(payer, claim, None): rest for claim, rest in queue}
    got = allocation.spread_payments(
        spark.createDataFrame(owed, "payer string, claim string, posting_date date, amount decimal(38,2)"),
        spark.createDataFrame(paid, "payer string, payment_id long, received_on date, amount decimal(38,2)"), part=7)
    rows = got.collect()
    assert {(r.payer, r.claim, r.payment_id): r.amount for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_merged_summaries_are_close_to_the_invoices(spark, request, folder):
    data = request.getfixturevalue(folder)
    invoices = duckdb_rows(data, """
        SELECT nullif(ars, ''), date_trunc('month', posting_date)::DATE, customer, coalesce(claimed, 0)::DOUBLE
        FROM sales_invoice i LEFT JOIN (
          SELECT parent, sum(claimed_amount) AS claimed
          FROM (SELECT DISTINCT parent, idx, claimed_amount FROM sales_invoice_item) GROUP BY parent) l
        ON l.parent = i.name
        WHERE docstatus = 1 AND NOT is_return AND tipo_de_factura IN ('Clientes Seguros', 'Servimerd')""")
    number = lambda month: month.year * 12 + month.month
    ranges = defaultdict(list)
    for last in {r[1] for r in invoices}:
        for ars, month, customer, amount in invoices:
            if 0 <= number(last) - number(month) < 12:
                ranges[ars, last].append((customer, amount))
    rows = analytics.revenue_sketch_rollup(spark, data).collect()
    assert {(r.ars, r.month) for r in rows} == set(ranges) and len(rows) == len(ranges)
    for r in rows:
        held = ranges[r.ars, r.month]
        patients = len({customer for customer, _ in held})
        assert r.invoices == len(held) and abs(r.patients - patients) <= 0.05 * patients
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(a < value for _, a in held) <= (q + 0.01) * len(held)
            assert sum(a <= value for _, a in held) >= (q - 0.01) * len(held)


def test_summaries_answer_shorter_ranges(spark):
    inv = spark.createDataFrame(
        [(f"F{m}{i}", f"c{i}", "A", dt.date(2024, m, 3), 1, False, "Servimerd") for m in (1, 2, 3) for i in range(5)],
        "name string, customer string, ars string, posting_date date, docstatus int, is_return boolean, "
        "tipo_de_factura string")
    lines = spark.createDataFrame([("F10", 1, D(9)), ("F10", 1, D(9))], "parent string, idx int, claimed_amount decimal(18,2)")
    summaries = rollup.monthly_summaries(inv, lines)
    got = rollup.over_months(summaries, summaries, length=2).orderBy("month").collect()
    assert [(r.invoices, round(r.patients), r.p50) for r in got] == [(5, 5, 0.0), (10, 5, 0.0), (10, 5, 0.0)]
