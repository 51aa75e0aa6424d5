"""Approximate aggregates checked against exact answers computed by brute force."""

import bisect
from collections import defaultdict

import pytest

from billspark.plans import analytics
from billspark.sources.tables import Tables
from sqlcheck import duckdb_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_patients_within_five_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = {(a, m): n for a, m, n in duckdb_rows(data, analytics.DISTINCT_PATIENTS_EXACT_SQL)}
    got = {(r.ars, r.month): r.patients
           for r in analytics.distinct_patients_approx(spark, data).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_within_one_percent_rank(spark, request, folder):
    data = request.getfixturevalue(folder)
    t = Tables(spark, data)
    submitted = {r.name for r in t.sales_invoice.where("docstatus = 1").select("name").collect()}
    amounts = defaultdict(list)
    for r in t.sales_invoice_item.select("parent", "idx", "item_group", "claimed_amount") \
            .distinct().collect():
        if r.parent in submitted and r.claimed_amount is not None:
            amounts[r.item_group].append(float(r.claimed_amount))
    got = {r.item_group: r for r in analytics.invoice_amount_quantiles(spark, data).collect()}
    assert set(got) == set(amounts)
    for group, values in amounts.items():
        values.sort()
        row = got[group]
        assert row.lines == len(values)
        shares = [bisect.bisect_right(values, x) / len(values) for x in values]
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            share = bisect.bisect_right(values, v) / len(values)
            # In a small group no value may reach 1%; then it must be the closest rank.
            best = min(abs(s - q) for s in shares)
            assert abs(share - q) <= max(0.01, best) + 1e-12, (group, q, share)
