"""The month-partitioned layout gives the same reports and prunes months."""

import contextlib
import io as stdio
import os
import tempfile

import pytest

from billspark.plans import pricing, reports
from billspark.sources.layout import write_by_month
from sqlcheck import normalize_rows


@pytest.fixture(scope="module")
def laid_out(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "data")
    write_by_month(spark, sf01, out)
    return out


def _rows(df):
    return normalize_rows(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job,args", [
    (reports.revenue_summary, ("2023-03-10", "2023-05-20")),
    (reports.revenue_detail, ("2023-03-10", "2023-05-20")),
    (reports.doctor_commissions, ("2024-02-02", None)),
    (reports.revenue_summary, (None, None)),
    (pricing.coverage_split, ()),
])
def test_same_results_on_both_layouts(spark, sf01, laid_out, job, args):
    assert _rows(job(spark, laid_out, *args)) == _rows(job(spark, sf01, *args))


def test_date_range_prunes_month_partitions(spark, laid_out):
    out = stdio.StringIO()
    with contextlib.redirect_stdout(out):
        reports.revenue_summary(spark, laid_out, "2023-03-10", "2023-05-20").explain("formatted")
    plan = out.getvalue()
    assert plan.count("PartitionFilters: [isnotnull(posting_month") == 2, plan


def test_streams_run_on_the_month_layout(spark, laid_out):
    from billspark.plans import streams
    assert _rows(streams.revenue_summary_stream(spark, laid_out)) == _rows(
        reports.revenue_summary(spark, laid_out))
    numbered = streams.invoice_numbering_stream(spark, laid_out)
    assert numbered.count() == spark.read.parquet(f"{laid_out}/sales_invoice.parquet").count()
