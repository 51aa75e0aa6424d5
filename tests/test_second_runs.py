"""Jobs that change tables find nothing left to do in the tables they wrote."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from billspark.plans import masterdata, pricing
from billspark.sources import storage
from billspark.sources.schemas import TABLES


def _after(spark, data, job, monkeypatch):
    """The job's result, and a folder of tables in which those it wrote replace the old ones."""
    root = tempfile.mkdtemp(prefix="second-run-")
    monkeypatch.setattr(storage, "work_dir", lambda _: root)
    rows = job(spark, data).collect()
    written = {os.path.basename(p): p for p in glob.glob(f"{root}/*/run-*/*")}
    folder = tempfile.mkdtemp(prefix="second-data-")
    for table in TABLES:
        os.symlink(written.get(table, f"{data}/{table}.parquet"), f"{folder}/{table}.parquet")
    return rows, folder, written


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_submitted_invoices_stay_submitted(spark, request, folder, monkeypatch):
    data = request.getfixturevalue(folder)
    first, after, written = _after(spark, data, pricing.invoice_submission_run, monkeypatch)
    passed = {r.name for r in first if r.error is None}
    second = pricing.invoice_submission_run(spark, after).collect()
    assert passed and {r.name for r in second} == {r.name for r in first} - passed
    assert {r.name: r.error for r in second} == {r.name: r.error for r in first if r.error}
    invoices = spark.read.parquet(f"{after}/sales_invoice.parquet")
    assert invoices.count() == spark.read.parquet(f"{data}/sales_invoice.parquet").count()
    assert invoices.where(F.col("name").isin(*passed) & (F.col("docstatus") == 1)).count() == len(passed)
    drawn = spark.read.parquet(written["series"]).agg(F.sum("current")).first()[0]
    assert 0 < drawn <= len(passed)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_merged_patients_stay_merged(spark, request, folder, monkeypatch):
    data = request.getfixturevalue(folder)
    first, after, written = _after(spark, data, masterdata.patient_merge, monkeypatch)
    second = masterdata.patient_merge(spark, after).collect()
    assert {tuple(r) for r in second} == {tuple(r) for r in first if r.conflict}
    gone = {r.name for r in spark.read.parquet(written["absorbed"]).collect()}
    old, new = (spark.read.parquet(f"{where}/billing_customer.parquet") for where in (data, after))
    assert {r.name for r in old.select("name").collect()} - {r.name for r in new.select("name").collect()} == gone
    invoices = spark.read.parquet(f"{after}/sales_invoice.parquet")
    assert invoices.where(F.col("customer").isin(*gone, "")).count() == 0
    assert invoices.count() == spark.read.parquet(f"{data}/sales_invoice.parquet").count()


def test_merge_takes_the_first_filled_value(spark):
    from billspark.operators import merging
    # Made-up patients: one pair can be merged, the other has two member numbers.
    rows = [("P1", "Ana Lora", None, "", None, "F"), ("P2", "ANA LORA", "7", "9", None, "M"),
            ("P3", "Eva Paz", "1", None, None, None), ("P4", "EVA PAZ", "2", "5", None, "F")]
    patients = spark.createDataFrame(rows, "name string, customer_name string, nss string, tax_id string, ars string, "
                                     "gender string").selectExpr("*", "'Clientes' as customer_group", "cast(null as date) as date_of_birth")
    got = merging.merged_patients(patients, merging.merge_groups(patients)).collect()
    assert {tuple(r) for r in got} == {("P1", 2, False, "7", "9", None, "F"), ("P3", 2, True, "1", None, None, None)}
