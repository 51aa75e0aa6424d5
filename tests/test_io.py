import datetime as dt
import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from billspark.operators import common
from billspark.plans import io
from billspark.sources import documents
from billspark.sources.schemas import TABLES
from billspark.sources.snapshot import read_snapshot, snapshot_tables, snapshot_stamp
from billspark.sources.tables import Tables
from billspark.sources.upsert import upsert_rows
from sqlcheck import normalize_rows


def _rows(df):
    return normalize_rows(tuple(r) for r in df.collect())


def test_document_round_trip_and_rejects(spark, odd):
    folder = tempfile.mkdtemp(prefix="docs-")
    docs = io.export_invoice_documents(spark, odd, folder)
    t = Tables(spark, odd)
    assert docs.count() == t.sales_invoice.count()
    # A made-up malformed document next to the exported ones.
    with open(os.path.join(folder, "documents", "broken.txt"), "w") as fh:
        fh.write('{"name": "FACT-BROKEN", "items": [\n')
    parsed = io.invoice_document_import(spark, f"{folder}/documents")
    assert _rows(parsed["sales_invoice"]) == _rows(t.sales_invoice)
    assert _rows(parsed["sales_invoice_item"]) == _rows(t.sales_invoice_item.distinct())
    assert _rows(parsed["invoice_payment"]) == _rows(t.invoice_payment)
    assert parsed["rejects"].count() == 1


def test_exported_files_are_compressed_and_bounded(spark, odd, monkeypatch):
    monkeypatch.setattr(documents, "FILE_DOCUMENTS", 5)
    folder = tempfile.mkdtemp(prefix="docs-")
    docs = io.export_invoice_documents(spark, odd, folder)
    files = [f for f in os.listdir(f"{folder}/documents") if f.startswith("part-")]
    assert all(f.endswith(".gz") for f in files) and len(files) * 5 >= docs.count() > 5
    for name in files:
        with gzip.open(f"{folder}/documents/{name}", "rt", encoding="utf-8") as lines:
            assert all(json.loads(line)["name"] for line in lines)


def test_documents_gather_lines_in_as_many_tasks_as_they_need(odd, spark, monkeypatch):
    t = Tables(spark, odd)
    export = lambda: documents.invoice_documents(t.sales_invoice, t.sales_invoice_item, t.invoice_payment)
    before = sorted(map(tuple, export().collect()))
    tasks = t.sales_invoice_item.count() // 1000
    monkeypatch.setattr(common, "TASK_LINES", 1000)
    docs = export()
    assert f", {tasks}), REPARTITION_BY_NUM" in docs._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, docs.collect())) == before


def test_documents_keep_nulls_scale_and_order(spark, odd):
    t = Tables(spark, odd)
    docs = documents.invoice_documents(t.sales_invoice, t.sales_invoice_item, t.invoice_payment)
    sample = json.loads(docs.where(F.get_json_object("doc", "$.items[1]").isNotNull())
                        .first().doc)
    idx = [item["idx"] for item in sample["items"]]
    assert idx == sorted(idx)
    assert "amended_from" in sample
    assert len(sample["posting_date"]) == 10


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    schema = "name string, seq bigint, payment_status string"
    table = spark.createDataFrame([("a", 1, "UNPAID"), ("b", 2, "UNPAID")], schema)
    changes = spark.createDataFrame(
        [("a", 5, "PAID"), ("a", 3, "PARTIALLY PAID"), ("c", 7, "UNPAID")], schema)
    once = upsert_rows(table, changes, "name", "seq")
    twice = upsert_rows(once, changes, "name", "seq")
    want = [("a", 5, "PAID"), ("b", 2, "UNPAID"), ("c", 7, "UNPAID")]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_snapshot_round_trip_and_same_stamp_replaces_only_it(spark, odd):
    t = Tables(spark, odd)
    root = tempfile.mkdtemp(prefix="snap-")
    at1, at2 = dt.datetime(2024, 5, 1, 7, 5), dt.datetime(2024, 5, 2, 7, 5)
    tables = {name: t.read(name) for name in TABLES}
    counts = {r.table: r.rows for r in snapshot_tables(tables, root, at1).collect()}
    assert counts == {name: df.count() for name, df in tables.items()}
    snapshot_tables({"medico": tables["medico"]}, root, at2)
    snapshot_tables({"medico": tables["medico"].limit(1)}, root, at2)
    assert read_snapshot(spark, root, "medico", snapshot_stamp(at2)).count() == 1
    again = read_snapshot(spark, root, "medico", snapshot_stamp(at1))
    assert _rows(again) == _rows(tables["medico"])
    assert snapshot_stamp(at1) == "2024_05_01_0705"


def test_parse_invoice_json_column_with_a_bad_document(spark, odd):
    t = Tables(spark, odd)
    docs = documents.invoice_documents(t.sales_invoice, t.sales_invoice_item, t.invoice_payment)
    # A made-up truncated document.
    bad = spark.createDataFrame([("X", '{"name": "X", "items": [')], "name string, doc string")
    parsed = documents.parse_invoice_json(docs.unionByName(bad), "doc")
    headers, lines, payments, rejects = documents.split_documents(parsed)
    assert _rows(headers) == _rows(t.sales_invoice)
    assert _rows(lines) == _rows(t.sales_invoice_item.distinct())
    assert rejects.count() == 1


def test_group_change_clears_patient_fields(spark):
    from billspark.operators.masterdata import apply_group_changes, last_group_requests
    cols = ("name string, customer_name string, customer_group string, naming_series string, "
            "tax_id string, tipo_rnc string, ars string, nss string, gender string, edad int, "
            "date_of_birth date, amount_based_on string")
    # Made-up customers for the test.
    customers = spark.createDataFrame(
        [("c1", "A", "Clientes", "CUST-", None, "2", "ARS X", "1", "F", 30, None, None),
         ("c2", "B", "Clientes", "CUST-", None, "2", "ARS X", "2", "M", 40, None, None)], cols)
    requests = spark.createDataFrame(
        [(3, "c1", "Proveedores"), (1, "c1", "Proveedores"), (2, "c1", "Clientes"),
         (2, "c1", "Clientes"), (1, "c2", "Clientes"), (4, "nobody", "Clientes")],
        "seq bigint, customer string, customer_group string")
    changes = last_group_requests(customers, requests)
    assert {r.name: r.changes for r in changes.collect()} == {"c1": 3, "c2": 0}
    got = {r.name: r for r in apply_group_changes(customers, changes).collect()}
    assert (got["c1"].customer_group, got["c1"].nss, got["c1"].edad, got["c1"].tipo_rnc,
            got["c1"].naming_series) == ("Proveedores", None, None, "1", "PROV-")
    assert (got["c2"].nss, got["c2"].edad) == ("2", 40)


def test_work_dir_follows_session_checkpoint_dir_and_writes_never_overwrite(spark):
    import pytest as _pytest

    from billspark.sources.storage import new_run_dir, work_dir, write_version
    root = work_dir(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    run = new_run_dir(spark, "probe")
    assert run.startswith(root + "/probe/run-") and run != new_run_dir(spark, "probe")
    df = spark.createDataFrame([(1,)], "x int")
    assert write_version(df, f"{run}/t").count() == 1
    with _pytest.raises(Exception):
        write_version(df, f"{run}/t")


def test_scan_table_projects_and_filters(spark, odd):
    from billspark.sources.tables import scan_table
    df = scan_table(spark, odd, "sales_invoice", ["name", "docstatus"], F.col("docstatus") == 1)
    assert df.columns == ["name", "docstatus"]
    assert {r.docstatus for r in df.collect()} == {1}


def test_snapshot_with_the_same_stamp_replaces_only_itself(spark, sf001):
    import datetime as dt

    from billspark.plans.io import table_snapshot
    from billspark.sources.storage import new_run_dir
    root = new_run_dir(spark, "snapshots")
    for hour in (1, 2, 2):
        counts = table_snapshot(spark, sf001, dt.datetime(2024, 5, 6, hour), root)
    rows = {r["table"]: r["rows"] for r in counts.collect()}["medico"]
    kept = spark.read.parquet(f"{root}/medico").groupBy("snapshot").count().collect()
    assert {r["snapshot"]: r["count"] for r in kept} == {
        "2024_05_06_0100": rows, "2024_05_06_0200": rows}
