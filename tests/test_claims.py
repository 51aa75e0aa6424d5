import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from billspark.operators import chains
from billspark.operators import claims as ops
from billspark.plans import numbering
from sqlcheck import assert_same_rows

D = decimal.Decimal


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_numbering_jobs_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(numbering.invoice_numbering(spark, data), data,
                     numbering.INVOICE_NUMBERING_SQL)
    assert_same_rows(numbering.fiscal_number_assignment(spark, data), data,
                     numbering.FISCAL_NUMBER_ASSIGNMENT_SQL)
    assert_same_rows(numbering.ncf_duplicate_audit(spark, data), data,
                     numbering.NCF_DUPLICATE_AUDIT_SQL)


INV = ("name string, seq bigint, customer string, customer_group string, posting_date date, "
       "docstatus int, is_return boolean, tipo_de_factura string, ars string, "
       "payment_status string, monto_autorizado decimal(18,2), diferencia decimal(18,2), "
       "amended_from string")
LINES = "parent string, idx int, paid_sales_invoices string, amount decimal(18,2)"
CUST = "name string, customer_group string, amount_based_on string"


def _inv(name, seq=1, tipo="Clientes Seguros", ars="ARS A", status="UNPAID", auth=None,
         dif=None, ret=False, docstatus=1, amended_from=None):
    return (name, seq, "ARS A" if tipo == "Proveedores" else "c", "Clientes"
            if tipo != "Proveedores" else "Proveedores", dt.date(2024, 1, 5), docstatus, ret,
            tipo, ars, status, auth, dif, amended_from)


def test_consolidation_counts_repeats_and_unknown_names(spark):
    inv = spark.createDataFrame([_inv("a", auth=D("100")), _inv("C", tipo="Proveedores")], INV)
    lines = spark.createDataFrame([("C", 1, "a,a,x", None)], LINES)
    cust = spark.createDataFrame([("ARS A", "Proveedores", "Authorized Amount")], CUST)
    row = ops.consolidate_claims(inv, lines, cust).collect()[0]
    assert row.amount == D("200") and row.print_qty == 3 and row.error is None


def test_return_claim_has_negative_qty_positive_amount(spark):
    inv = spark.createDataFrame([_inv("a", dif=D("200")),
                                 _inv("C", tipo="Proveedores", ret=True)], INV)
    lines = spark.createDataFrame([("C", 1, "a", None)], LINES)
    cust = spark.createDataFrame([("ARS A", "Proveedores", "Difference Amount")], CUST)
    row = ops.consolidate_claims(inv, lines, cust).collect()[0]
    assert row.qty == D("-1") and row.amount == D("200")


def test_settlement_stops_at_first_blank_entry(spark):
    inv = spark.createDataFrame(
        [_inv(n) for n in "abc"] + [_inv("C", tipo="Proveedores")], INV)
    lines = spark.createDataFrame([("C", 1, "a,,b", None), ("C", 2, "c", None)], LINES)
    ev = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "Sales Invoice", "C", "submit")],
        "seq bigint, event_time timestamp, doctype string, docname string, action string")
    got = {r.name: r.status for r in ops.settle_claims(inv, lines, ev).collect()}
    assert got == {"a": "PAID"}
    got = {r.name for r in ops.settle_claims(inv, lines, ev, stop_at_blank=False).collect()}
    assert got == {"a", "b", "c"}


def test_cancel_of_return_claim_pays_and_late_event_loses(spark):
    inv = spark.createDataFrame([_inv("a"), _inv("C", tipo="Proveedores", ret=True)], INV)
    lines = spark.createDataFrame([("C", 1, "a", None)], LINES)
    ev = spark.createDataFrame(
        [(5, dt.datetime(2024, 1, 2), "Sales Invoice", "C", "cancel"),
         (9, dt.datetime(2024, 1, 1), "Sales Invoice", "C", "submit")],
        "seq bigint, event_time timestamp, doctype string, docname string, action string")
    row = ops.settle_claims(inv, lines, ev).collect()[0]
    assert (row.status, row.last_seq) == ("PAID", 5)


def _brute_chains(rows):
    link = {n: a for n, a in rows}
    out = {}
    for n in link:
        seen, cur, depth = set(), n, 0
        while True:
            if cur in seen:
                out[n] = (None, None)
                break
            seen.add(cur)
            nxt = link.get(cur)
            if not nxt or nxt not in link:
                out[n] = (cur, depth)
                break
            cur, depth = nxt, depth + 1
    return out


def test_amendment_chains_match_brute_force(spark):
    rows = [("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"),
            ("f", "e"), ("g", "f"), ("h", "g"), ("x", "missing"), ("y", ""), ("z", "x"),
            ("p", "q"), ("q", "p"), ("s", "p"), ("t", "t"), ("u", "s"), ("v", "h")]
    df = spark.createDataFrame([_inv(n, amended_from=a) for n, a in rows], INV)
    got = {r.name: (r.root, r.depth) for r in chains.resolve_amendment_chains(df).collect()}
    assert got == _brute_chains(rows)


def test_hot_series_is_numbered_gaplessly_across_slices(spark):
    from pyspark.sql import functions as F

    from billspark.operators.ordering import number_rows
    rows = [(f"n{i:04d}", i % 97, "HOT" if i % 10 else f"S{i % 3}") for i in range(600)]
    df = spark.createDataFrame(rows, "name string, seq bigint, series string")
    got = number_rows(df, ["seq", "name"], group_by=["series"], out="k", slices=7)
    by_series = {}
    for name, seq, series in sorted(rows, key=lambda r: (r[1], r[0])):
        by_series.setdefault(series, []).append(name)
    expected = {n: i + 1 for names in by_series.values() for i, n in enumerate(names)}
    assert {r.name: r.k for r in got.collect()} == expected


def test_cancellations_set_status_and_latest_reason(spark):
    inv = spark.createDataFrame([_inv("a"), _inv("b")], INV).withColumn(
        "tipo_de_anulacion", F.lit(None).cast("string"))
    requests = spark.createDataFrame(
        [(1, "a", "01 Deterioro de Factura Pre-Impresa", True, None),
         (2, "a", "04 Duplicidad de Factura", True, None),
         (3, "b", "bad", False, "invalid reason")],
        "seq bigint, docname string, reason string, accepted boolean, error string")
    got = {r.name: (r.docstatus, r.tipo_de_anulacion)
           for r in ops.apply_cancellations(inv, requests).collect()}
    assert got == {"a": (2, "04 Duplicidad de Factura"), "b": (1, None)}


def test_claim_lines_are_replaced_and_others_kept(spark):
    from billspark.sources.schemas import schema
    inv = spark.createDataFrame([_inv("a", auth=D("10")), _inv("C", tipo="Proveedores")], INV)
    cols = schema("sales_invoice_item").fieldNames()
    base = {c: None for c in cols}
    rows = [dict(base, parent="a", idx=1, item_code="X", amount=D("10")),
            dict(base, parent="C", idx=1, item_code="Consultas", paid_sales_invoices="a"),
            dict(base, parent="C", idx=2, item_code="Consultas", paid_sales_invoices="a")]
    lines = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                  schema("sales_invoice_item"))
    cust = spark.createDataFrame([("ARS A", "Proveedores", "Authorized Amount")], CUST)
    consolidated = ops.consolidate_claims(inv, lines, cust)
    out = ops.replace_claim_lines(lines, consolidated).collect()
    claim = [r for r in out if r.parent == "C"]
    assert len(out) == 2 and len(claim) == 1
    assert (claim[0].amount, claim[0].print_qty, claim[0].paid_sales_invoices) == (
        D("20"), 2, "a,a")


def test_an_empty_selection_is_an_empty_text(spark):
    inv = spark.createDataFrame([_inv("K1", tipo="Proveedores"), _inv("K2", tipo="Proveedores")], INV)
    lines = spark.createDataFrame([("K2", 1, None, None)], LINES)  # K1 has no line, K2 no list
    cust = spark.createDataFrame([("ARS A", "Proveedores", "Authorized Amount")], CUST)
    rows = ops.consolidate_claims(inv, lines, cust).collect()
    assert {(r.name, r.paid_sales_invoices, r.print_qty, r.amount, r.error) for r in rows} == {
        ("K1", "", 0, None, "empty selection"), ("K2", "", 0, None, "empty selection")}


def test_claims_that_cannot_be_consolidated_keep_their_lines(spark):
    from billspark.sources.schemas import schema
    inv = spark.createDataFrame([_inv("a", auth=D("10")), _inv("C", tipo="Proveedores"),
                                 _inv("E", tipo="Proveedores")], INV)
    cols = schema("sales_invoice_item").fieldNames()
    rows = [dict.fromkeys(cols) | {"parent": "C", "idx": 1, "paid_sales_invoices": "a"},
            dict.fromkeys(cols) | {"parent": "E", "idx": 1, "amount": D("7")}]
    lines = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                  schema("sales_invoice_item"))
    # An invalid basis for C, and an empty selection for E.
    cust = spark.createDataFrame([("ARS A", "Proveedores", "Other")], CUST)
    consolidated = ops.consolidate_claims(inv, lines, cust)
    assert {r.name: r.error for r in consolidated.collect()} == {
        "C": "invalid amount basis", "E": "empty selection"}
    assert sorted(ops.replace_claim_lines(lines, consolidated).collect()) == sorted(lines.collect())


def test_amended_drafts_point_back_and_copy_lines(spark):
    inv = spark.createDataFrame([_inv("a"), _inv("b")], INV).withColumn(
        "tipo_de_anulacion", F.lit("02 x"))
    lines = spark.createDataFrame([("a", 1, None, D("1")), ("a", 1, None, D("1")),
                                   ("a", 2, None, D("2"))], LINES)
    amendments = spark.createDataFrame([("a",)], "amended_from string")
    heads, copied = ops.amended_drafts(inv, lines, amendments)
    head = heads.collect()
    assert [(h.name, h.amended_from, h.docstatus, h.tipo_de_anulacion) for h in head] == [
        ("a-1", "a", 0, "")]
    assert sorted((r.parent, r.idx) for r in copied.collect()) == [("a-1", 1), ("a-1", 2)]


def test_submit_then_cancel_restores_unpaid(spark):
    inv = spark.createDataFrame([_inv("a"), _inv("b"), _inv("C", tipo="Proveedores")], INV)
    lines = spark.createDataFrame([("C", 1, "a,b", None)], LINES)
    ev = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "Sales Invoice", "C", "submit"),
         (2, dt.datetime(2024, 1, 2), "Sales Invoice", "C", "cancel")],
        "seq bigint, event_time timestamp, doctype string, docname string, action string")
    settled = ops.apply_settlement(inv, ops.settle_claims(inv, lines, ev))
    got = {r.name: r.payment_status for r in settled.collect()}
    assert got == {"a": "UNPAID", "b": "UNPAID", "C": "UNPAID"}


def test_service_item_and_price_lists_are_idempotent(spark, odd):
    from billspark.operators import masterdata
    from billspark.sources.tables import Tables
    t = Tables(spark, odd)
    once = ops.ensure_service_item(t.service_item, "Ventas")
    twice = ops.ensure_service_item(once, "Ventas")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()),
                                                                  key=str)
    assert once.where("item_code = 'Consultas'").count() == 1
    new = masterdata.price_list_provisioning(t.billing_customer, t.item_price)
    added = t.item_price.unionByName(new.select(
        F.col("price_list_name").alias("price_list"), F.lit("Consultas").alias("item_code"),
        "currency", F.lit(None).cast("decimal(18,2)").alias("price_list_rate")))
    assert masterdata.price_list_provisioning(t.billing_customer, added).count() == 0


def test_period_run_bills_unpaid_and_takes_back_paid(spark):
    inv = spark.createDataFrame([_inv("a", auth=D("10")), _inv("b", auth=None),
                                 _inv("c", auth=D("7"), status="PAID"),
                                 _inv("d", tipo="Servimerd", ars=None, auth=D("5"))], INV)
    cust = spark.createDataFrame([("ARS A", "Proveedores", "Authorized Amount"),
                                  ("SERVIMERD", "Proveedores", None)], CUST)
    got = {(r.payer, r.is_return): (r.qty, r.print_qty, r.paid_sales_invoices, r.amount, r.error)
           for r in ops.period_claim_billing(inv, cust, "2024-01-05", "2024-01-05").collect()}
    assert got == {("ARS A", False): (1, 2, "a,b", D("10"), None),
                   ("ARS A", True): (-1, 1, "c", D("7"), None),
                   ("SERVIMERD", False): (1, 1, "d", None, "invalid amount basis")}
    assert ops.period_claim_billing(inv, cust, "2024-01-06", "2024-12-31").count() == 0


def test_selections_are_billed_one_by_one(spark):
    inv = spark.createDataFrame([_inv("a", auth=D("10")), _inv("b", dif=D("3"))], INV)
    cust = spark.createDataFrame([("ARS A", "Proveedores", "Authorized Amount")], CUST)
    day = dt.date(2024, 1, 5)
    chosen = spark.createDataFrame(
        [(1, "claim", "ARS A", False, day, "a,,b,a,x"), (2, "claim", "ARS A", True, day, None),
         (3, "claim", "nobody", False, day, "a"), (4, "bank", "ARS A", False, day, "a")],
        "selection_id bigint, kind string, payer string, is_return boolean, posting_date date, "
        "documents string")
    got = {r.selection_id: (r.qty, r.print_qty, r.amount, r.error)
           for r in ops.bill_selections(chosen, inv, cust).collect()}
    assert got == {1: (1, 5, D("20"), None), 2: (-1, 0, None, "empty selection"),
                   3: (1, 1, None, "invalid amount basis")}
