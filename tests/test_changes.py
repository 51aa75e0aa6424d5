"""Differences between two versions of a table, against a comparison of plain rows."""

from billspark.plans import io
from billspark.sources.changes import table_changes

SCHEMA = "name string, a string, b string, n decimal(9,2)"


def _text(value):
    return None if value is None else str(value).lower() if isinstance(value, bool) else str(value)


def _plain(old, new, columns):
    before, after = ({r[0]: dict(zip(columns, map(_text, r))) for r in rows} for rows in (old, new))
    out = {(k, "added", None, None, None) for k in after.keys() - before.keys()}
    out |= {(k, "removed", None, None, None) for k in before.keys() - after.keys()}
    return out | {(k, "changed", c, before[k][c], after[k][c]) for k in before.keys() & after.keys()
                  for c in columns if before[k][c] != after[k][c]}


def test_null_empty_and_moved_values_differ(spark):
    # Made-up rows: values that move to the next column, become empty, or stay.
    old = [("same", "x", None, None), ("moved", "x", None, None), ("emptied", None, "y", None), ("gone", "", "", None)]
    new = [("same", "x", None, None), ("moved", None, "x", None), ("emptied", "", "y", None), ("fresh", "", "", None)]
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
    columns = ["name", "a", "b", "n"]
    assert {tuple(r) for r in table_changes(a, b).collect()} == _plain(old, new, columns)
    assert {tuple(r) for r in table_changes(b, a).collect()} == _plain(new, old, columns)
    assert table_changes(a, a).count() == 0


def test_backups_differ_as_their_rows_do(spark, odd, monkeypatch):
    seen, compare = [], io.changes_of_tables
    monkeypatch.setattr(io, "changes_of_tables", lambda *backups: seen.extend(backups) or compare(*backups))
    got = io.snapshot_changes(spark, odd).collect()
    want = set()
    for table in ("sales_invoice", "billing_customer"):
        old, new = (backup[table] for backup in seen)
        want |= {(table, *row) for row in _plain(old.collect(), new.collect(), old.columns)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r.change for r in got} == {"added", "removed", "changed"}
    assert {r.column for r in got if r.table == "sales_invoice"} <= {None, "nss", "tax_id", "ars"}

