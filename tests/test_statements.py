import datetime as dt
import decimal

from billspark.operators import statements

D = decimal.Decimal


def test_balance_carries_over_parts_of_a_long_statement(spark):
    rows = [("P" if i % 3 else "Q", None if i % 50 == 0 else dt.date(2024, 1, 1 + i % 28),
             "claim" if i % 2 else "payment", f"{i:04d}", D(i * 7 % 101 - 50)) for i in range(300)]
    entries = spark.createDataFrame(
        rows, "payer string, entry_date date, kind string, document string, amount decimal(38,2)")
    want, balance, place = set(), {}, {}
    for payer, day, _, document, amount in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2:4])):
        balance[payer] = balance.get(payer, 0) + amount
        place[payer] = place.get(payer, 0) + 1
        want.add((payer, place[payer], document, balance[payer]))
    got = statements.with_balance(entries, part=7).collect()
    assert {(r.payer, r.ord, r.document, r.balance) for r in got} == want and len(got) == 300
