"""Hand-made edge cases with values worked out from the rules, plus the
pricing chain's amount law."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from billspark.functions import text
from billspark.functions.words import number_words
from billspark.operators import ledger, masterdata, pricing
from billspark.plans import pricing as pricing_plans

D = decimal.Decimal


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tax_id_masks(spark):
    got = _one_col(spark, ["00000000019", "100000009", "12-34", " 001-0000001-9 ", None],
                   text.format_tax_id)
    assert got == ["000-0000001-9", "1-00-00000-9", "1234", "001-0000001-9", None]
    assert _one_col(spark, got[:4], text.format_tax_id) == got[:4]


def test_phone_masks(spark):
    got = _one_col(spark, ["809-555-0100", "555-0100", " 8095550100 ", None], text.format_phone)
    assert got == ["(809) 555-0100", "555-0100", "(809) 555-0100", None]


def test_item_code_collapses_only_first_double_space(spark):
    got = _one_col(spark, ["a  b  c", "  x  ", "", "ñu  z"], text.normalize_item_code)
    assert got == ["A B  C", "X", "", "ÑU Z"]


def test_name_normalize_trims_tabs_and_uppercases_accents(spark):
    # Made-up names for the test.
    got = _one_col(spark, ["\tjosé  peña \n", "ana"], text.normalize_name)
    assert got == ["JOSÉ  PEÑA", "ANA"]


def test_user_names_and_username(spark):
    users = spark.createDataFrame([("UNO DOS TRES", "ÁRBOL", "Mail@X.COM"),
                                   (None, "b", None)],
                                  "first_name string, last_name string, email string")
    rows = masterdata.normalize_users(users).select(
        "first_name_norm", "last_name_norm", "email_norm", "username").collect()
    assert tuple(rows[0]) == ("Uno dos tres", "árbol", "mail@x.com", "Uno_dos tres_árbol")
    assert tuple(rows[1]) == ("", "B", "", "_B")


def test_patient_age_ignores_leap_days(spark):
    people = spark.createDataFrame([("a", dt.date(2000, 1, 5)), ("b", None)],
                                   "name string, date_of_birth date")
    got = {r.name: r.edad for r in masterdata.patient_age(people, "2020-01-01").collect()}
    assert got == {"a": 20, "b": None}


def test_customer_search_is_ordered_words_ignoring_case_and_accents(spark):
    customers = spark.createDataFrame(
        [("UNO Y DOS", "Clientes"), ("DOS UNO", "Clientes"), ("ÚNO DOS", "Clientes"),
         ("UNO DOS", "Proveedores")], "name string, customer_group string")
    got = [r.name for r in masterdata.customer_search(customers, "uno dos", None).collect()]
    assert got == ["UNO Y DOS", "ÚNO DOS"]
    assert masterdata.customer_search(customers, "  ").count() == 3


def test_number_words(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 21, 100, 101, 1250, 21000, 1000000,
                                               2_500_001, 21_000_000, 1_000_000_000,
                                               101_000_000_016, 10 ** 12)], "n long")
    got = [r[0] for r in df.select(number_words("n")).collect()]
    assert got == ["CERO", "UNO", "VEINTIUNO", "CIEN", "CIENTO UNO", "MIL DOSCIENTOS CINCUENTA",
                   "VEINTIÚN MIL", "UN MILLÓN", "DOS MILLONES QUINIENTOS MIL UNO",
                   "VEINTIÚN MILLONES", "MIL MILLONES", "CIENTO UN MIL MILLONES DIECISÉIS",
                   "UN BILLÓN"]


def test_cheque_register_and_labels(spark):
    entries = spark.createDataFrame(
        [("JV-1", "1", dt.date(2024, 3, 9), D("1250.5"), "x", "r",
          [("Caja - A", D("1"), D("0")), ("Caja - B", D("0"), D("1")), ("Banco", None, D("2"))]),
         ("JV-2", "2", None, D("0"), "y", None, [])],
        "name string, cheque_no string, cheque_date date, cheque_amount decimal(18,2), "
        "beneficiario string, user_remark string, accounts array<struct<account: string, "
        "debit_in_account_currency: decimal(18,2), credit_in_account_currency: decimal(18,2)>>")
    rows = {r.name: r for r in ledger.cheque_register(entries).collect()}
    first = rows["JV-1"]
    assert (first.date_digits, first.amount_text, first.cents, first.accounts) == (
        "09032024", "1,250.50", "50", "Caja, Banco")
    assert first.amount_words == "MIL DOSCIENTOS CINCUENTA PESOS CON 50/100"
    assert rows["JV-2"].error == "missing amount" and rows["JV-2"].amount_text is None
    totals = {(r.account, r.label): r.total
              for r in ledger.journal_account_totals(entries).collect()}
    assert totals == {("Caja - A", "Caja"): D("1"), ("Caja - B", "Caja"): D("1"),
                      ("Banco", "Banco"): D("2")}


LINE = ("parent string, idx int, item_code string, item_name string, qty decimal(9,2), "
        "rate decimal(18,2), discount_percentage decimal(9,2), cobertura decimal(9,2), "
        "claimed_amount decimal(18,2), authorized_amount decimal(18,2), "
        "difference_amount decimal(18,2), copago decimal(18,2)")
HEAD = ("name string, tipo_de_factura string, ars string, nss string, referido boolean, "
        "centro_de_salud string, posting_date date, cobertura decimal(9,2), docstatus int")
RULES = "idx int, rule_type string, item string, item_group string, discount decimal(9,2), " \
        "day string"


def test_referral_last_rule_wins_and_offer_flags(spark):
    heads = spark.createDataFrame(
        [("A", "Clientes Seguros", None, None, True, "Centro", dt.date(2024, 1, 4), D("80"), 0),
         ("B", "Clientes Seguros", "ARS UNIVERSAL", None, True, "", dt.date(2024, 1, 4),
          D("80"), 0)], HEAD)
    lines = spark.createDataFrame(
        [("A", 1, "X", "x", D("1"), D("100"), D("5"), None, None, None, D("40"), D("3")),
         ("B", 1, "X", "x", D("1"), D("100"), D("5"), None, None, None, D("40"), D("3"))], LINE)
    rules = spark.createDataFrame([(1, "descuento", "X", None, D("50"), None),
                                   (2, "descuento", "X", None, D("25"), None),
                                   (3, "oferta", "X", None, None, None)], RULES)
    priced = pricing.lines_with_invoice(heads, lines)
    disc = {r.parent: r.discount_percentage
            for r in pricing.apply_referral_discount(priced, rules).collect()}
    assert disc == {"A": D("25"), "B": D("5")}
    offers = {r.parent: (r.offer, r.copago)
              for r in pricing.apply_weekday_offers(priced, rules).collect()}
    # 2024-01-04 is a Thursday; a NULL ars passes, ARS UNIVERSAL does not.
    assert offers == {"A": (True, D("40")), "B": (False, D("3"))}


def test_copay_limits(spark):
    lines = spark.createDataFrame(
        [("A", 1, "X", "x", None, None, None, None, None, None, D("200"), D("200")),
         ("A", 2, "X", "x", None, None, None, None, None, None, D("200"), D("200.01"))], LINE)
    got = {r.idx: (r.difference_amount, r.error)
           for r in pricing.copay_apply(lines).collect()}
    assert got == {1: (D("0"), None), 2: (D("200"), "copay exceeds difference")}


def test_coverage_split_rounds_half_up_and_skips_difference_items(spark):
    heads = spark.createDataFrame(
        [("A", "Clientes Seguros", None, None, False, None, dt.date(2024, 1, 1), D("85"), 0)],
        HEAD)
    lines = spark.createDataFrame(
        [("A", 1, "X", "Prueba", D("3"), D("33.35"), D("10"), D("85"), None, None, None, None),
         ("A", 2, "Y", "Diferencia X", D("1"), D("10"), None, D("85"), None, None, None, None)],
        LINE)
    rows = {r.idx: r for r in pricing.apply_coverage_split(
        pricing.lines_with_invoice(heads, lines)).collect()}
    # 3 * 33.35 * 0.9 = 90.045 -> 90.05; 90.05 * 0.85 = 76.5425 -> 76.54.
    assert (rows[1].claimed_amount, rows[1].authorized_amount, rows[1].difference_amount) == (
        D("90.05"), D("76.54"), D("13.51"))
    assert (rows[2].authorized_amount, rows[2].difference_amount) == (D("0"), D("10"))


def test_pricing_chain_keeps_amount_law(spark, sf01):
    priced = pricing_plans.invoice_pricing(spark, sf01)
    assert priced.count() > 0
    broken = priced.where(F.col("error").isNull() & (
        F.col("claimed_amount") != F.col("authorized_amount") + F.col("difference_amount")
        + F.coalesce("copago", F.lit(0))))
    assert broken.count() == 0


def test_ordered_join_in_small_chunks_matches_sorted_join(spark):
    from billspark.operators.ordering import ordered_join
    rows = [("p", f"FACT-{i:05d}") for i in (7, 3, 11, 1, 5, 9, 2)] + [("q", "B"), ("q", "A")]
    df = spark.createDataFrame(rows, "payer string, name string")
    got = {r.payer: r.name for r in ordered_join(df, "payer", "name", chunk=2).collect()}
    want = {}
    for payer, name in rows:
        want.setdefault(payer, []).append(name)
    assert got == {k: ",".join(sorted(v)) for k, v in want.items()}


def test_cheque_register_figures_match_sql(spark, odd):
    from billspark.plans import ledger as ledger_plans
    from sqlcheck import assert_same_rows
    got = ledger_plans.cheque_register(spark, odd).drop("amount_words")
    assert_same_rows(got, odd, ledger_plans.CHEQUE_REGISTER_FIGURES_SQL)


def test_accents_of_any_letter_are_ignored(spark):
    from billspark.functions.text import format_tax_id, matches_search
    names = spark.createDataFrame([("\u017dofia",), ("Zo\u0308fia",), ("Sofia",)], "name string")
    found = names.where(matches_search("name", "zofia")).count()
    assert found == 2
    ids = spark.createDataFrame([("- 123",)], "id string").select(format_tax_id("id").alias("id"))
    assert ids.first()[0] == ids.select(format_tax_id("id")).first()[0] == "123"


def test_rent_lines_have_no_authorized_amount(spark):
    # Made-up lines: the stored coverage and amounts must not matter.
    inv = spark.createDataFrame(
        [("R", "Alquiler"), ("S", "Clientes Seguros")], "name string, tipo_de_factura string").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("ars", "string"), ("posting_date", "date"), ("referido", "boolean"), ("centro_de_salud", "string"),
            ("cobertura", "decimal(9,2)"), ("docstatus", "int"))])
    lines = spark.createDataFrame([("R", 1, D(3), D("10.50")), ("S", 1, D(1), D(7))],
                                  "parent string, idx int, qty decimal(9,2), rate decimal(18,2)")
    got = pricing.rental_amounts(inv, lines)
    assert got.columns == ["parent", "idx", "claimed_amount", "authorized_amount", "difference_amount"]
    assert [tuple(r) for r in got.collect()] == [("R", 1, D("10.50"), D(0), D("10.50"))]
