"""The text column expressions agree with plain-Python statements of the same
rules on random strings (spaces, tabs, dashes, digits, accented letters)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billspark.functions import text

ALPHABET = st.sampled_from(list("0123456789-  \tabcXYZáÉñÑü."))
VALUES = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=16)), min_size=1, max_size=40)
WS = r"[\s ﻿]"


def _strip(s):
    return re.sub(rf"^{WS}+|{WS}+$", "", s)


def tax_id(s):
    if s is None:
        return None
    t = _strip(s).replace("-", "")
    if len(t) == 11:
        return f"{t[:3]}-{t[3:10]}-{t[10:]}"
    if len(t) == 9:
        return f"{t[:1]}-{t[1:3]}-{t[3:8]}-{t[8:]}"
    return t


def phone(s):
    if s is None:
        return None
    t = _strip(s).replace("-", "")
    return f"({t[:3]}) {t[3:6]}-{t[6:10]}" if len(t) == 10 else s


def item_code(s):
    if s is None:
        return None
    return _strip(s).replace("  ", " ", 1).upper()


def capitalize(s):
    low = _strip(s or "").lower()
    return low[:1].upper() + low[1:] if low[:1].isascii() and low[:1].isalpha() else low


def _spark(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=15, deadline=None)
@given(VALUES)
def test_tax_id_rule(spark, values):
    assert _spark(spark, values, text.format_tax_id) == [tax_id(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(VALUES)
def test_phone_rule(spark, values):
    assert _spark(spark, values, text.format_phone) == [phone(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(VALUES)
def test_item_code_rule(spark, values):
    assert _spark(spark, values, text.normalize_item_code) == [item_code(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(VALUES)
def test_capitalize_rule_and_idempotent_masks(spark, values):
    assert _spark(spark, values, text.capitalize_name) == [capitalize(v) for v in values]
    once = _spark(spark, values, text.format_tax_id)
    assert _spark(spark, once, text.format_tax_id) == once


def _like(value, pattern):
    """LIKE with % and _ wildcards and backslash escapes, as plain Python."""
    out, i = "", 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            out += re.escape(pattern[i + 1])
            i += 2
            continue
        out += ".*" if c == "%" else "." if c == "_" else re.escape(c)
        i += 1
    return re.fullmatch(out, value, re.S) is not None


WORDS = st.text(st.sampled_from(list("abñÁ%_\\ x")), max_size=8)
NAMES = st.lists(st.text(st.sampled_from(list("abnñAÁ x_%\\")), max_size=10), min_size=1,
                 max_size=30)


@settings(max_examples=20, deadline=None)
@given(NAMES, WORDS)
def test_search_matches_like_rule(spark, names, txt):
    pattern = text.search_pattern(txt)
    got = _spark(spark, names, lambda c: text.matches_search(c, txt))
    want = [_like(text.fold_text(n).lower(), pattern) for n in names]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ABC"), st.integers(0, 5)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_number_rows_is_gapless_per_group(spark, rows, slices):
    from billspark.operators.ordering import number_rows
    data = [(f"r{i:03d}", g, k) for i, (g, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "name string, grp string, k int")
    got = {r.name: r.n for r in number_rows(df, ["k", "name"], group_by=["grp"], out="n",
                                             slices=slices).collect()}
    want = {}
    for grp in {g for _, g, _ in data}:
        ordered = sorted((k, name) for name, g, k in data if g == grp)
        want.update({name: i + 1 for i, (_, name) in enumerate(ordered)})
    assert got == want
