"""Amounts in Spanish words, as a Spark column expression.

The integer part is split into groups of three digits with ``div`` and
``%``; each group is worded from three short word lists (units up to
twenty-nine, tens, hundreds) with ``element_at``.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words for 0..29 (Spanish writes 16-29 as one word).
UNITS = ("CERO", "UNO", "DOS", "TRES", "CUATRO", "CINCO", "SEIS", "SIETE", "OCHO", "NUEVE",
         "DIEZ", "ONCE", "DOCE", "TRECE", "CATORCE", "QUINCE", "DIECISÉIS", "DIECISIETE",
         "DIECIOCHO", "DIECINUEVE", "VEINTE", "VEINTIUNO", "VEINTIDÓS", "VEINTITRÉS",
         "VEINTICUATRO", "VEINTICINCO", "VEINTISÉIS", "VEINTISIETE", "VEINTIOCHO", "VEINTINUEVE")
# Words for 30, 40, ..., 90.
TENS = ("TREINTA", "CUARENTA", "CINCUENTA", "SESENTA", "SETENTA", "OCHENTA", "NOVENTA")
# Words for 100, 200, ..., 900 (100 alone is CIEN).
HUNDREDS = ("CIENTO", "DOSCIENTOS", "TRESCIENTOS", "CUATROCIENTOS", "QUINIENTOS",
            "SEISCIENTOS", "SETECIENTOS", "OCHOCIENTOS", "NOVECIENTOS")


def _pick(words, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), index.cast("int"))


def _below_hundred(n: Column) -> Column:
    tens = F.floor(n / 10)
    unit = n % 10
    return F.when(n < 30, _pick(UNITS, n + 1)).otherwise(
        F.when(unit == 0, _pick(TENS, tens - 2))
        .otherwise(F.concat(_pick(TENS, tens - 2), F.lit(" Y "), _pick(UNITS, unit + 1))))


def _below_thousand(n: Column) -> Column:
    """Words of 1..999 (empty for 0)."""
    hundreds = F.floor(n / 100)
    rest = n % 100
    head = F.when(n == 100, F.lit("CIEN")).when(hundreds > 0, _pick(HUNDREDS, hundreds))
    tail = F.when(rest > 0, _below_hundred(rest))
    return F.coalesce(F.concat_ws(" ", head, tail), F.lit(""))


def _apocope(words: Column) -> Column:
    """'UNO' before a noun ('MIL', 'MILLONES') becomes 'UN' (VEINTIUNO -> VEINTIÚN)."""
    return F.regexp_replace(F.regexp_replace(words, "VEINTIUNO$", "VEINTIÚN"), "UNO$", "UN")


def _below_million(n: Column) -> Column:
    """Words of 1..999,999 (empty for 0)."""
    thousands = F.floor(n / 1000)
    units = n % 1000
    thousand_part = (F.when(thousands == 1, F.lit("MIL"))
                     .when(thousands > 1, F.concat(_apocope(_below_thousand(thousands)),
                                                   F.lit(" MIL"))))
    unit_part = F.when(units > 0, _below_thousand(units))
    return F.concat_ws(" ", thousand_part, unit_part)


def _div(n: Column, by: int) -> Column:
    """Whole quotient of a non-negative bigint, exact also where a double is not."""
    return ((n - n % by) / by).cast("bigint")


def number_words(c) -> Column:
    """Spanish words for an integer from 0 to 10^18 - 1 (NULL outside that range)."""
    n = (F.col(c) if isinstance(c, str) else c).cast("bigint")
    billions = _div(n, 10 ** 12)
    millions = _div(n, 10 ** 6) % 1_000_000
    rest = n % 1_000_000
    billion_part = (F.when(billions == 1, F.lit("UN BILLÓN"))
                    .when(billions > 1, F.concat(_apocope(_below_million(billions)),
                                                 F.lit(" BILLONES"))))
    million_part = (F.when(millions == 1, F.lit("UN MILLÓN"))
                    .when(millions > 1, F.concat(_apocope(_below_million(millions)),
                                                 F.lit(" MILLONES"))))
    rest_part = F.when(rest > 0, _below_million(rest))
    words = F.concat_ws(" ", billion_part, million_part, rest_part)
    return (F.when(n.isNull() | (n < 0) | (n >= 10 ** 18), F.lit(None).cast("string"))
            .when(n == 0, F.lit("CERO")).otherwise(words))
