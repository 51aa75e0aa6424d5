"""Text column expressions: trimming, masks, name and code normalization,
search patterns and accent folding.  All are built-in Spark expressions, so
they run inside generated code with no Python per row."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the browser's trim() sees it: ASCII white space, Unicode
# space separators and the byte-order mark.
_WS = r"[\s\p{Z}\x{FEFF}]"

# Combining accents, which are dropped.
_MARKS = "".join(map(chr, range(0x300, 0x370)))


def _folding() -> tuple[str, str]:
    """Every letter made of a base letter and accents, and the base letters, position by position."""
    accented, plain = [], []
    for char in map(chr, range(0xC0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", char)
        if marks and all(mark in _MARKS for mark in marks):
            accented.append(char)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _folding()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def strip_all_ws(c) -> Column:
    """Remove all white space."""
    return F.regexp_replace(_col(c), _WS, "")


def fold_accents(c) -> Column:
    """Replace accented letters by their plain letters, combining accents included."""
    return F.translate(_col(c), ACCENTED + _MARKS, PLAIN)


def fold_text(text: str) -> str:
    """The same accent folding for Python strings (used on search input)."""
    return text.translate(str.maketrans(ACCENTED, PLAIN, _MARKS))


def format_tax_id(c) -> Column:
    """Strip white space and dashes; mask 11 characters as XXX-XXXXXXX-X and 9 as X-XX-XXXXX-X."""
    s = strip_ws(F.regexp_replace(_col(c), "-", ""))
    eleven = F.concat_ws("-", F.substring(s, 1, 3), F.substring(s, 4, 7), F.substring(s, 11, 1))
    nine = F.concat_ws("-", F.substring(s, 1, 1), F.substring(s, 2, 2), F.substring(s, 4, 5),
                       F.substring(s, 9, 1))
    return F.when(F.length(s) == 11, eleven).when(F.length(s) == 9, nine).otherwise(s)


def format_phone(c) -> Column:
    """(XXX) XXX-XXXX when ten characters remain after stripping; else the original value."""
    s = F.regexp_replace(strip_ws(c), "-", "")
    masked = F.concat(F.lit("("), F.substring(s, 1, 3), F.lit(") "), F.substring(s, 4, 3),
                      F.lit("-"), F.substring(s, 7, 4))
    return F.when(F.length(s) == 10, masked).otherwise(_col(c))


def normalize_name(c) -> Column:
    """Trim and upper-case (Unicode rules); inner spaces are kept."""
    return F.upper(strip_ws(c))


def normalize_item_code(c) -> Column:
    """Trim, collapse only the first double space, upper-case; '' stays ''."""
    s = strip_ws(c)
    return F.upper(F.regexp_replace(s, r"(?s)^(.*?)  ", "$1 "))


def match_key(c) -> Column:
    """Name key ignoring case, accents and spacing."""
    return F.upper(fold_accents(F.regexp_replace(strip_ws(c), rf"{_WS}+", " ")))


def capitalize_name(c) -> Column:
    """Trim, lower-case, then upper-case the first character if it is an ASCII letter."""
    low = F.lower(strip_ws(F.coalesce(_col(c), F.lit(""))))
    first = F.substring(low, 1, 1)
    return F.when(first.rlike("^[a-z]$"), F.concat(F.upper(first), F.substring(low, 2, 1 << 30))) \
        .otherwise(low)


def first_space_to_underscore(c) -> Column:
    """Turn only the first space into an underscore."""
    return F.regexp_replace(_col(c), r"(?s)^(.*?) ", "$1_")


def search_pattern(txt: str | None) -> str:
    """Ordered-word LIKE pattern: 'a b' becomes '%a%b%'; blank matches all.

    The user's '%' and '_' stay wildcards; backslashes are taken literally.
    """
    words = (txt or "").split()
    body = "%".join(words)
    pattern = f"%{body}%" if body else "%"
    return fold_text(pattern.replace("\\", "\\\\")).lower()


def matches_search(c, txt: str | None) -> Column:
    """Whether a column fits the ordered-word pattern, ignoring case and accents."""
    return F.lower(fold_accents(c)).like(search_pattern(txt))
