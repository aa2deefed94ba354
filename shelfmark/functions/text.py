"""Whitespace and label helpers shared by the cleansing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property) plus the ASCII separators
# U+001C..U+001F, which Python's str.strip also removes.
WS_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
_EDGE_WS = rf"^{WS_CLASS}+|{WS_CLASS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, like Python's ``str.strip()``."""
    return F.regexp_replace(col, _EDGE_WS, "")


def strip_quotes(col: Column) -> Column:
    """Remove every leading and trailing double quote, like ``str.strip('"')``."""
    return F.regexp_replace(col, r'^"+|"+$', "")


def is_blank(col: Column) -> Column:
    """True for a non-null text that is empty once white space is stripped."""
    return col.isNotNull() & (strip_ws(col) == "")


def column_label(col: Column) -> Column:
    """Turn a data label into a column name: each run of characters other than
    ASCII letters and digits becomes one underscore (``E-Book`` -> ``E_Book``)."""
    return F.regexp_replace(col, r"[^A-Za-z0-9]+", "_")
