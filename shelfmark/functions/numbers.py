"""Number rules for counts, minutes and booking hours given as text.

A text counts as a number when, after white space is stripped, it is a decimal number
(optional sign, digits with an optional point, optional exponent) with a finite value.
Spark's own cast is more lenient (it reads ``5d``, ``0x1p3`` and ``inf``), so the text is
checked against that shape first.  Everything else (null, blank, ``NULL``, ``NaN``,
``inf``, ``5d``, ``n/a``, ``90 min``, ``1,5``, ``1_000``) gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.text import WS_CLASS

# White space around the number is not part of it.
DECIMAL_SHAPE = rf"^{WS_CLASS}*+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS_CLASS}*+$"


def decimal_value(col: Column) -> Column:
    """The double value of a decimal text, infinite if it is too large for one, else null."""
    # The cast stands here once and behind the check, so that it never meets another text: one that
    # fails in it costs many times more than one that it reads.
    return F.when(col.rlike(DECIMAL_SHAPE), F.regexp_extract(col, DECIMAL_SHAPE, 1).try_cast("double"))


def whole_number(col: Column, default: int = 0) -> Column:
    """A count or minutes text as a whole number, truncated toward zero (``3.9`` -> 3,
    ``-3.9`` -> -3, ``1e2`` -> 100); anything unreadable or outside bigint gives ``default``."""
    return F.coalesce(decimal_value(col).try_cast("long"), F.lit(default).cast("long"))


def hours_to_minutes(col: Column, default: int = 0) -> Column:
    """Booking hours as whole minutes: hours times 60 in double precision, truncated
    toward zero (4.1 h is 245 minutes); unreadable, non-finite or overflowing gives 0."""
    minutes = decimal_value(col) * F.lit(60.0)
    return F.coalesce(minutes.try_cast("long"), F.lit(default).cast("long"))
