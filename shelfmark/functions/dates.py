"""The day-key rule: turn raw date text from any feed into a ``yyyyMMdd`` integer.

Rule, as the load applies it:

* null, or a text whose upper case is empty, ``NULL``, ``UNKNOWN`` or ``NAN``, gets the
  default key 20240101;
* otherwise the text is stripped of white space and read with the first format of
  ``DATE_FORMATS`` that matches the whole text as a real calendar date (day and month
  one or two digits, year exactly four digits);
* a readable day outside 2010-01-01..2035-12-31 is moved to the nearest bound;
* anything unreadable (month names, a time part, 31/02/2024, two-digit years) gets the
  default key.

Day-first wins, so ``03/04/2024`` is 3 April.  Each format is a whole-text shape check
followed by Spark's strict date parser, and the first hit wins through one
``coalesce``, so the rule stays a compact expression inside whole-stage code generation
with no Python in the loop.  The missing markers need no test of their own: they match
no format and so get the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import strip_ws

DEFAULT_DATE_KEY = 20240101
MIN_DATE_KEY = 20100101
MAX_DATE_KEY = 20351231

# Formats in the order they are tried.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "yyyy/M/d", "d-M-yyyy")

# For each known format, the whole-text shape it must have.  Year 0000 is not a year.  Month 13 or day 32 is
# turned away here, since a text that fails in the parser costs many times more than one that it reads.
_YEAR, _MONTH, _DAY = "(?!0000)[0-9]{4}", "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
_SHAPES = {
    "yyyy-M-d": f"^{_YEAR}-{_MONTH}-{_DAY}$",
    "d/M/yyyy": f"^{_DAY}/{_MONTH}/{_YEAR}$",
    "M/d/yyyy": f"^{_MONTH}/{_DAY}/{_YEAR}$",
    "yyyy/M/d": f"^{_YEAR}/{_MONTH}/{_DAY}$",
    "d-M-yyyy": f"^{_DAY}-{_MONTH}-{_YEAR}$",
    "d-MMM-yyyy": f"^{_DAY}-[A-Za-z]{{3}}-{_YEAR}$",
    "MMM d, yyyy": f"^[A-Za-z]{{3}} {_DAY}, {_YEAR}$",
}

PARSED, CLAMPED, DEFAULTED = "parsed", "clamped", "defaulted"
NO_FORMAT = "none"


def _check_formats(formats: Sequence[str]) -> None:
    unknown = [f for f in formats if f not in _SHAPES]
    if unknown:
        raise ValueError(f"unsupported date formats: {unknown}; known: {list(_SHAPES)}")


def _read_as(text: Column, name: str) -> Column:
    """The day ``text`` denotes under one format, or null.  The shape check keeps the
    parser from reading more digits than the rule allows; the parser rejects days that
    do not exist (31/02/2024)."""
    return F.when(text.rlike(_SHAPES[name]), F.try_to_date(text, name))


def day(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The day that a raw date text denotes, or null; no default, and no bounds."""
    _check_formats(formats)
    # Inside the lambda the text is a value, so it is worked out once and not for every format.
    read = lambda text: F.coalesce(*[_read_as(text, name) for name in formats])
    return F.get(F.transform(F.array(strip_ws(col)), read), F.lit(0))


# What follows the first three letters of a month's full name.
_MONTH_ENDS = {"jan": "uary", "feb": "ruary", "mar": "ch", "apr": "il", "jun": "e", "jul": "y", "aug": "ust", "sep": "tember", "oct": "ober", "nov": "ember", "dec": "ember"}
_LONG_MONTH = "(?i)" + "|".join(rf"(?<=\b{short}){rest}\b" for short, rest in _MONTH_ENDS.items())
_TIME_AFTER_DAY = r"(?<=[0-9])[ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"


def restated(col: Column) -> Column:
    """A raw date text that :func:`date_key` cannot read, rewritten as ``yyyy-MM-dd`` if it does state a day:
    with the month's name (``5-March-2024``, ``mar 5, 2024``) or with a time (``05/03/2024 14:30``).
    Any other text stays as it is."""
    text = strip_ws(col)
    named = day(F.regexp_replace(text, _LONG_MONTH, ""), ("d-MMM-yyyy", "MMM d, yyyy"))
    found = F.coalesce(named, day(F.regexp_replace(text, _TIME_AFTER_DAY, "")))
    return F.when(day(col).isNull() & found.isNotNull(), F.date_format(found, "yyyy-MM-dd")).otherwise(col)


def _clamp(key: Column, min_key: int, max_key: int) -> Column:
    return F.least(F.greatest(key, F.lit(min_key)), F.lit(max_key))


def date_key(
    col: Column,
    formats: Sequence[str] = DATE_FORMATS,
    default_key: int = DEFAULT_DATE_KEY,
    min_key: int = MIN_DATE_KEY,
    max_key: int = MAX_DATE_KEY,
) -> Column:
    """The ``yyyyMMdd`` day key of a raw date text (see the module rule).

    Missing markers (``NULL``, ``UNKNOWN``, ``NAN``, blank) match no format, so they get
    the default like any other unreadable text.
    """
    _check_formats(formats)
    default_day = F.to_date(F.lit(str(default_key)), "yyyyMMdd")
    key = F.date_format(F.coalesce(day(col, formats), default_day), "yyyyMMdd").cast("int")
    return _clamp(key, min_key, max_key).cast("int")


def with_parsed_date(
    df: DataFrame,
    col: str,
    formats: Sequence[str] = DATE_FORMATS,
    default_key: int = DEFAULT_DATE_KEY,
    min_key: int = MIN_DATE_KEY,
    max_key: int = MAX_DATE_KEY,
) -> DataFrame:
    """Add ``matched_format``, ``date_key`` and ``outcome`` for the raw date text ``col``.

    ``matched_format`` is the first format that read the text, or ``none``; ``outcome``
    is ``parsed`` (inside the bounds as read), ``clamped`` or ``defaulted``.  The steps
    are separate projections so each parse is evaluated once per row.
    """
    _check_formats(formats)
    names = list(formats)
    out = df.withColumn("__text", strip_ws(F.col(col)))
    out = out.select("*", *[_read_as(F.col("__text"), n).alias(f"__d{i}") for i, n in enumerate(names)])
    days = [F.col(f"__d{i}") for i in range(len(names))]
    out = out.select(
        "*",
        F.coalesce(*[F.when(d.isNotNull(), F.lit(i)) for i, d in enumerate(days)]).alias("__i"),
        F.date_format(F.coalesce(*days), "yyyyMMdd").cast("int").alias("__raw"),
    )
    fmt = F.when(F.col("__i").isNull(), F.lit(NO_FORMAT)).otherwise(
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("__i") + 1)
    )
    raw = F.col("__raw")
    outcome = (
        F.when(raw.isNull(), F.lit(DEFAULTED))
        .when((raw < min_key) | (raw > max_key), F.lit(CLAMPED))
        .otherwise(F.lit(PARSED))
    )
    key = F.when(raw.isNull(), F.lit(default_key)).otherwise(_clamp(raw, min_key, max_key))
    out = out.select(
        "*", fmt.alias("matched_format"), key.cast("int").alias("date_key"), outcome.alias("outcome")
    )
    return out.drop("__text", "__i", "__raw", *[f"__d{i}" for i in range(len(names))])
