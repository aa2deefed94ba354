"""The day-grain date dimension: build it, and check or repair an existing one."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.dates import MAX_DATE_KEY, MIN_DATE_KEY
from shelfmark.operators.joins import small_side
from shelfmark.schema import DATE_COLUMNS

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)
# A table whose largest key is below this holds ordinal ids, not yyyyMMdd keys.
BROKEN_KEY_LIMIT = 1_000_000
# More in-range keys than this and an existing calendar is taken as healthy.
HEALTHY_KEY_COUNT = 9_000

# DuckDB fragment: the 2010-2035 calendar as the reports use it.
CALENDAR_SQL = """
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year,
           CAST(month(d) AS INTEGER) AS month,
           monthname(d) AS month_name
    FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2035-12-31', INTERVAL 1 DAY) AS t(d)
"""


def build_calendar(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (9,496 rows for 2010-2035).

    Names are full English names, ``week_of_year`` is the ISO-8601 week, ``year`` the
    calendar year, weekends are Saturday and Sunday and no day is a holiday.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days, numPartitions=1).select(d.alias("full_date"))
    fd = F.col("full_date")
    return base.select(
        (F.year(fd) * 10000 + F.month(fd) * 100 + F.dayofmonth(fd)).cast("int").alias("date_key"),
        fd,
        F.date_format(fd, "EEEE").alias("day_of_week"),
        F.dayofmonth(fd).alias("day_of_month"),
        F.dayofyear(fd).alias("day_of_year"),
        F.weekofyear(fd).alias("week_of_year"),
        F.month(fd).alias("month"),
        F.date_format(fd, "MMMM").alias("month_name"),
        F.quarter(fd).alias("quarter"),
        F.year(fd).alias("year"),
        F.when(F.dayofweek(fd).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.lit(0).alias("is_holiday"),
    )


@dataclass(frozen=True)
class CalendarRepair:
    """Result of :func:`repair_calendar`: the table to use and which case applied."""

    table: DataFrame
    case: str  # kept, rebuilt (broken table discarded), built (was empty) or topped_up
    rows_before: int
    min_key: int | None
    max_key: int | None


def repair_calendar(
    existing: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> CalendarRepair:
    """Keep, replace or top up an existing date dimension.

    A non-empty table whose largest key is below 1,000,000 is broken and discarded.
    Then a table with more than 9,000 keys inside the span is kept exactly as it is;
    otherwise every missing day of the span is added and existing rows stay unchanged.
    """
    spark = existing.sparkSession
    existing = existing.select(*DATE_COLUMNS)
    k = F.col("date_key")
    profile = existing.agg(
        F.min(k).alias("lo"),
        F.max(k).alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(k.between(MIN_DATE_KEY, MAX_DATE_KEY)).alias("in_span"),
        F.count_if(k.between(MIN_DATE_KEY, MAX_DATE_KEY) & (k >= BROKEN_KEY_LIMIT)).alias("in_span_valid"),
    ).first()
    n, lo, hi = profile["n"], profile["lo"], profile["hi"]
    broken = n > 0 and hi is not None and hi < BROKEN_KEY_LIMIT
    remaining = existing.limit(0) if broken else existing
    in_span = 0 if broken else profile["in_span"]
    if in_span > HEALTHY_KEY_COUNT:
        return CalendarRepair(existing, "kept", n, lo, hi)
    full = build_calendar(spark, start, end)
    missing = full.join(remaining.select("date_key"), "date_key", "left_anti")
    table = remaining.unionByName(missing)
    case = "rebuilt" if broken else ("built" if n == 0 else "topped_up")
    return CalendarRepair(table, case, n, lo, hi)


def fact_dates_missing(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact ``date_key`` values with no calendar row, with how many fact rows carry each."""
    counts = fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(small_side(calendar.select("date_key")), "date_key", "left_anti")
