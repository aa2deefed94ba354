"""OLAP navigation over the year > month > day hierarchy: drill-down, roll-up, slice,
dice and a roll-up with subtotals.

Drill-down counts fact rows (events); roll-up sums quantity.  The fact is first reduced
to one row per ``date_key`` (a map-side partial aggregate), so the calendar join and
the hierarchy levels work on at most one row per day whatever the fact's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.dates import MAX_DATE_KEY
from shelfmark.operators.joins import small_side
from shelfmark.plans.common import Warehouse, by_day, with_calendar

DIGITAL_CATEGORY = "Digital"
DICE_YEAR = 2024


def _events(wh: Warehouse, columns: list[str]) -> DataFrame:
    events = F.sum("fact_rows") if wh.summed else F.count(F.lit(1))
    days = by_day(wh.fact, n=events, q=F.sum("quantity"))
    return with_calendar(days, wh.calendar, columns)


def drill_year(wh: Warehouse) -> DataFrame:
    """Number of fact rows per year."""
    return (
        _events(wh, ["year"])
        .groupBy("year")
        .agg(F.sum("n").cast("long").alias("total_usage"))
        .orderBy("year")
    )


def drill_month(wh: Warehouse) -> DataFrame:
    """Number of fact rows per year and month, in time order."""
    return (
        _events(wh, ["year", "month", "month_name"])
        .groupBy("year", "month", "month_name")
        .agg(F.sum("n").cast("long").alias("total_usage"))
        .orderBy("year", "month")
        .select("year", "month_name", "total_usage")
    )


def drill_day(wh: Warehouse) -> DataFrame:
    """Number of fact rows per day, in date order."""
    return (
        _events(wh, ["full_date"])
        .groupBy("full_date")
        .agg(F.sum("n").cast("long").alias("total_usage"))
        .orderBy("full_date")
    )


def rollup_month(wh: Warehouse) -> DataFrame:
    """Quantity per year and month, in time order (no subtotal rows)."""
    return (
        _events(wh, ["year", "month", "month_name"])
        .groupBy("year", "month", "month_name")
        .agg(F.sum("q").cast("long").alias("total_quantity"))
        .orderBy("year", "month")
        .select("year", "month_name", "total_quantity")
    )


def rollup_year(wh: Warehouse) -> DataFrame:
    """Quantity per year."""
    return _events(wh, ["year"]).groupBy("year").agg(F.sum("q").cast("long").alias("total_quantity"))


def _category_days(wh: Warehouse, category: str, fact: DataFrame | None = None) -> DataFrame:
    keys = small_side(wh.resources.filter(F.col("resource_category") == category).select("resource_key"))
    rows = (wh.fact if fact is None else fact).join(keys, "resource_key", "left_semi")
    return by_day(rows, q=F.sum("quantity"))


def slice_digital(wh: Warehouse, category: str = DIGITAL_CATEGORY) -> DataFrame:
    """Daily quantity of one resource category (digital by default), any purpose."""
    return (
        with_calendar(_category_days(wh, category), wh.calendar, ["full_date"])
        .groupBy("full_date")
        .agg(F.sum("q").cast("long").alias("digital_usage"))
    )


def dice_digital_year(wh: Warehouse, year: int = DICE_YEAR, category: str = DIGITAL_CATEGORY) -> DataFrame:
    """Monthly quantity of one category in one calendar year, in month order."""
    # The key range lets Parquet row-group statistics skip other years.
    in_year = wh.fact.filter(F.col("date_key").between(year * 10000 + 101, min(year * 10000 + 1231, MAX_DATE_KEY)))
    days = _category_days(wh, category, in_year)
    cal = wh.calendar.filter(F.col("year") == year)
    return (
        with_calendar(days, cal, ["month", "month_name"])
        .groupBy("month", "month_name")
        .agg(F.sum("q").cast("long").alias("total_usage"))
        .orderBy("month")
        .select("month_name", "total_usage")
    )


def usage_rollup_subtotals(wh: Warehouse) -> DataFrame:
    """Year-month detail rows, a subtotal per year (null month) and a grand total (null
    year and month), each with the event count and the quantity."""
    return (
        _events(wh, ["year", "month"])
        .rollup("year", "month")
        .agg(F.sum("n").cast("long").alias("events"), F.sum("q").cast("long").alias("total_quantity"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


OLAP_REPORTS = {
    "drill_year": drill_year,
    "drill_month": drill_month,
    "drill_day": drill_day,
    "rollup_month": rollup_month,
    "rollup_year": rollup_year,
    "slice_digital": slice_digital,
    "dice_digital_year": dice_digital_year,
}


def drill_year_job(spark: SparkSession, root: str) -> DataFrame:
    return drill_year(Warehouse.read(spark, root))


def drill_month_job(spark: SparkSession, root: str) -> DataFrame:
    return drill_month(Warehouse.read(spark, root))


def drill_day_job(spark: SparkSession, root: str) -> DataFrame:
    return drill_day(Warehouse.read(spark, root))


def rollup_month_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup_month(Warehouse.read(spark, root))


def rollup_year_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup_year(Warehouse.read(spark, root))


def slice_digital_job(spark: SparkSession, root: str) -> DataFrame:
    return slice_digital(Warehouse.read(spark, root))


def dice_digital_year_job(spark: SparkSession, root: str) -> DataFrame:
    return dice_digital_year(Warehouse.read(spark, root))


def usage_rollup_subtotals_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_rollup_subtotals(Warehouse.read(spark, root))
