"""Executive and operational dashboards, and their export as CSV extracts.

Both read the fact alone.  The executive view is one row of totals; the operational
view one row per day that has facts.  Each is a single pass of partial aggregation, so
repeated rows, hot days and hot keys cost nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.calendar import build_calendar
from shelfmark.plans.common import CALENDAR_SQL, with_calendar
from shelfmark.schema import BOOK_PURPOSE, DIGITAL_PURPOSE, FACT
from shelfmark.session import shared_dir
from shelfmark.sources.sinks import export_csv
from shelfmark.sources.tables import read_table

EXECUTIVE_COLUMNS = ("total_books", "total_digital", "total_room_bookings", "total_usage")
OPERATIONAL_COLUMNS = ("full_date", "total_usage", "digital_usage", "room_bookings")
EXECUTIVE_DDL = "total_books bigint, total_digital bigint, total_room_bookings bigint, total_usage bigint"
OPERATIONAL_DDL = "full_date date, total_usage bigint, digital_usage bigint, room_bookings bigint"


def _digital_quantity() -> Column:
    return F.when(F.col("purpose") == DIGITAL_PURPOSE, F.col("quantity")).otherwise(F.lit(0))


def executive_measures() -> list[Column]:
    """The four headline totals as aggregate expressions over fact rows."""
    return [
        F.count_if(F.col("purpose") == BOOK_PURPOSE).cast("long").alias("total_books"),
        F.coalesce(F.sum(_digital_quantity()), F.lit(0)).cast("long").alias("total_digital"),
        F.count("room_key").cast("long").alias("total_room_bookings"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_usage"),
    ]


def daily_measures() -> list[Column]:
    """Per-day measures of the operational view as aggregate expressions."""
    return [
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_usage"),
        F.coalesce(F.sum(_digital_quantity()), F.lit(0)).cast("long").alias("digital_usage"),
        F.count("room_key").cast("long").alias("room_bookings"),
    ]


def executive_dashboard(fact: DataFrame) -> DataFrame:
    """Loans, digital downloads, room bookings and all usage quantity, in one row."""
    return fact.agg(*executive_measures())


def operational_dashboard(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Usage quantity, digital quantity and room bookings per day, in date order."""
    days = fact.groupBy("date_key").agg(*daily_measures())
    return with_calendar(days, calendar, ["full_date"]).select(*OPERATIONAL_COLUMNS).orderBy("full_date")


EXECUTIVE_DASHBOARD_SQL = """
SELECT CAST(count(*) FILTER (WHERE purpose = 'Book Transaction') AS BIGINT) AS total_books,
       CAST(coalesce(sum(quantity) FILTER (WHERE purpose = 'Digital Usage'), 0) AS BIGINT) AS total_digital,
       CAST(count(room_key) AS BIGINT) AS total_room_bookings,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_usage
FROM fact_library_usage
"""

OPERATIONAL_DASHBOARD_SQL = f"""
WITH cal AS ({CALENDAR_SQL})
SELECT c.full_date,
       CAST(sum(f.quantity) AS BIGINT) AS total_usage,
       CAST(coalesce(sum(f.quantity) FILTER (WHERE f.purpose = 'Digital Usage'), 0) AS BIGINT) AS digital_usage,
       CAST(count(f.room_key) AS BIGINT) AS room_bookings
FROM fact_library_usage f JOIN cal c ON f.date_key = c.date_key
GROUP BY c.full_date ORDER BY c.full_date
"""


@dataclass(frozen=True)
class DashboardExport:
    executive_path: str
    operational_path: str


def export_dashboards(fact: DataFrame, calendar: DataFrame, out_dir: str) -> DashboardExport:
    """Write both dashboards as CSV with a header, from one snapshot of the fact.

    The fact is append-only, so the list of its files taken up front is a consistent
    snapshot.  It is scanned once into per-day totals (at most one row per day, kept in
    memory); the executive row sums those, the operational view joins them to the
    calendar.  Both extracts are small and are written as single ordered files.
    """
    spark = fact.sparkSession
    snapshot = spark.read.schema(fact.schema).parquet(*fact.inputFiles())
    daily = snapshot.groupBy("date_key").agg(
        F.count_if(F.col("purpose") == BOOK_PURPOSE).cast("long").alias("books"), *daily_measures()
    ).cache()
    executive = daily.agg(
        F.coalesce(F.sum("books"), F.lit(0)).cast("long").alias("total_books"),
        F.coalesce(F.sum("digital_usage"), F.lit(0)).cast("long").alias("total_digital"),
        F.coalesce(F.sum("room_bookings"), F.lit(0)).cast("long").alias("total_room_bookings"),
        F.coalesce(F.sum("total_usage"), F.lit(0)).cast("long").alias("total_usage"),
    )
    operational = with_calendar(daily, calendar, ["full_date"]).select(*OPERATIONAL_COLUMNS)
    exec_path = export_csv(executive, f"{out_dir}/executive_dashboard")
    ops_path = export_csv(operational, f"{out_dir}/operational_dashboard", order_by=["full_date"])
    daily.unpersist()
    return DashboardExport(exec_path, ops_path)


def executive_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return executive_dashboard(read_table(spark, root, FACT))


def operational_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return operational_dashboard(read_table(spark, root, FACT), build_calendar(spark))


def dashboard_export_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export both dashboards and return the operational extract as read back."""
    out_dir = out_dir or shared_dir(spark, "dashboards")
    paths = export_dashboards(read_table(spark, root, FACT), build_calendar(spark), out_dir)
    return spark.read.option("header", True).schema(OPERATIONAL_DDL).csv(paths.operational_path)
