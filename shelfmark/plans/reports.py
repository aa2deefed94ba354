"""The eleven analytical reports over the warehouse.

Each report is a function of a :class:`~shelfmark.plans.common.Warehouse` returning a
DataFrame.  Dimension joins are inner equi-joins: fact rows without a matching member
drop out.  Small dimensions are broadcast after a size check; the fact is aggregated by
its foreign key before it meets a dimension that grows with the data (students), so a
hot key such as ``UNKNOWN`` is one row by the time it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators.joins import small_side
from shelfmark.plans.common import Warehouse, by_day, with_calendar
from shelfmark.schema import BOOK_PURPOSE, DIGITAL_PURPOSE

E_BOOK_TYPE = "E-Book"
TOP_STUDENTS = 5


def _digital(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("purpose") == DIGITAL_PURPOSE)


def _sum_quantity(name: str = "total"):
    return F.sum("quantity").cast("long").alias(name)


def total_books(wh: Warehouse) -> DataFrame:
    """Number of fact rows whose purpose is exactly ``Book Transaction``."""
    loans = F.sum(F.when(F.col("purpose") == BOOK_PURPOSE, wh.fact_rows()))
    return wh.fact.agg(F.coalesce(loans, F.lit(0)).cast("long").alias("total_books"))


def downloads_by_type(wh: Warehouse) -> DataFrame:
    """Digital downloads per resource type, largest first."""
    per_key = _digital(wh.fact).groupBy("resource_key").agg(_sum_quantity("q"))
    res = small_side(wh.resources.select("resource_key", "resource_type"))
    return (
        per_key.join(res, "resource_key")
        .groupBy("resource_type")
        .agg(F.sum("q").cast("long").alias("total_downloads"))
        .orderBy(F.desc("total_downloads"), "resource_type")
    )


def avg_room_duration(wh: Warehouse) -> DataFrame:
    """Mean booked minutes per room number (rooms as the room dimension holds them),
    rounded to 4 places, longest first."""
    per_key = (
        wh.fact.filter(F.col("room_key").isNotNull())
        .groupBy("room_key")
        .agg(F.sum("duration_minutes").alias("m"), F.sum(wh.fact_rows()).alias("n"))
    )
    rooms = small_side(wh.rooms.select("room_key", "room_number"))
    return (
        per_key.join(rooms, "room_key")
        .groupBy("room_number")
        .agg(F.round(F.sum("m").cast("double") / F.sum("n"), 4).alias("avg_duration"))
        .orderBy(F.desc("avg_duration"), "room_number")
    )


def monthly_download_range(wh: Warehouse) -> DataFrame:
    """Largest and smallest single digital quantity per calendar month, years merged."""
    largest, smallest = wh.quantity_range()
    days = by_day(_digital(wh.fact), hi=F.max(largest), lo=F.min(smallest))
    return (
        with_calendar(days, wh.calendar, ["month", "month_name"])
        .groupBy("month", "month_name")
        .agg(F.max("hi").cast("long").alias("max_usage"), F.min("lo").cast("long").alias("min_usage"))
        .orderBy("month")
        .select("month_name", "max_usage", "min_usage")
    )


def usage_by_department(wh: Warehouse) -> DataFrame:
    """Usage quantity per department over all purposes, largest first."""
    per_key = wh.fact.groupBy("department_key").agg(_sum_quantity("q"))
    depts = small_side(wh.departments.select(F.col("department_id").alias("department_key"), "department_name"))
    return (
        per_key.join(depts, "department_key")
        .groupBy("department_name")
        .agg(F.sum("q").cast("long").alias("total_usage"))
        .orderBy(F.desc("total_usage"), "department_name")
    )


def ebook_monthly_trend(wh: Warehouse, resource_type: str = E_BOOK_TYPE) -> DataFrame:
    """Monthly quantity of one resource type (e-books by default) over time."""
    keys = small_side(wh.resources.filter(F.col("resource_type") == resource_type).select("resource_key"))
    days = by_day(wh.fact.join(keys, "resource_key", "left_semi"), q=F.sum("quantity"))
    return (
        with_calendar(days, wh.calendar, ["year", "month", "month_name"])
        .groupBy("year", "month", "month_name")
        .agg(F.sum("q").cast("long").alias("monthly_downloads"))
        .orderBy("year", "month")
        .select("year", "month_name", "monthly_downloads")
    )


def top_students(wh: Warehouse, k: int = TOP_STUDENTS) -> DataFrame:
    """The ``k`` student members with the largest usage quantity; ties by id."""
    per_key = wh.fact.groupBy("student_key").agg(_sum_quantity("q"))
    members = small_side(wh.students.select("student_key", "student_id", "student_type"))
    return (
        per_key.join(members, "student_key")
        .groupBy("student_id", "student_type")
        .agg(F.sum("q").cast("long").alias("total_usage"))
        .orderBy(F.desc("total_usage"), "student_id")
        .limit(k)
    )


def department_rank(wh: Warehouse) -> DataFrame:
    """Departments ranked by digital usage; ties share a rank and leave gaps."""
    per_key = (
        _digital(wh.fact)
        .join(small_side(wh.resources.select("resource_key")), "resource_key", "left_semi")
        .groupBy("department_key")
        .agg(_sum_quantity("q"))
    )
    depts = small_side(wh.departments.select(F.col("department_id").alias("department_key"), "department_name"))
    totals = per_key.join(depts, "department_key").groupBy("department_name").agg(
        F.sum("q").cast("long").alias("digital_usage")
    )
    # One row per department by now, so the unpartitioned window sees a handful of rows.
    ranking = Window.orderBy(F.desc("digital_usage"))
    return totals.withColumn("rank", F.rank().over(ranking).cast("int")).orderBy("rank", "department_name")


def room_vs_digital(wh: Warehouse) -> DataFrame:
    """Quantity on rows with a room key against quantity on digital-usage rows."""
    q = F.col("quantity")
    return wh.fact.agg(
        F.coalesce(F.sum(F.when(F.col("room_key").isNotNull(), q)), F.lit(0)).cast("long").alias("total_room_usage"),
        F.coalesce(F.sum(F.when(F.col("purpose") == DIGITAL_PURPOSE, q)), F.lit(0)).cast("long").alias("total_digital_usage"),
    )


def category_by_department(wh: Warehouse) -> DataFrame:
    """Quantity per department and resource category."""
    per_key = wh.fact.groupBy("department_key", "resource_key").agg(_sum_quantity("q"))
    depts = small_side(wh.departments.select(F.col("department_id").alias("department_key"), "department_name"))
    res = small_side(wh.resources.select("resource_key", "resource_category"))
    return (
        per_key.join(depts, "department_key")
        .join(res, "resource_key")
        .groupBy("department_name", "resource_category")
        .agg(F.sum("q").cast("long").alias("total_usage"))
        .orderBy("department_name", F.desc("total_usage"), "resource_category")
    )


def avg_usage_by_types(wh: Warehouse) -> DataFrame:
    """Mean quantity per fact row for each student type and resource type."""
    per_key = wh.fact.groupBy("student_key", "resource_key").agg(
        F.sum("quantity").alias("q"), F.sum(wh.fact_rows()).alias("n")
    )
    members = small_side(wh.students.select("student_key", "student_type"))
    res = small_side(wh.resources.select("resource_key", "resource_type"))
    return (
        per_key.join(members, "student_key")
        .join(res, "resource_key")
        .groupBy("student_type", "resource_type")
        .agg(F.round(F.sum("q").cast("double") / F.sum("n"), 4).alias("avg_usage"))
        .orderBy("student_type", "resource_type")
    )

ANALYTICAL_REPORTS = {
    "total_books": total_books,
    "downloads_by_type": downloads_by_type,
    "avg_room_duration": avg_room_duration,
    "monthly_download_range": monthly_download_range,
    "usage_by_department": usage_by_department,
    "ebook_monthly_trend": ebook_monthly_trend,
    "top_students": top_students,
    "department_rank": department_rank,
    "room_vs_digital": room_vs_digital,
    "category_by_department": category_by_department,
    "avg_usage_by_types": avg_usage_by_types,
}


# -- jobs over a warehouse folder ---------------------------------------------------
def total_books_job(spark: SparkSession, root: str) -> DataFrame:
    return total_books(Warehouse.read(spark, root))


def downloads_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return downloads_by_type(Warehouse.read(spark, root))


def avg_room_duration_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_room_duration(Warehouse.read(spark, root))


def monthly_download_range_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_download_range(Warehouse.read(spark, root))


def usage_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_by_department(Warehouse.read(spark, root))


def ebook_monthly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return ebook_monthly_trend(Warehouse.read(spark, root))


def top_students_job(spark: SparkSession, root: str) -> DataFrame:
    return top_students(Warehouse.read(spark, root))


def department_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return department_rank(Warehouse.read(spark, root))


def room_vs_digital_job(spark: SparkSession, root: str) -> DataFrame:
    return room_vs_digital(Warehouse.read(spark, root))


def category_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return category_by_department(Warehouse.read(spark, root))


def avg_usage_by_types_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_usage_by_types(Warehouse.read(spark, root))
