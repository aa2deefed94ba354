"""Cross-tab reports: quantity summed over two labels, one label down, one across.

The fact is aggregated to ``(row label, column label)`` totals on the executors before
pivoting, so the pivot itself works on a few hundred rows.  Column labels depend on the
data: they are read from that small aggregate (never from the fact) and passed to
``pivot`` explicitly, which fixes the output schema and avoids a second discovery job.
Null labels are dropped, cells without rows are 0, rows and columns are in ascending
code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import column_label
from shelfmark.operators.joins import small_side
from shelfmark.plans.common import Warehouse, with_calendar
from shelfmark.session import materialize


def crosstab(totals: DataFrame, row: str, column: str, value: str = "q", plain_names: bool = False) -> DataFrame:
    """Pivot pre-aggregated ``totals`` (one row per row/column label pair or more).

    Columns are in the order of their labels and named by them; ``plain_names`` turns each
    run of characters other than ASCII letters and digits into one underscore, and labels
    that then read the same share a column.
    """
    labelled = totals.select(row, F.col(column).cast("string").alias("_label"), value).dropna()
    # Small (labels x labels) and read twice, for the labels and for the pivot, so it is
    # written once instead of aggregating the fact twice.
    pairs = materialize(labelled.groupBy(row, "_label").agg(F.sum(value).cast("long").alias("_v")), "pivot_cells")
    name = column_label(F.col("_label")) if plain_names else F.col("_label")
    pairs = pairs.withColumn("_name", name)
    labels = pairs.groupBy("_name").agg(F.min("_label").alias("_first")).orderBy("_first").collect()
    names = [r["_name"] for r in labels]
    out = pairs.groupBy(row).pivot("_name", names).agg(F.sum("_v"))
    cell = lambda c: F.coalesce(F.col("`" + c.replace("`", "``") + "`"), F.lit(0)).cast("long").alias(c)
    return out.select(row, *map(cell, names)).orderBy(row)


def _depts(wh: Warehouse) -> DataFrame:
    return small_side(wh.departments.select(F.col("department_id").alias("department_key"), "department_name"))


def pivot_resource_year(wh: Warehouse) -> DataFrame:
    """Resource types down, years across."""
    totals = wh.fact.groupBy("date_key", "resource_key").agg(F.sum("quantity").alias("q"))
    joined = with_calendar(totals, wh.calendar, ["year"]).join(
        small_side(wh.resources.select("resource_key", "resource_type")), "resource_key"
    )
    return crosstab(joined, "resource_type", "year")


def pivot_department_resource(wh: Warehouse) -> DataFrame:
    """Departments down, resource types across (bookings have no resource and drop out)."""
    totals = wh.fact.groupBy("department_key", "resource_key").agg(F.sum("quantity").alias("q"))
    joined = totals.join(_depts(wh), "department_key").join(
        small_side(wh.resources.select("resource_key", "resource_type")), "resource_key"
    )
    return crosstab(joined, "department_name", "resource_type", plain_names=True)


def pivot_student_category(wh: Warehouse) -> DataFrame:
    """Student types down, resource categories across."""
    totals = wh.fact.groupBy("student_key", "resource_key").agg(F.sum("quantity").alias("q"))
    joined = totals.join(small_side(wh.students.select("student_key", "student_type")), "student_key").join(
        small_side(wh.resources.select("resource_key", "resource_category")), "resource_key"
    )
    return crosstab(joined, "student_type", "resource_category")


def pivot_month_department(wh: Warehouse) -> DataFrame:
    """Month names down (years merged, alphabetical), departments across."""
    totals = wh.fact.groupBy("date_key", "department_key").agg(F.sum("quantity").alias("q"))
    joined = with_calendar(totals, wh.calendar, ["month_name"]).join(_depts(wh), "department_key")
    return crosstab(joined, "month_name", "department_name", plain_names=True)


PIVOT_REPORTS = {
    "pivot_resource_year": pivot_resource_year,
    "pivot_department_resource": pivot_department_resource,
    "pivot_student_category": pivot_student_category,
    "pivot_month_department": pivot_month_department,
}


def pivot_resource_year_job(spark: SparkSession, root: str) -> DataFrame:
    return pivot_resource_year(Warehouse.read(spark, root))


def pivot_department_resource_job(spark: SparkSession, root: str) -> DataFrame:
    return pivot_department_resource(Warehouse.read(spark, root))


def pivot_student_category_job(spark: SparkSession, root: str) -> DataFrame:
    return pivot_student_category(Warehouse.read(spark, root))


def pivot_month_department_job(spark: SparkSession, root: str) -> DataFrame:
    return pivot_month_department(Warehouse.read(spark, root))
