"""Run a family of reports in one go and keep every result.

Each report's result is written as its own Parquet folder under one run folder; the
job returns all results in one long table of ``report, row_number, row`` where ``row``
is the result row as JSON and ``row_number`` its position in the report's own order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.plans.common import Warehouse
from shelfmark.plans.olap import OLAP_REPORTS
from shelfmark.plans.pivots import PIVOT_REPORTS
from shelfmark.plans.reports import ANALYTICAL_REPORTS
from shelfmark.schema import BOOK_PURPOSE, DIGITAL_PURPOSE
from shelfmark.session import materialize, shared_dir


def run_reports(
    wh: Warehouse,
    reports: Mapping[str, Callable[[Warehouse], DataFrame]],
    out_dir: str,
) -> DataFrame:
    """Write every report under ``out_dir/<name>`` and return them as one long table."""
    spark = wh.fact.sparkSession
    parts = []
    for name, report in reports.items():
        result = report(wh)
        ordered = result.withColumn("row_number", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
        path = f"{out_dir}/{name}"
        # Reports are aggregates with at most a few thousand rows, so numbering them in
        # one task is cheap; the row number keeps each report's own order on disk.
        ordered.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        parts.append(
            written.select(
                F.lit(name).alias("report"),
                F.col("row_number").cast("long").alias("row_number"),
                F.to_json(F.struct(*[F.col(f"`{c}`") for c in written.columns if c != "row_number"])).alias("row"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# What the analytical reports that are not by day need the fact summed by.
BY_STUDENT = ("top_students", "avg_usage_by_types")
BY_ROOM = ("avg_room_duration",)


def summed_for_reports(wh: Warehouse) -> tuple[Warehouse, Warehouse, Warehouse]:
    """The star with its fact summed by day, by student and by room, all in one scan.

    By day, department, resource and purpose, where purposes other than loans and digital usage are
    one, and a room key only says that there is one; by student and resource; and by room.
    """
    purpose = F.when(F.col("purpose").isin(BOOK_PURPOSE, DIGITAL_PURPOSE), F.col("purpose"))
    in_room = F.when(F.col("room_key").isNotNull(), F.lit("any"))
    by_day = ("date_key", "department_key", "resource_key", "purpose", "in_room")
    sets = [by_day, ("student_key", "resource_key"), ("room_key",)]
    kind = F.when(F.grouping("room_key") == 0, "room").when(F.grouping("student_key") == 0, "student").otherwise("day")
    sums = wh.fact.withColumns({"purpose": purpose, "in_room": in_room}).groupingSets(sets, *by_day, "student_key", "room_key").agg(
        kind.alias("kind"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("fact_rows"),
        F.max("quantity").alias("largest"), F.min("quantity").alias("smallest"), F.sum("duration_minutes").alias("duration_minutes"),
    )
    sums = materialize(sums, "summed_fact")
    day = sums.where("kind = 'day'").withColumn("room_key", F.col("in_room"))
    return tuple(replace(wh, fact=fact, summed=True) for fact in (day, sums.where("kind = 'student'"), sums.where("kind = 'room'")))


def analytical_report_run_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All analytical reports from one scan of the fact."""
    out_dir = out_dir or shared_dir(spark, "analytical_reports")
    day, student, room = summed_for_reports(Warehouse.read(spark, root))
    source = dict.fromkeys(BY_STUDENT, student) | dict.fromkeys(BY_ROOM, room)
    return reduce(DataFrame.unionByName, (run_reports(source.get(name, day), {name: report}, out_dir) for name, report in ANALYTICAL_REPORTS.items()))


def olap_report_run_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    wh = Warehouse.read(spark, root).summed_by("date_key", "resource_key")
    return run_reports(wh, OLAP_REPORTS, out_dir or shared_dir(spark, "olap_reports"))


def pivot_report_run_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Two scans of the fact: per student it is too large to sum for all reports."""
    wh, out_dir = Warehouse.read(spark, root), out_dir or shared_dir(spark, "pivot_reports")
    by_student = {n: r for n, r in PIVOT_REPORTS.items() if n == "pivot_student_category"}
    others = {n: r for n, r in PIVOT_REPORTS.items() if n not in by_student}
    summed = wh.summed_by("date_key", "department_key", "resource_key")
    return run_reports(summed, others, out_dir).unionByName(run_reports(wh, by_student, out_dir))
