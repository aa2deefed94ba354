"""Approximate aggregates for dashboards over a very large fact.

Both use mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles): every task builds a small sketch of its rows and only sketches are
shuffled, so a hot month or a busy room never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.calendar import build_calendar
from shelfmark.schema import FACT
from shelfmark.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch: 1% keeps estimates well
# within 5% of the exact count.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most rows / accuracy (here 0.01% of rows).
QUANTILE_ACCURACY = 10_000


def distinct_students_monthly_approx(fact: DataFrame, calendar: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct student keys active in each year and month."""
    cal = calendar.select("date_key", "year", "month")
    return (
        fact.select("date_key", "student_key")
        .join(F.broadcast(cal), "date_key")
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("student_key", rsd).cast("double").alias("approx_students"))
        .orderBy("year", "month")
    )


def room_minutes_quantiles_approx(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of booked minutes per room."""
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    return (
        fact.filter(F.col("room_key").isNotNull())
        .groupBy("room_key")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q"))
        .select(
            "room_key",
            "rows",
            F.col("_q")[0].cast("long").alias("median_minutes"),
            F.col("_q")[1].cast("long").alias("p90_minutes"),
        )
        .orderBy("room_key")
    )


def distinct_students_monthly_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_students_monthly_approx(read_table(spark, root, FACT), build_calendar(spark))


def room_minutes_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return room_minutes_quantiles_approx(read_table(spark, root, FACT))


__all__ = [
    "distinct_students_monthly_approx",
    "distinct_students_monthly_approx_job",
    "room_minutes_quantiles_approx",
    "room_minutes_quantiles_approx_job",
]
