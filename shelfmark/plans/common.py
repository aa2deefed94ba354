"""Shared pieces of the report plans: the calendar join and table loading."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.calendar import CALENDAR_SQL, build_calendar
from shelfmark.schema import DIM_DEPARTMENT, DIM_RESOURCE, DIM_ROOM, DIM_STUDENT, FACT
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table


@dataclass(frozen=True)
class Warehouse:
    """The star schema a report reads: the fact, the four dimensions and the calendar."""

    fact: DataFrame
    students: DataFrame
    rooms: DataFrame
    departments: DataFrame
    resources: DataFrame
    calendar: DataFrame
    summed: bool = False

    def summed_by(self, *keys: str) -> Warehouse:
        """The same star with the fact read once and summed: ``quantity``, and ``fact_rows`` for the
        number of its rows, per these keys.  Reports that share the keys then need no scan of their own."""
        sums = self.fact.groupBy(*keys).agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("fact_rows"))
        return replace(self, fact=materialize(sums, "summed_fact"), summed=True)

    def fact_rows(self) -> Column:
        """How many fact rows a row of ``fact`` stands for."""
        return F.col("fact_rows") if self.summed else F.lit(1)

    def quantity_range(self) -> tuple[Column, Column]:
        """Largest and smallest quantity of the fact rows that a row of ``fact`` stands for."""
        return (F.col("largest"), F.col("smallest")) if self.summed else (F.col("quantity"), F.col("quantity"))

    @staticmethod
    def read(spark: SparkSession, root: str) -> Warehouse:
        return Warehouse(
            fact=read_table(spark, root, FACT),
            students=read_table(spark, root, DIM_STUDENT),
            rooms=read_table(spark, root, DIM_ROOM),
            departments=read_table(spark, root, DIM_DEPARTMENT),
            resources=read_table(spark, root, DIM_RESOURCE),
            calendar=build_calendar(spark),
        )


def with_calendar(by_day: DataFrame, calendar: DataFrame, columns: list[str]) -> DataFrame:
    """Join rows keyed by ``date_key`` to the calendar (a bounded table, broadcast)."""
    cal = calendar.select("date_key", *columns)
    return by_day.join(F.broadcast(cal), "date_key", "inner")


def by_day(fact: DataFrame, **measures) -> DataFrame:
    """Pre-aggregate the fact per ``date_key`` before the calendar join, so the join and
    every later grouping see at most one row per day."""
    return fact.groupBy("date_key").agg(*[expr.alias(name) for name, expr in measures.items()])
