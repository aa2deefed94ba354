"""Feed readers and extract writers: round trips through files a test writes."""

import os

import pytest
from pyspark.sql import functions as F

from shelfmark.operators.calendar import build_calendar
from shelfmark.operators.staging import stage_bookings
from shelfmark.plans import dashboards
from shelfmark.sources.tables import read_table


def test_bookings_missing_columns_take_defaults(spark):
    df = spark.createDataFrame([(5, "2024-02-05", 2.5)], "BookingID long, BookingDate string, Duration double")
    row = stage_bookings(df).first()
    assert (row.room_key, row.duration_minutes, row.purpose, row.student_id) == ("R-UNKNOWN", 150, "Study", "NULL")
    row = stage_bookings(df.drop("Duration")).first()
    assert row.duration_minutes == 60


def test_dashboard_export_round_trip(spark, data_dir, scratch):
    fact = read_table(spark, f"{data_dir}/sf0.01", "fact_library_usage")
    calendar = build_calendar(spark)
    paths = dashboards.export_dashboards(fact, calendar, scratch)
    ops = spark.read.option("header", True).schema(dashboards.OPERATIONAL_DDL).csv(paths.operational_path)
    assert [tuple(r) for r in ops.collect()] == [tuple(r) for r in dashboards.operational_dashboard(fact, calendar).collect()]
    exe = spark.read.option("header", True).schema(dashboards.EXECUTIVE_DDL).csv(paths.executive_path)
    assert [tuple(r) for r in exe.collect()] == [tuple(r) for r in dashboards.executive_dashboard(fact).collect()]
    header = open(next(__import__("glob").iglob(f"{paths.operational_path}/part-*.csv"))).readline().strip()
    assert header == "full_date,total_usage,digital_usage,room_bookings"
    assert ops.agg(F.sum("total_usage")).first()[0] == exe.first().total_usage
