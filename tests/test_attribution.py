"""Departments, time slots, titles and double bookings on small made-up feeds."""

import datetime as dt

from pyspark.sql import functions as F

from shelfmark.functions.slots import clock_text, slot_minutes
from shelfmark.operators import exports
from shelfmark.plans import attribution, circulation
from shelfmark.schema import BOOKING_SCHEMA, EXPORT_LINE_SCHEMA, LOAN_SCHEMA
from tests.test_load import _seed


def test_slots(spark):
    typed = {
        "10AM-12PM": ("10:00", "12:00"), " 10:00 - 12:00": ("10:00", "12:00"), "2-4pm": ("14:00", "16:00"), "11-1pm": ("11:00", "13:00"),
        "9pm-1": ("21:00", "01:00"), "Night": ("18:00", "20:00"), "0:30-2": ("00:30", "02:00"), "25-26": (None, None), "soon": (None, None), None: (None, None),
    }
    start, end = slot_minutes(F.col("t"))
    frame = spark.createDataFrame([(x,) for x in typed], "t string").select("t", start.alias("a"), end.alias("b"))
    assert {r.t: (r.a, r.b) for r in frame.select("t", clock_text(F.col("a")).alias("a"), clock_text(F.col("b")).alias("b")).collect()} == typed


def test_fact_rows_get_their_department_and_slot(spark, scratch):
    _seed(spark, f"{scratch}/seed")
    rows = attribution.department_attribution_job(spark, f"{scratch}/seed", f"{scratch}/departments").collect()
    # One loan and one digital record are of Biology; "Eng." and "Econ" have no member here.
    assert len(rows) == 10 and sorted(r.purpose for r in rows if r.department_key == 2) == ["Book Transaction", "Digital Usage"]
    rows = attribution.time_slot_attribution_job(spark, f"{scratch}/seed", f"{scratch}/slots").collect()
    assert sorted((r.room_key, r.time_slot_key, r.slot_start, r.slot_end) for r in rows) == [
        ("R-UNKNOWN", 14001600, "14:00", "16:00"), ("R101", 8001000, "08:00", "10:00"), *[("R130", 8001000, "08:00", "10:00")] * 2]
    members = spark.read.parquet(f"{scratch}/slots/dim_time_slot.parquet")
    assert {r.time_slot_key for r in members.collect()} == {8001000, 14001600} and members.count() == 2


def test_records_of_a_file_without_header_are_quarantined(spark):
    lines = spark.createDataFrame([("a.csv", 2, '"2024-01-02;""1"""')], EXPORT_LINE_SCHEMA)
    assert [(r.line_no, r.too_long, r.n_columns) for r in exports.records(lines).collect()] == [(2, True, 0)]


def test_title_circulation(spark):
    loans = [
        ("978-0-306-40615-7", "2024-01-01", "2024-01-11"), ("0306406152", "01/02/2024", "2024-01-31"), ("030640615x ", "2024-01-01", None),
        ("978030640615", "2024-01-01", "2024-01-02"), (None, "1999-01-01", "2024-01-02"),
    ]
    rows = [(i, None, isbn, out, back, None, None) for i, (isbn, out, back) in enumerate(loans)]
    got = circulation.title_circulation(spark.createDataFrame(rows, LOAN_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {("978030640615", 3, 1, 10.0), (None, 2, 0, 1.0)}


def test_double_bookings_against_all_pairs(spark):
    slots = ["8-10", "10-12", "9-11", "9:30-10", "23-1", "22-23:30", "8-8", "later", "AM", "8AM-12PM"]
    days = ["2024-02-05", "05-feb-2024", "Feb 6, 2024", "junk"]
    rows = [(i, ("R1", "Room 2", "Lobby")[i % 3], days[i * 7 % 4], slots[i * 3 % 10], None, None, None) for i in range(60)]
    got = circulation.room_double_bookings(spark.createDataFrame([*rows, rows[0]], BOOKING_SCHEMA)).collect()
    spans = dict(zip(slots, [(480, 600), (600, 720), (540, 660), (570, 600), (1380, 1440), (1320, 1410), (480, 480), None, (480, 600), (480, 720)], strict=True))
    dates = dict(zip(days, [dt.date(2024, 2, 5), dt.date(2024, 2, 5), dt.date(2024, 2, 6), None], strict=True))
    real = [(r[0], r[1], dates[r[2]], *spans[r[3]]) for r in rows if r[1] != "Lobby" and dates[r[2]] and spans[r[3]]]
    clash = lambda a, b: a[0] != b[0] and a[1:3] == b[1:3] and max(a[3], b[3]) < min(a[4], b[4])
    expected = {a[0]: n for a in real if (n := sum(clash(a, b) for b in real))}
    assert len(got) == len(expected) > 10 and {r.booking_id: r.clashes for r in got} == expected
