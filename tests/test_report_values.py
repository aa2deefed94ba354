"""Reports over a few made-up fact rows, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.functions.labels import is_canonical_room
from shelfmark.operators.calendar import build_calendar
from shelfmark.plans import conform, olap, pivots, reports
from shelfmark.plans.common import Warehouse
from shelfmark.schema import DEPARTMENT_SCHEMA, FACT_SCHEMA, RESOURCE_SCHEMA

BOOK, WEB = "Book Transaction", "Digital Usage"
FACT = [
    (20230105, 1, 1, 1, None, None, 0, 1, BOOK),
    (20240105, 2, 2, 1, None, None, 0, 1, BOOK),
    (20240105, 2, 2, 1, None, None, 0, 1, BOOK),  # a repeat counts again
    (20240210, 1, 1, 2, None, None, 30, 5, WEB),
    (20240210, 1, 1, 3, None, None, 10, 2, WEB),
    (20250301, 9, 2, 2, None, None, 20, 4, WEB),  # a student who is no member
    (20240105, 2, 1, None, "R101", None, 60, 0, "Study"),
    (20240301, 1, 7, None, "R999", None, 90, 0, "Study"),  # neither room nor department is a member
    (19990101, 2, 2, 1, None, None, 0, 1, BOOK),  # a day outside the calendar
]


@pytest.fixture(scope="module")
def warehouse(spark):
    kinds = [(1, "RES-BOOK", "Book", "Book", "Non-Print"), (2, "RES-E-BOOK", "E-Book", "E-Book", "Digital"), (3, "RES-EB", "EB", "EB", "Digital"), (4, "RES-MAP", "Map", None, None)]
    return Warehouse(
        fact=spark.createDataFrame(FACT, FACT_SCHEMA),
        students=spark.createDataFrame([(1, "UNKNOWN", "Unknown"), (2, "STU-1", "Student")], "student_key long, student_id string, student_type string"),
        rooms=spark.createDataFrame([("R101", "R101")], "room_key string, room_number string"),
        departments=spark.createDataFrame([(1, "Unknown"), (2, "Computer Science")], DEPARTMENT_SCHEMA),
        resources=spark.createDataFrame([(*k, None, None, None) for k in kinds], RESOURCE_SCHEMA),
        calendar=build_calendar(spark),
    )


EXPECTED = [
    (reports.total_books, [(4,)]),
    (reports.downloads_by_type, [("E-Book", 9), ("EB", 2)]),
    (reports.avg_room_duration, [("R101", 60.0)]),
    (reports.monthly_download_range, [("February", 5, 2), ("March", 4, 4)]),
    (reports.usage_by_department, [("Unknown", 8), ("Computer Science", 7)]),
    (reports.ebook_monthly_trend, [(2024, "February", 5), (2025, "March", 4)]),
    (reports.top_students, [("UNKNOWN", "Unknown", 8), ("STU-1", "Student", 3)]),
    (reports.department_rank, [("Unknown", 7, 1), ("Computer Science", 4, 2)]),
    (reports.room_vs_digital, [(0, 11)]),
    (reports.category_by_department, [("Computer Science", "Digital", 4), ("Computer Science", "Non-Print", 3), ("Unknown", "Digital", 7), ("Unknown", "Non-Print", 1)]),
    (reports.avg_usage_by_types, [("Student", "Book", 1.0), ("Unknown", "Book", 1.0), ("Unknown", "EB", 2.0), ("Unknown", "E-Book", 5.0)]),
    (olap.drill_year, [(2023, 1), (2024, 6), (2025, 1)]),
    (olap.drill_month, [(2023, "January", 1), (2024, "January", 3), (2024, "February", 2), (2024, "March", 1), (2025, "March", 1)]),
    (olap.rollup_month, [(2023, "January", 1), (2024, "January", 2), (2024, "February", 7), (2024, "March", 0), (2025, "March", 4)]),
    (olap.rollup_year, [(2023, 1), (2024, 9), (2025, 4)]),
    (olap.dice_digital_year, [("February", 7)]),
    (olap.usage_rollup_subtotals, [(2023, 1, 1, 1), (2023, None, 1, 1), (2024, 1, 3, 2), (2024, 2, 2, 7), (2024, 3, 1, 0), (2024, None, 6, 9), (2025, 3, 1, 4), (2025, None, 1, 4), (None, None, 8, 14)]),
]


@pytest.mark.parametrize(("report", "rows"), EXPECTED, ids=lambda x: getattr(x, "__name__", ""))
def test_report(warehouse, report, rows):
    assert sorted(map(tuple, report(warehouse).collect()), key=repr) == sorted(rows, key=repr)


def test_days(warehouse):
    days = lambda report: sorted((str(d), n) for d, n in report(warehouse).collect())
    assert days(olap.drill_day) == [("2023-01-05", 1), ("2024-01-05", 3), ("2024-02-10", 2), ("2024-03-01", 1), ("2025-03-01", 1)]
    assert days(olap.slice_digital) == [("2024-02-10", 7), ("2025-03-01", 4)]


@pytest.mark.parametrize(
    ("report", "columns", "rows"),
    [
        (pivots.pivot_resource_year, ["resource_type", "2023", "2024", "2025"], [("Book", 1, 2, 0), ("E-Book", 0, 5, 4), ("EB", 0, 2, 0)]),
        (pivots.pivot_department_resource, ["department_name", "Book", "E_Book", "EB"], [("Computer Science", 3, 4, 0), ("Unknown", 1, 5, 2)]),
        (pivots.pivot_student_category, ["student_type", "Digital", "Non-Print"], [("Student", 0, 3), ("Unknown", 7, 1)]),
        (pivots.pivot_month_department, ["month_name", "Computer_Science", "Unknown"], [("February", 0, 7), ("January", 2, 1), ("March", 4, 0)]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_pivot_names_and_order(warehouse, report, columns, rows):
    table = report(warehouse)
    assert table.columns == columns
    assert [tuple(r) for r in table.collect()] == rows


def test_only_whole_room_keys_are_canonical(spark):
    rooms = spark.createDataFrame([("R101",), ("R101\n",), ("R-UNKNOWN",), ("r101",), ("R",)], "room string")
    assert [r.room for r in rooms.where(is_canonical_room(F.col("room"))).collect()] == ["R101", "R-UNKNOWN"]


def test_departments_match_as_a_whole(spark):
    typed = {"English": None, "Comparative Literature": None, " comp. science ": "Computer Science", "Computer Science" + " " * 40: "Computer Science", "ENGG": "Engineering", None: None}
    frame = spark.createDataFrame([(x,) for x in typed], "typed string")
    assert {r.typed: r.name for r in frame.select("typed", conform.canonical_department(F.col("typed")).alias("name")).collect()} == typed


def test_time_slots_keep_minutes_and_halves_of_the_day(spark):
    slots = {"8:30AM-10AM": (8301000, "08:30-10:00"), "2-4pm": (14001600, "14:00-16:00"), "11-1pm": (11001300, "11:00-13:00"), "8AM-12PM": (8001200, "08:00-12:00"), "Morning": (8001000, "08:00-10:00"), "10-2 PM": (10001400, "10:00-14:00"), "9pm-1": (21000100, "21:00-01:00"), "later": (0, "Unknown")}
    frame = spark.createDataFrame([(x,) for x in slots], "TimeSlot string")
    assert {r.raw_time_slot: (r.time_slot_key, r.time_slot_name) for r in conform.time_slot_conform(frame).collect()} == slots
