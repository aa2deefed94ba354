"""Calendar, dimension merges, seeds, the room purge and surrogate-key numbering."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import dimensions as D
from shelfmark.operators.calendar import build_calendar, repair_calendar
from shelfmark.operators.keys import number_in_order
from shelfmark.schema import DEPARTMENT_SCHEMA, RESOURCE_SCHEMA, ROOM_SCHEMA, STUDENT_SCHEMA


def test_calendar(spark):
    cal = build_calendar(spark)
    assert cal.count() == 9496
    row = cal.filter(F.col("date_key") == 20100102).first()
    assert (row.day_of_week, row.week_of_year, row.year, row.is_weekend, row.month_name) == ("Saturday", 53, 2010, 1, "January")
    assert cal.agg(F.min("date_key"), F.max("date_key"), F.sum("is_holiday")).first() == (20100101, 20351231, 0)


@pytest.mark.parametrize(
    "kind, rows, case",
    [("empty", 9496, "built"), ("renumbered", 9496, "rebuilt"), ("first_100", 9496, "topped_up"),
     ("first_9001", 9001, "kept"), ("complete", 9496, "kept")],
)
def test_calendar_repair(spark, kind, rows, case):
    full = build_calendar(spark)
    ordered = full.orderBy("date_key")
    existing = {
        "empty": full.limit(0),
        "renumbered": full.filter(F.col("year") == 2010).withColumn("date_key", F.col("day_of_year")),
        "first_100": ordered.limit(100),
        "first_9001": ordered.limit(9001),
        "complete": full,
    }[kind]
    repaired = repair_calendar(existing)
    assert repaired.case == case
    assert repaired.table.count() == rows
    assert repaired.table.select("date_key").distinct().count() == rows


def test_student_merge_is_stable(spark):
    existing = spark.createDataFrame(
        [(1, "UNKNOWN", "Unknown", dt.date(2020, 1, 1), 1), (7, "STU-5", "Student", dt.date(2021, 1, 1), 1)], STUDENT_SCHEMA
    )
    kept = spark.createDataFrame([("STU-9",), ("STU-5",), ("STU-10",), ("STU-9",), ("stu-5 ",)], "student_id string")
    merged = D.merge_students(existing, kept).table
    got = {r.student_id: r.student_key for r in merged.collect()}
    # New ids in code-point order after the largest key; existing rows untouched.
    assert got == {"UNKNOWN": 1, "STU-5": 7, "STU-10": 8, "STU-9": 9, "stu-5 ": 10}
    again = D.merge_students(merged, kept)
    assert again.added == 0 and not again.changed
    again = again.table
    assert sorted(again.collect()) == sorted(merged.collect())


def test_student_merge_adds_unknown_first(spark):
    existing = spark.createDataFrame([(3, "STU-1", "Student", dt.date(2021, 1, 1), 1)], STUDENT_SCHEMA)
    merged = D.merge_students(existing, spark.createDataFrame([("STU-2",)], "student_id string")).table
    got = {r.student_id: (r.student_key, r.student_type) for r in merged.collect()}
    assert got == {"STU-1": (3, "Student"), "UNKNOWN": (4, "Unknown"), "STU-2": (5, "Student")}


def test_numbering_across_many_partitions(spark, monkeypatch):
    import shelfmark.operators.keys as keys

    monkeypatch.setattr(keys, "MEMBERS_PER_PARTITION", 50)
    ids = spark.range(0, 1000).select(F.format_string("S%05d", (F.col("id") * 7919) % 1000).alias("sid"))
    numbered, total = number_in_order(ids, "sid", "k", 100)
    assert total == 1000
    numbered = numbered.collect()
    by_id = sorted((r.sid, r.k) for r in numbered)
    assert [k for _, k in by_id] == list(range(101, 1101))


def test_room_purge_and_merge(spark):
    rooms = spark.createDataFrame(
        [("R-UNKNOWN", "UNKNOWN", "Unknown", None, 1), ("R12", "R12", "Study Room", 4, 1), ("Room12", "Room12", "Study Room", None, 1),
         ("R-12", "R-12", "Study Room", 6, 1), ("r105", "r105", "Study Room", None, 1), ("R 110", "R 110", "Group Room", 10, 0)],
        ROOM_SCHEMA,
    )
    assert sorted(r.room_key for r in D.purge_rooms(rooms).collect()) == ["R-UNKNOWN", "R12"]
    seen = spark.createDataFrame([("R12",), ("R130",), ("R-UNKNOWN",), ("R130",)], "room_key string")
    result = D.merge_rooms(rooms, seen)
    assert (result.added, result.removed) == (1, 4)
    merged = result.table
    got = {r.room_key: (r.room_number, r.room_description, r.capacity) for r in merged.collect()}
    assert got == {"R-UNKNOWN": ("UNKNOWN", "Unknown", None), "R12": ("R12", "Study Room", 4), "R130": ("R130", "Study Room", None)}
    no_fallback = D.merge_rooms(rooms.filter(F.col("room_key") != "R-UNKNOWN"), seen).table
    assert no_fallback.filter(F.col("room_key") == "R-UNKNOWN").first().room_number == "UNKNOWN"


def test_resource_and_department_seeds(spark):
    res = spark.createDataFrame([(5, "RES-JOURNAL", "J", "Journal", "Digital", "x", None, None)], RESOURCE_SCHEMA)
    seeded = {r.resource_id: r.resource_key for r in D.seed_resources(res).table.collect()}
    assert seeded == {"RES-JOURNAL": 5, "RES-BOOK": 6, "RES-E-BOOK": 7, "RES-ARTICLE": 8}
    dept = spark.createDataFrame([(3, "History")], DEPARTMENT_SCHEMA)
    assert sorted(D.seed_department(dept).table.collect()) == [(3, "History"), (4, "Unknown")]
    with pytest.raises(D.MissingMemberError):
        D.unknown_department_id(dept)
