"""Upkeep of the stored fact, and booking files in several layouts, on small made-up rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import dimensions as dims_ops
from shelfmark.operators import facts
from shelfmark.plans import load, upkeep
from shelfmark.plans.feed_jobs import stage_booking_files
from shelfmark.schema import BOOKING_SCHEMA, FACT, FACT_SCHEMA, STUDENT_SCHEMA
from shelfmark.sources.store import TableStore
from tests.test_load import _seed

# Student, department, resource, room and day of made-up fact rows, and what a repair makes of them.
KEYS = [
    ((2, 1, 1, None, 20240131), (2, 1, 1, None, 20240131)),
    ((77, 9, 8, "R-101", 20240230), (1, 1, 8, "R101", 20240101)),
    ((None, None, None, "R999", 20091231), (None, None, None, "R-UNKNOWN", 20100101)),
    ((1, 2, None, "Lobby", 20360101), (1, 2, None, "R-UNKNOWN", 20351231)),
    ((77, 2, None, "room 130", 7), (1, 2, None, "R130", 20100101)),
]


def fact_row(keys, quantity=1, purpose="Digital Usage"):
    student, department, resource, room, day = keys
    return (day, student, department, resource, room, None, 30, quantity, purpose)


@pytest.fixture()
def warehouse(spark, scratch):
    _seed(spark, f"{scratch}/seed")
    return TableStore(spark, f"{scratch}/store", seed_root=f"{scratch}/seed"), load.Feeds.read(spark, f"{scratch}/seed")


def test_keys_without_a_member_are_repaired_once(spark, warehouse):
    store, feeds = warehouse
    rows = [fact_row(k, i) for i, (k, _) in enumerate(KEYS)] * 2
    store.commit(batch=store.write(FACT, spark.createDataFrame(rows, FACT_SCHEMA)), replace=True)
    expected = Counter([fact_row(k, i) for i, (_, k) in enumerate(KEYS)] * 2)
    assert Counter(map(tuple, upkeep.run_key_repair(store, feeds.bookings).collect())) == expected
    reports = spark.read.parquet(f"{store.root}/orphan_keys")
    assert [(r.missing_key, r.rows) for r in reports.where("dimension = 'resource'").collect()] == [("8", 2)]
    members = store.state()["tables"]
    assert Counter(map(tuple, upkeep.run_key_repair(store, feeds.bookings).collect())) == expected
    assert store.state()["tables"] == members


def test_a_repeated_unknown_student_has_one_key(spark, warehouse):
    store, feeds = warehouse
    unknown = [(k, "UNKNOWN", "Unknown", dt.date(2020, 1, 1), 1) for k in (1, 50, 9)]
    students = spark.createDataFrame(unknown, STUDENT_SCHEMA)
    assert dims_ops.unknown_student_key(students) == 50
    store.write_version("dim_student", students)
    appended = load.run_load(store, feeds).appended
    # One loan names no student and another a member of staff; digital usage never names one.
    keys = {r.student_key for r in appended.where("purpose in ('Book Transaction', 'Digital Usage')").select("student_key").distinct().collect()}
    assert keys & {1, 9, 50} == {50}


def test_reconciliation_shows_repeated_and_lost_days(spark, warehouse):
    store, feeds = warehouse
    loaded = load.run_load(store, feeds, replace_fact=True)
    once = loaded.appended
    lost, twice = 20240205, 20240203
    other = spark.createDataFrame([fact_row((1, 1, 1, None, 20240301), 4, "gift")], FACT_SCHEMA)
    stored = once.where(F.col("date_key") != lost).unionByName(once.where(F.col("date_key") == twice)).unionByName(other)
    dims = facts.Dimensions(*(store.read(f"dim_{x}") for x in ("date", "student", "room", "department", "resource")))
    cands = facts.candidates(facts.Staged.of(feeds.loans, feeds.lines, feeds.bookings), dims).where("reject_reason is null")
    found = {(r.date_key, r.feed): tuple(r)[2:] for r in upkeep.reconcile(cands, stored).collect()}
    assert found[lost, "bookings"] == (1, 0, 0, 0)
    assert found[twice, "loans"] == (1, 2, 1, 2)
    assert found[20240301, "other"] == (0, 1, 0, 4)
    added = {r.feed: r.rows_added for r in loaded.audit.collect()}
    for feed in facts.FEEDS:
        assert sum(v[0] for (_, f), v in found.items() if f == feed) == added[feed]
    assert sum(v[1] for v in found.values()) == stored.count()


def test_compacted_fact_can_be_read_by_year(spark, scratch):
    store = TableStore(spark, scratch)
    days = [(y * 10000 + m * 100 + 1) for y in range(2020, 2026) for m in range(1, 13)] + [20240101] * 400
    rows = [fact_row((i, 1, None, None, day), i % 3, "long " * (i % 50)) for i, day in enumerate(days * 3)]

    def append(name, part):
        spark.createDataFrame(part, FACT_SCHEMA).write.parquet(f"{scratch}/{FACT}/batch={name}")
        store.commit(batch=f"{FACT}/batch={name}")

    for i in range(5):
        append(i, rows[i::5])
    for _ in range(2):
        fact = upkeep.run_compaction(store)
        assert Counter(map(tuple, fact.collect())) == Counter(rows)
        by_file = fact.groupBy(F.input_file_name().alias("file")).agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).collect()
        assert len(by_file) == upkeep.LEAST_FILES
        assert sum(r.lo < 20230000 and r.hi > 20220000 for r in by_file) <= 3
        assert sum(r.lo == r.hi == 20240101 for r in by_file) >= 5
    append("later", rows[:7])
    assert store.read_fact().count() == len(rows) + 7


def test_booking_files_in_any_layout(spark, scratch):
    # Made-up bookings; the same values in each file, as far as it has the columns.
    values = {"BookingID": "{id}", "RoomNumber": '"R-101"', "BookingDate": '"2024-02-05"', "TimeSlot": '" AM, early\n"', "StudentID": '""', "DurationHours": '"2.0"', "Purpose": '"BookingID ""x"""'}
    names = BOOKING_SCHEMA.fieldNames()
    layouts = [(names, {}), (names[::-1], {}), (names, {"DurationHours": "Duration"}), ([n for n in names if n != "DurationHours"], {}), ([n for n in names if n not in ("RoomNumber", "Purpose")], {})]
    for i, (columns, renamed) in enumerate(layouts):
        lines = [",".join(renamed.get(c, c) for c in columns), ",".join(values[c] for c in columns).format(id=i), ",".join("NULL" if c != "BookingID" else str(10 + i) for c in columns)]
        with open(f"{scratch}/{i}.csv", "w") as file:
            file.write("\n".join(lines) + "\n")
    found = {r.booking_id: tuple(r)[1:] for r in stage_booking_files(spark, f"{scratch}/*.csv").collect()}
    for i in range(5):
        full = ["R101", 20240205, " AM, early\n", "NULL", 120, 'BookingID "x"']
        empty = ["R-UNKNOWN", 20240101, "NULL", "NULL", 0, "NULL"]
        for row in (full, empty):
            if i == 3:
                row[4] = 60
            if i == 4:
                row[0], row[5] = "R-UNKNOWN", "Study"
        assert (found[i], found[10 + i]) == (tuple(full), tuple(empty))
    assert len(found) == 10
