"""The warehouse load end to end on small made-up feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import facts
from shelfmark.operators.calendar import build_calendar
from shelfmark.operators.dimensions import MissingMemberError
from shelfmark.plans import load
from shelfmark.schema import (
    BOOKING_SCHEMA, DEPARTMENT_SCHEMA, EXPORT_LINE_SCHEMA, FACT_SCHEMA, LOAN_SCHEMA, RESOURCE_SCHEMA, ROOM_SCHEMA,
    STUDENT_SCHEMA,
)
from shelfmark.sources.store import TableStore

# Made-up feed rows, including junk ids, junk dates and a repeated booking.
LOANS = [
    (1, "STU-1", "978", "2024-02-03", None, "Biology", "Textbook"),
    (2, None, "978", "Jul 09, 2023", None, None, None),
    (3, "STAFF-9", "979", "03/04/2024", "2024-04-10", "Eng.", "Fiction"),
    (4, "STU-2 ", None, "1999-01-01", None, "  Econ ", "Reference"),
]
LINES = [
    ("exports/digital_usage_20240305_000000.csv", 1, '"Date;""UserType"";""ResourceType"";""Faculty"";""DownloadCount"";""Duration_Minutes"""'),
    ("exports/digital_usage_20240305_000000.csv", 2, '"2024-03-01;""Student"";""E-book"";""Biology"";""3"";NULL"'),
    ("exports/digital_usage_20240305_000000.csv", 3, '"2024-03-02;""Student"";""Journal"";""Arts; Humanities"";""2"";""30"""'),
    ("exports/digital_usage_20240401_000001.csv", 1, '"Date;""UserType"";""ResourceType"";""Faculty"";""DownloadCount"""'),
]
BOOKINGS = [
    (10, "Room 101", "2024-02-05", "Morning", "STU-1", "2.0", "Study"),
    (11, "Lobby", "05-Feb-2024", "PM", None, "two", None),
    (12, "R-130", "2024-02-06", "AM", "STU-3", "4.1", "Meeting"),
    (12, "R-130", "2024-02-06", "AM", "STU-3", "4.1", "Meeting"),
]


def _seed(spark, root):
    spark.createDataFrame(LOANS, LOAN_SCHEMA).write.parquet(f"{root}/book_transactions.parquet")
    spark.createDataFrame(LINES, EXPORT_LINE_SCHEMA).write.parquet(f"{root}/digital_usage_lines.parquet")
    spark.createDataFrame(BOOKINGS, BOOKING_SCHEMA).write.parquet(f"{root}/room_bookings.parquet")
    spark.createDataFrame([(1, "UNKNOWN", "Unknown", dt.date(2020, 1, 1), 1), (2, "STU-1", "Student", dt.date(2021, 1, 1), 1)],
                          STUDENT_SCHEMA).write.parquet(f"{root}/dim_student.parquet")
    spark.createDataFrame([("R-UNKNOWN", "UNKNOWN", "Unknown", None, 1), ("R101", "R101", "Study Room", 4, 1), ("Room12", "Room12", "Study Room", None, 1)],
                          ROOM_SCHEMA).write.parquet(f"{root}/dim_room.parquet")
    spark.createDataFrame([(1, "Unknown"), (2, "Biology")], DEPARTMENT_SCHEMA).write.parquet(f"{root}/dim_department.parquet")
    spark.createDataFrame([(1, "RES-BOOK", "Physical Book", "Book", "Physical", "Various", "Various", None)],
                          RESOURCE_SCHEMA).write.parquet(f"{root}/dim_resource.parquet")
    spark.createDataFrame([(20240101, 1, 1, 1, None, None, 0, 1, "Book Transaction")], FACT_SCHEMA).write.parquet(
        f"{root}/fact_library_usage.parquet")


@pytest.fixture()
def warehouse(spark, scratch):
    seed = f"{scratch}/seed"
    _seed(spark, seed)
    return TableStore(spark, f"{scratch}/store", seed_root=seed), load.Feeds.read(spark, seed)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_appends_and_reconciles(warehouse):
    store, feeds = warehouse
    result = load.run_load(store, feeds)
    # 4 loans + 1 digital record + 1 placeholder + 4 bookings; the long record is quarantined.
    assert result.rows_appended == 10
    audit = {r.feed: r for r in result.audit.collect()}
    assert audit["digital"].too_many_fields == 1 and audit["digital"].rows_read == 3
    for r in audit.values():
        assert r.rows_read == r.rows_added + r.no_date + r.no_student + r.no_resource + r.too_many_fields
    assert audit["all"].rows_read == 11
    assert [(r.feed, r.source_ref, r.reject_reason) for r in result.rejects.collect()] == [
        ("digital", "exports/digital_usage_20240305_000000.csv:3", "too_many_fields")
    ]
    students = {r.student_id: r.student_key for r in store.read("dim_student").collect()}
    assert students == {"UNKNOWN": 1, "STU-1": 2, "STU-2 ": 3, "STU-3": 4}
    rows = _multiset(result.appended)
    loans = [r for r in rows if r[8] == "Book Transaction"]
    assert sorted((r[0], r[1], r[3]) for r in loans) == [(20100101, 3, 1), (20240101, 1, 1), (20240203, 2, 1), (20240403, 1, 1)]
    bookings = sorted((r[4], r[6], r[1], r[8]) for r in rows if r[4] is not None)
    assert bookings == [("R-UNKNOWN", 0, 1, "NULL"), ("R101", 120, 2, "Study"), ("R130", 245, 4, "Meeting"), ("R130", 245, 4, "Meeting")]
    assert {r.room_key for r in store.read("dim_room").collect()} == {"R-UNKNOWN", "R101", "R130"}
    assert store.read_fact().count() == 11


def test_second_load_doubles_fact_and_keeps_dimensions(warehouse):
    store, feeds = warehouse
    first = load.run_load(store, feeds)
    dims_before = {n: _multiset(store.read(n)) for n in ("dim_student", "dim_room", "dim_department", "dim_resource")}
    versions = {n: store.latest_version(n) for n in dims_before}
    second = load.run_load(store, feeds)
    assert _multiset(second.appended) == _multiset(first.appended)
    assert {n: _multiset(store.read(n)) for n in dims_before} == dims_before
    assert {n: store.latest_version(n) for n in dims_before} == versions
    assert store.read_fact().count() == 1 + 2 * first.rows_appended


def test_rebuild_is_idempotent(warehouse):
    store, feeds = warehouse
    load.run_load(store, feeds, replace_fact=True)
    after_first = _multiset(store.read_fact())
    dims = {n: _multiset(store.read(n)) for n in ("dim_student", "dim_room")}
    load.run_load(store, feeds, replace_fact=True)
    assert _multiset(store.read_fact()) == after_first
    assert {n: _multiset(store.read(n)) for n in dims} == dims
    assert len(after_first) == 10


def test_incremental_restart_loads_each_row_once(spark, warehouse):
    store, feeds = warehouse
    part = load.Feeds(feeds.loans.filter(F.col("TransactionID") <= 2), feeds.lines.limit(0), feeds.bookings.filter(F.col("BookingID") <= 11))
    assert load.run_incremental(store, part).rows_appended == 4
    # A run that dies after writing its rows but before its commit marker leaves nothing visible.
    pending = load.pending_feeds(feeds, store.progress())
    staged = facts.Staged.of(pending.loans, pending.lines, pending.bookings)  # as a run would stage them
    orphan = facts.accepted_rows(facts.candidates(staged, load.merge_dimensions(
        spark, pending, store.read("dim_student"), store.read("dim_room"), store.read("dim_department"),
        store.read("dim_resource"), store.read("dim_date")).as_dimensions()))
    orphan.write.parquet(f"{store.root}/fact_library_usage/batch=incremental-crashed/accepted=true")
    assert load.incremental_rows(store).count() == 4
    result = load.run_incremental(store, feeds)
    assert result.rows_appended == 6
    assert load.run_incremental(store, feeds) is None
    full = load.run_load(TableStore(spark, store.root + "-full", seed_root=store.seed_root), feeds)
    assert _multiset(load.incremental_rows(store)) == _multiset(full.appended)


def test_incremental_after_a_rebuild_loads_nothing_twice(spark, warehouse):
    store, feeds = warehouse
    assert load.run_incremental(store, feeds).rows_appended == 10
    load.run_load(store, feeds, replace_fact=True)
    assert load.run_incremental(store, feeds) is None
    assert store.read_fact().count() == 10
    # A made-up third copy of the last booking arrives late, next to another row with its id.
    late = spark.createDataFrame([BOOKINGS[-1], (12, "R-101", "2024-02-07", "AM", "STU-1", "1.0", "Study")], BOOKING_SCHEMA)
    grown = load.Feeds(feeds.loans, feeds.lines, feeds.bookings.unionByName(late))
    assert load.run_incremental(store, grown).rows_appended == 2
    assert load.run_incremental(store, grown) is None
    assert store.read_fact().where("room_key = 'R130'").count() == 3


@pytest.mark.parametrize("step", ["write_candidates", "write_audit", "commit"])
def test_a_stopped_load_shows_nothing_and_is_repeated_whole(warehouse, monkeypatch, step):
    store, feeds = warehouse
    students = store.read("dim_student").count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, step, stop)
        with pytest.raises(RuntimeError):
            load.run_incremental(store, feeds)
    assert store.read_fact().count() == 1 and store.read("dim_student").count() == students
    result = load.run_incremental(store, feeds)
    assert result.rows_appended == 10 and result.rejects.count() == 1
    assert store.read_fact().count() == 11


def test_first_failure_wins_and_missing_department_stops(spark):
    calendar = build_calendar(spark).filter(F.col("year") == 2024)
    students = spark.createDataFrame([(2, "STU-1", "Student", dt.date(2021, 1, 1), 1)], STUDENT_SCHEMA)
    dims = facts.Dimensions(
        calendar=calendar,
        students=students,
        rooms=spark.createDataFrame([], ROOM_SCHEMA),
        departments=spark.createDataFrame([(1, "Unknown")], DEPARTMENT_SCHEMA),
        resources=spark.createDataFrame([], RESOURCE_SCHEMA),
    )
    loans = spark.createDataFrame(
        [(1, "nobody", None, "2011-05-05", None, None, None), (2, "nobody", None, "2024-05-05", None, None, None),
         (3, "STU-1", None, "2024-05-05", None, None, None)], LOAN_SCHEMA)
    cands = facts.loan_candidates(facts.stage_loans(loans), dims, facts.Keys.of(dims))
    assert sorted((r.source_ref, r.reject_reason) for r in cands.collect()) == [
        ("1", "no_date"), ("2", "no_student"), ("3", "no_resource")]
    no_unknown = facts.Dimensions(dims.calendar, students, dims.rooms, spark.createDataFrame([(1, "History")], DEPARTMENT_SCHEMA), dims.resources)
    with pytest.raises(MissingMemberError):
        facts.Keys.of(no_unknown)


def test_written_staging_gives_the_same_rows(warehouse):
    store, feeds = warehouse
    plain = load.run_load(store, feeds)
    staged = load.run_load(store, feeds, write_staging=True)
    assert _multiset(staged.appended) == _multiset(plain.appended)
    assert _multiset(staged.rejects) == _multiset(plain.rejects)
    written = store.spark.read.parquet(f"{store.root}/staged_digital/batch={staged.batch_id}/quarantined=true")
    assert written.count() == 1


def test_a_new_student_is_written_alone(spark, warehouse, monkeypatch):
    store, feeds = warehouse
    load.run_load(store, feeds)
    before = {tuple(r) for r in store.read("dim_student").collect()}
    for i, most in enumerate((50, 2)):
        monkeypatch.setattr("shelfmark.sources.store.MOST_FOLDERS", most)
        loans = spark.createDataFrame([(100 + i, f"STU-new{i}", None, None, None, None, None)], LOAN_SCHEMA)
        load.run_load(store, load.Feeds(loans, feeds.lines, feeds.bookings))
        after = {tuple(r) for r in store.read("dim_student").collect()}
        assert before < after and [r[1] for r in after - before] == [f"STU-new{i}"]
        folders = store.latest_version("dim_student")
        assert isinstance(folders, list) == (most == 50)
        if most == 50:
            assert store.open(folders[-1]).count() == 1
        before = after


def test_counts_observed_by_a_load_match_its_candidates(spark, warehouse):
    store, feeds = warehouse
    result = load.run_load(store, feeds)
    cands = spark.read.parquet(f"{store.root}/fact_library_usage/batch={result.batch_id}")
    assert sorted(map(tuple, result.audit.collect())) == sorted(map(tuple, facts.load_audit(cands).collect()))
