"""Merging and erasing students, and the reports for staff, on small made-up rows."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmark.functions.dates import date_key, restated
from shelfmark.functions.numbers import whole_number
from shelfmark.operators import joins
from shelfmark.plans import attribution, circulation, load, students
from shelfmark.schema import BOOKING_SCHEMA, FACT, FACT_SCHEMA, LOAN_SCHEMA, STUDENT_SCHEMA
from shelfmark.sources.store import TableStore
from tests.test_load import _seed

# Made-up members: key, id, and whether the student is active.
MEMBERS = [(1, "UNKNOWN", 1), (2, "STU-1", 1), (5, "stu-1 ", 0), (3, "STU -1", 1), (7, "STU-2", 0), (8, "STU-3", 1), (9, "stu-3\t", 1)]
ROWS = [(20240101 + i, key, 1, None, "R101", None, i, i * 2, "Study") for i, key in enumerate([1, 2, 5, 3, 7, 8, 9, 99, None, 5, 5])]


@pytest.fixture()
def store(spark, scratch):
    _seed(spark, f"{scratch}/seed")
    store = TableStore(spark, f"{scratch}/store", seed_root=f"{scratch}/seed")
    members = spark.createDataFrame([(k, i, "Student", dt.date(2024, 1, 1), active) for k, i, active in MEMBERS], STUDENT_SCHEMA)
    store.commit({"dim_student": store.write("dim_student", members)}, store.write(FACT, spark.createDataFrame(ROWS, FACT_SCHEMA)), replace=True)
    return store


def with_keys(new: dict) -> Counter:
    return Counter((r[0], new.get(r[1], r[1]), *r[2:]) for r in ROWS)


def test_spellings_of_one_student_become_one_member(spark, store):
    for _ in range(2):
        assert Counter(map(tuple, students.run_identity_merge(store).collect())) == with_keys({5: 2, 3: 2, 9: 8})
        assert {r.student_key for r in store.read("dim_student").collect()} == {1, 2, 7, 8}
    assert {tuple(r)[:3] for r in spark.read.parquet(f"{store.root}/merged_students").collect()} == {(5, "stu-1 ", 2), (3, "STU -1", 2), (9, "stu-3\t", 8)}


def test_the_fact_is_not_shuffled_for_many_merged_students(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    replaced = spark.createDataFrame([(5, 2), (3, 2), (9, 8)], "student_key long, new_key long")
    found = students.with_new_students(spark.createDataFrame(ROWS, FACT_SCHEMA), replaced)
    assert Counter(map(tuple, found.collect())) == with_keys({5: 2, 3: 2, 9: 8})
    capsys.readouterr()
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_only_numbers_are_cast_to_numbers(spark, capsys):
    # A cast that stands in the plan more than once is worked out ahead of the check that guards it.
    texts = {" 5\n": 5, "-3.9": -3, "1e2": 100, "1e999": 0, "NULL": 0, "": 0, "5d": 0, "5 5": 0, "\u00a07.\u2003": 7, None: 0}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", whole_number(F.col("t")).alias("n"))
    assert {r.t: r.n for r in found.collect()} == texts
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("as double") == 1


def test_erased_students_do_not_come_back(spark, store):
    borrowers = [(i, s) for i, s in enumerate(["stu-2", "S TU-1", "STU-3", None, "STU-9"])]
    loans = spark.createDataFrame(borrowers, "TransactionID long, StudentID string")
    store.write_version("book_transactions", loans.select(*[(F.col(f.name) if f.name in loans.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in LOAN_SCHEMA.fields]))
    for _ in range(2):
        assert Counter(map(tuple, students.run_erasure(store).collect())) == with_keys({2: 1, 5: 1, 3: 1, 7: 1})
        assert {r.student_key for r in store.read("dim_student").collect()} == {1, 8, 9}
        cleaned = store.read("book_transactions")
        assert {r.TransactionID: r.StudentID for r in cleaned.collect()} == {0: None, 1: None, 2: "STU-3", 3: None, 4: "STU-9"}
    load.run_load(store, load.Feeds(cleaned, store.read("digital_usage_lines"), store.read("room_bookings")))
    ids = {"".join(r.student_id.split()).upper() for r in store.read("dim_student").collect()}
    assert "STU-9" in ids and not ids & {"STU-1", "STU-2"}


def test_days_stated_in_other_ways(spark):
    texts = {
        "5-March-2024": 20240305, " mar 5, 2024": 20240305, "SEPTEMBER 30, 2023": 20230930, "05/03/2024 14:30": 20240305, "2024-03-05T4:30:59": 20240305,
        "03/04/2024": 20240403, "May 1, 2040": 20351231, "1-may-1999": 20100101,
        "2024-03-05 24:00": 20240101, "2024-03-05  14:30": 20240101, "31-Feb-2024": 20240101, "5-Marc-2024": 20240101, "5-Mar-24": 20240101, "Sept 5, 2023": 20240101, "2024-02-30 10:00": 20240101, None: 20240101, "": 20240101,
    }
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", date_key(restated(F.col("t"))).alias("k"))
    assert {r.t: r.k for r in found.collect()} == texts


def test_recovered_rows_differ_only_in_their_day(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    without_day = lambda df: Counter(tuple(r)[1:] for r in df.collect())
    loaded, recovered = load.warehouse_load_job(spark, root), attribution.fact_date_recovery_job(spark, root)
    assert without_day(loaded) == without_day(recovered)
    default = F.col("date_key") == 20240101
    assert recovered.where(default).count() < loaded.where(default).count()


@pytest.mark.parametrize("at_once", [circulation.TITLES_AT_ONCE, 2])
def test_recommendations_against_all_pairs(spark, at_once, monkeypatch):
    monkeypatch.setattr(circulation, "TITLES_AT_ONCE", at_once)
    monkeypatch.setattr(circulation, "RECOMMENDED", 3)
    ids = ["STU-1", "stu-1 ", "STU-2", "STU-3", "STAFF", None, "STU-4"]
    borrowed = [(ids[i * 5 % 7], f"97800000{i * i % 11:02}000") for i in range(60)] + [("STU-2", "junk")]
    rows = spark.createDataFrame(borrowed, "StudentID string, BookISBN string")
    readers = defaultdict(set)
    for who, isbn in borrowed:
        if who not in ("STAFF", None) and isbn != "junk":
            readers[isbn[:12]].add(who.strip().upper())
    expected = set()
    for title, own in readers.items():
        best = sorted((-len(own & other), name) for name, other in readers.items() if name != title and own & other)[:3]
        expected |= {(title, n, name, -shared) for n, (shared, name) in enumerate(best, 1)}
    assert {tuple(r) for r in circulation.title_recommendations(rows).collect()} == expected != set()


def test_recommendations_do_not_deal_out_pairs_of_titles(spark, capsys):
    # One made-up student borrowed everything; the titles start with a zero.
    rows = spark.range(300).selectExpr("'STU-1' AS StudentID", "lpad(id, 12, '0') || '0' AS BookISBN")
    found = circulation.title_recommendations(rows)
    assert {r.recommended_title for r in found.where("title = '000000000299'").collect()} == {f"{n:012}" for n in range(10)}
    assert found.count() == 3000
    found.explain()
    dealt = re.findall(r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out)
    assert dealt and not any("title" in keys and "recommended_title" in keys for keys in dealt)


def test_room_occupancy_by_hand(spark):
    # 5 and 12 February 2024 are Mondays, 6 February is a Tuesday.
    slots = [("R1", "2024-02-05", "8-10"), ("Room 1", "05/02/2024", "9:30-10:30"), ("R1", "2024-02-12", "9-10"), ("R2", "2024-02-12", "23-1"), ("R2", "2024-02-06", "8-8"), ("Lobby", "2024-02-06", "8-9"), ("R2", "2024-02-06", "10-11")]
    rows = [(i, room, day, slot, None, None, None) for i, (room, day, slot) in enumerate(slots)]
    found = {tuple(r) for r in circulation.room_occupancy(spark.createDataFrame([*rows, rows[0]], BOOKING_SCHEMA)).collect()}
    assert found == {("R1", "Monday", 8, 1, 2), ("R1", "Monday", 9, 2, 2), ("R1", "Monday", 10, 1, 2), ("R2", "Monday", 23, 1, 2), ("R2", "Tuesday", 10, 1, 1)}
