"""Feed profiles and audits against plain-Python versions over the same tables."""

import collections
import math
import re

import pyarrow.parquet as pq
import pytest

from shelfmark.operators import audits
from shelfmark.plans import approx, feed_jobs
from shelfmark.plans.conform import department_spelling_conform_job, time_slot_conform_job
from shelfmark.schema import FACT_SCHEMA
from tests.test_dates import python_rule
from tests.test_values import python_minutes, python_whole


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _strip(s):
    return s.strip()


def python_records(root):
    """(file, line_no, fields, header) for every data record, by the stated parser."""
    by_file = collections.defaultdict(list)
    for r in _table(root, "digital_usage_lines"):
        by_file[r["file_name"]].append(r)
    out = []
    headers = {}
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        head = [r for r in rows if r["line_no"] == 1]
        if not head:
            continue
        text = re.sub(r'"{2,}', "", head[0]["line"].strip())
        raw = [c.strip().strip('"') for c in text.split(";")]
        seen = collections.Counter()
        names = []
        for c in raw:
            names.append(c if seen[c] == 0 else f"{c}_{seen[c]}")
            seen[c] += 1
        canon, got_date, got_res = [], False, False
        for n in names:
            low = n.lower()
            if "date" in low and not got_date:
                canon.append("Date"); got_date = True
            elif "resourcetype_1" in low or ("resource" in low and not got_res):
                canon.append("ResourceType"); got_res = True
            elif "download" in low or "count" in low:
                canon.append("DownloadCount")
            elif "duration" in low or "minute" in low:
                canon.append("Duration_Minutes")
            else:
                canon.append(n)
        headers[name] = (names, canon)
        for r in rows:
            if r["line_no"] <= 1 or not r["line"].strip():
                continue
            line = re.sub(r'"{2,}', '"', r["line"].strip())
            out.append((name, r["line_no"], [v.strip().strip('"') for v in line.split(";")], canon))
    return out, headers


def _value(fields, canon, column):
    positions = [i for i, c in enumerate(canon) if c == column]
    if not positions:
        return "absent"
    i = positions[-1]
    return fields[i] if i < len(fields) else None


def test_line_split(spark, root):
    recs, _ = python_records(root)
    got = {(r.file_name, r.line_no): list(r.fields) for r in feed_jobs.digital_line_split_job(spark, root).collect()}
    assert got == {(f, n): fields for f, n, fields, _ in recs}


def test_date_text_keys(spark, root):
    recs, _ = python_records(root)
    texts = [r["CheckoutDate"] for r in _table(root, "book_transactions")]
    texts += [r["BookingDate"] for r in _table(root, "room_bookings")]
    texts += [v if v != "absent" else None for v in (_value(f, c, "Date") for _, _, f, c in recs)]
    expected = {t: (python_rule(t)[1], n) for t, n in collections.Counter(texts).items()}
    got = {r.raw_text: (r.date_key, r.rows) for r in feed_jobs.date_text_keys_job(spark, root).collect()}
    assert got == expected


def test_numeric_text_coercion(spark, root):
    recs, _ = python_records(root)
    counts = collections.Counter()
    for _, _, f, c in recs:
        for col in ("DownloadCount", "Duration_Minutes"):
            v = _value(f, c, col)
            if v != "absent":
                counts[(col, v)] += 1
    for r in _table(root, "room_bookings"):
        counts[("DurationHours", r["DurationHours"])] += 1
    expected = {
        k: ((python_minutes(k[1]) if k[0] == "DurationHours" else python_whole(k[1])), n) for k, n in counts.items()
    }
    got = {(r.field, r.raw_text): (r.value, r.rows) for r in feed_jobs.numeric_text_coercion_job(spark, root).collect()}
    assert got == expected


def test_student_screen_and_rooms(spark, root):
    ids = collections.Counter()
    for t in ("book_transactions", "room_bookings"):
        for r in _table(root, t):
            ids["NULL" if r["StudentID"] is None else r["StudentID"]] += 1
    words = ("NULL", "UNKNOWN", "STAFF", "FACULTY", "DIGITAL", "NAN")

    def reason(s):
        if len(s) == 0:
            return "empty"
        return next((w for w in words if w in s.upper()), None)

    got = {r.student_id: (r.kept, r.reason, r.rows) for r in feed_jobs.student_id_screen_job(spark, root).collect()}
    assert got == {s: (reason(s) is None, reason(s), n) for s, n in ids.items()}

    dim_rooms = {r["room_key"] for r in _table(root, "dim_room")}
    rooms = collections.Counter(r["RoomNumber"] for r in _table(root, "room_bookings"))

    def key(s):
        if s is None or s.upper() in ("", "NULL", "UNKNOWN"):
            return "R-UNKNOWN"
        d = re.sub(r"\D", "", s)
        return f"R{d}" if d else "R-UNKNOWN"

    got = {r.raw_room: (r.room_key, r.in_dim_room, r.rows) for r in feed_jobs.room_label_standardize_job(spark, root).collect()}
    assert got == {s: (key(s), key(s) in dim_rooms, n) for s, n in rooms.items()}


def test_resource_labels(spark, root):
    recs, _ = python_records(root)
    labels = {"E-Book": "RES-E-BOOK", "E-book": "RES-E-BOOK", "e-Book": "RES-E-BOOK", "ebook": "RES-E-BOOK",
              "Journal": "RES-JOURNAL", "journal": "RES-JOURNAL", "Article": "RES-ARTICLE", "article": "RES-ARTICLE"}
    counts = collections.Counter(v for v in (_value(f, c, "ResourceType") for _, _, f, c in recs) if v != "absent")
    got = {r.raw_type: (r.resource_id, r.rows) for r in feed_jobs.resource_label_mapping_job(spark, root).collect()}
    assert got == {t: (labels.get(t.strip() if t is not None else None, "RES-E-BOOK"), n) for t, n in counts.items()}


def test_missing_values(spark, root):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.null_text, r.blank)
           for r in feed_jobs.missing_value_profile_job(spark, root).collect()}
    for t in ("book_transactions", "room_bookings"):
        rows = _table(root, t)
        for col in rows[0]:
            vals = [r[col] for r in rows]
            text = [v for v in vals if isinstance(v, str)]
            expected = (len(rows), sum(v is None for v in vals), sum(v == "NULL" for v in text), sum(v.strip() == "" for v in text))
            assert got[(t, col)] == expected


def test_duplicates_and_repeats(spark, root):
    fact = [tuple(r.values()) for r in _table(root, "fact_library_usage")]
    dup = {k: n for k, n in collections.Counter(fact).items() if n > 1}
    got = {tuple(r)[:9]: r.copies for r in feed_jobs.fact_duplicate_audit_job(spark, root).collect()}
    assert got == dup
    groups = collections.defaultdict(list)
    for r in _table(root, "room_bookings"):
        groups[(r["RoomNumber"], r["BookingDate"], r["TimeSlot"], r["StudentID"], r["DurationHours"], r["Purpose"])].append(r["BookingID"])
    expected = {k: (len(v), len(set(v)), min(v)) for k, v in groups.items() if len(v) >= 2}
    got = {tuple(r)[:6]: (r.rows, r.distinct_ids, r.first_booking_id) for r in feed_jobs.booking_repeat_detection_job(spark, root).collect()}
    assert got == expected


def test_orphans(spark, root):
    fact = _table(root, "fact_library_usage")
    members = {
        "student": ("student_key", {str(r["student_key"]) for r in _table(root, "dim_student")}),
        "department": ("department_key", {str(r["department_id"]) for r in _table(root, "dim_department")}),
        "resource": ("resource_key", {str(r["resource_key"]) for r in _table(root, "dim_resource")}),
        "room": ("room_key", {r["room_key"] for r in _table(root, "dim_room")}),
    }
    import datetime as dt

    def real_day(k):
        try:
            d = dt.date(k // 10000, k // 100 % 100, k % 100)
        except ValueError:
            return False
        return dt.date(2010, 1, 1) <= d <= dt.date(2035, 12, 31)

    expected = collections.Counter()
    for r in fact:
        for dim, (col, keys) in members.items():
            if r[col] is not None and str(r[col]) not in keys:
                expected[(dim, str(r[col]))] += 1
        if not real_day(r["date_key"]):
            expected[("date", str(r["date_key"]))] += 1
    got = {(r.dimension, r.missing_key): r.rows for r in feed_jobs.fact_orphan_check_job(spark, root).collect()}
    assert got == dict(expected)


def test_approximations_within_bounds(spark, root):
    fact = _table(root, "fact_library_usage")
    exact = collections.defaultdict(set)
    minutes = collections.defaultdict(list)
    for r in fact:
        k = r["date_key"]
        exact[(k // 10000, k // 100 % 100)].add(r["student_key"])
        if r["room_key"] is not None:
            minutes[r["room_key"]].append(r["duration_minutes"])
    for r in approx.distinct_students_monthly_approx_job(spark, root).collect():
        truth = len(exact[(r.year, r.month)])
        assert abs(r.approx_students - truth) <= 0.05 * truth
    for r in approx.room_minutes_quantiles_approx_job(spark, root).collect():
        values = sorted(minutes[r.room_key])
        assert r.rows == len(values)
        for q, v in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * len(values)) for p in positions) <= 0.01 * len(values) + 1


def test_conform_queries_cover_every_spelling(spark, root):
    loans = _table(root, "book_transactions")
    got = department_spelling_conform_job(spark, root).filter("feed = 'loans'").collect()
    assert sum(r.rows for r in got) == len(loans)
    assert {r.department_name for r in got} <= {"Biology", "Computer Science", "Economics", "Engineering", "History", "Mathematics", "Unknown"}
    assert {r.raw_department: r.department_name for r in got}.get("Comp. Science") == "Computer Science"
    slots = {r.raw_time_slot: (r.time_slot_key, r.time_slot_name) for r in time_slot_conform_job(spark, root).collect()}
    assert slots["8AM-10AM"] == (8001000, "08:00-10:00") and slots["10:00-12:00"] == slots["10AM-12PM"]
    assert slots["morning"] == slots["Morning"] == slots["AM"]
    from shelfmark.plans.conform import time_slot_dimension_job

    dim = time_slot_dimension_job(spark, root).collect()
    assert len({r.time_slot_key for r in dim}) == len(dim)
    assert sum(r.bookings for r in dim) == len(_table(root, "room_bookings"))


@pytest.mark.parametrize(
    "job, sql",
    [
        (feed_jobs.fact_orphan_check_job, "FACT_ORPHAN_CHECK_SQL"),
        (feed_jobs.fact_duplicate_audit_job, "FACT_DUPLICATE_AUDIT_SQL"),
        (feed_jobs.booking_repeat_detection_job, "BOOKING_REPEAT_DETECTION_SQL"),
        (feed_jobs.room_label_standardize_job, "ROOM_LABEL_STANDARDIZE_SQL"),
        (feed_jobs.student_id_screen_job, "STUDENT_ID_SCREEN_SQL"),
        (feed_jobs.missing_value_profile_job, "MISSING_VALUE_PROFILE_SQL"),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audits_match_sql(spark, data_dir, job, sql, folder):
    import duckdb

    from shelfmark.operators import audits, profiles

    statement = getattr(audits, sql, None) or getattr(profiles, sql)
    con = duckdb.connect()
    for t in ("book_transactions", "room_bookings", "fact_library_usage", "dim_student", "dim_room",
              "dim_department", "dim_resource"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{folder}/{t}.parquet'")
    got = sorted((tuple(r) for r in job(spark, f"{data_dir}/{folder}").collect()), key=repr)
    assert got == sorted(con.execute(statement).fetchall(), key=repr)


@pytest.mark.parametrize("frequent", [10_000_000, 3])
def test_copies_in_a_large_fact(spark, frequent, monkeypatch):
    # Made-up rows, more than one task compares; row 7 has many copies and row 8 has two.
    monkeypatch.setattr(audits, "ROWS_AT_ONCE", 10)
    monkeypatch.setattr(audits, "HOT_MIN_ROWS", frequent)
    rows = [(20240101, n, 1, None, None, None, 0, 1, "Study") for n in [*range(30), *[7] * 20, 8]]
    found = audits.fact_duplicate_audit(spark.createDataFrame(rows, FACT_SCHEMA))
    assert {(r.student_key, r.copies) for r in found.collect()} == {(7, 21), (8, 2)}
