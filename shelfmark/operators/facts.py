"""Fact rows from the staged feeds, with the first reason each rejected row failed.

Every source row becomes one *candidate*: the nine fact columns plus ``feed``,
``source_ref`` and ``reject_reason``.  Accepted candidates (no reason) are the fact rows;
the others are the quarantine, and counting candidates gives the load audit, so
``rows read = rows appended + rows rejected`` holds by construction.

Reasons, first failure wins: ``too_many_fields`` (a digital record longer than its
header), ``no_date`` (day key not in the calendar), ``no_student`` (no student key),
``no_resource`` (a loan or digital row without a resource key).

Columns of a staged feed named in ``also`` are kept beside its candidates.

Constant keys (the ``UNKNOWN`` student, the ``Unknown`` department, the resource members)
are read once and attached as literals, so rows that share them cause no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.dates import date_key
from shelfmark.functions.labels import RESOURCE_LABELS, UNKNOWN_ROOM
from shelfmark.operators.dimensions import student_keys, unknown_department_id, unknown_student_key
from shelfmark.operators.joins import lookup, small_side
from shelfmark.operators.staging import stage_bookings, stage_digital_records, stage_loans
from shelfmark.schema import BOOK_PURPOSE, DIGITAL_PURPOSE, FACT_COLUMNS, FACT_SCHEMA

LOANS_FEED, DIGITAL_FEED, BOOKINGS_FEED = "loans", "digital", "bookings"
FEEDS = (LOANS_FEED, DIGITAL_FEED, BOOKINGS_FEED)
REASONS = ("no_date", "no_student", "no_resource", "too_many_fields")
BOOK_RESOURCE = "RES-BOOK"


@dataclass(frozen=True)
class Dimensions:
    """The dimensions a load resolves fact rows against (after their merges)."""

    calendar: DataFrame
    students: DataFrame
    rooms: DataFrame
    departments: DataFrame
    resources: DataFrame


@dataclass(frozen=True)
class Keys:
    """Constant keys read once from the dimensions."""

    unknown_student: int | None
    department: int
    resources: dict[str, int]

    @staticmethod
    def of(dims: Dimensions) -> Keys:
        wanted = sorted({BOOK_RESOURCE, *RESOURCE_LABELS.values(), "RES-E-BOOK"})
        rows = (
            dims.resources.filter(F.col("resource_id").isin(wanted))
            .groupBy("resource_id")
            .agg(F.min("resource_key").alias("k"))
            .collect()
        )
        return Keys(
            unknown_student=unknown_student_key(dims.students),
            department=unknown_department_id(dims.departments),
            resources={r["resource_id"]: int(r["k"]) for r in rows},
        )


def _lit_long(value: int | None) -> Column:
    return F.lit(value).cast("long")


def _with_calendar_flag(df: DataFrame, calendar: DataFrame) -> DataFrame:
    days = small_side(calendar.select(F.col("date_key").alias("_day")).distinct())
    flagged = df.join(days, F.col("date_key") == F.col("_day"), "left")
    return flagged.withColumn("_in_calendar", F.col("_day").isNotNull()).drop("_day")


def _student_keys(df: DataFrame, students: DataFrame, id_col: str, unknown: int | None) -> DataFrame:
    joined = lookup(df, student_keys(students), id_col, "student_id", ["member_key"])
    return joined.withColumn("student_key", F.coalesce(F.col("member_key"), _lit_long(unknown))).drop("member_key")


def _reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for failed, name in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def _finish(df: DataFrame, feed: str, source_ref: Column, reason: Column, also: Sequence[str]) -> DataFrame:
    return df.select(
        F.lit(feed).alias("feed"),
        source_ref.alias("source_ref"),
        reason.alias("reject_reason"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields],
        *also,
    )


def loan_candidates(staged_loans: DataFrame, dims: Dimensions, keys: Keys, also: Sequence[str] = ()) -> DataFrame:
    """One candidate per staged loan: day of checkout, the borrower's key (else
    ``UNKNOWN``), the ``Unknown`` department and the physical-book resource; quantity 1."""
    staged = staged_loans.select(
        "TransactionID",
        "StudentID",
        F.col("CheckoutDate").alias("_date_text"),
        *also,
    )
    staged = staged.withColumn("date_key", date_key(F.col("_date_text")))
    resolved = _student_keys(_with_calendar_flag(staged, dims.calendar), dims.students, "StudentID", keys.unknown_student)
    rows = resolved.select(
        "TransactionID",
        "_in_calendar",
        "date_key",
        "student_key",
        _lit_long(keys.department).alias("department_key"),
        _lit_long(keys.resources.get(BOOK_RESOURCE)).alias("resource_key"),
        F.lit(None).cast("string").alias("room_key"),
        _lit_long(None).alias("time_slot_key"),
        _lit_long(0).alias("duration_minutes"),
        _lit_long(1).alias("quantity"),
        F.lit(BOOK_PURPOSE).alias("purpose"),
        *also,
    )
    reason = _reason(
        (~F.col("_in_calendar"), "no_date"),
        (F.col("student_key").isNull(), "no_student"),
        (F.col("resource_key").isNull(), "no_resource"),
    )
    return _finish(rows, LOANS_FEED, F.col("TransactionID").cast("string"), reason, also)


def digital_candidates(records: DataFrame, dims: Dimensions, keys: Keys, also: Sequence[str] = ()) -> DataFrame:
    """One candidate per digital record and placeholder, in one pass over the staged
    records (:func:`~shelfmark.operators.staging.stage_digital_records`).  Records longer
    than their header fail first, as ``too_many_fields``; every row is attributed to the
    ``UNKNOWN`` student."""
    resource_map = F.create_map(*[x for kv in sorted(keys.resources.items()) for x in (F.lit(kv[0]), F.lit(kv[1]))])
    rows = _with_calendar_flag(records, dims.calendar).select(
        "file_name",
        "line_no",
        "quarantined",
        "_in_calendar",
        "date_key",
        _lit_long(keys.unknown_student).alias("student_key"),
        _lit_long(keys.department).alias("department_key"),
        F.try_element_at(resource_map, F.col("resource_id")).cast("long").alias("resource_key"),
        F.lit(None).cast("string").alias("room_key"),
        _lit_long(None).alias("time_slot_key"),
        F.col("duration_minutes"),
        F.col("download_count").alias("quantity"),
        F.lit(DIGITAL_PURPOSE).alias("purpose"),
        *also,
    )
    reason = _reason(
        (F.col("quarantined"), "too_many_fields"),
        (~F.col("_in_calendar"), "no_date"),
        (F.col("student_key").isNull(), "no_student"),
        (F.col("resource_key").isNull(), "no_resource"),
    )
    ref = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    return _finish(rows, DIGITAL_FEED, ref, reason, also)


def booking_candidates(staged: DataFrame, dims: Dimensions, keys: Keys, also: Sequence[str] = ()) -> DataFrame:
    """One candidate per staged booking: canonical room (``R-UNKNOWN`` when the room
    dimension lacks it), booked minutes, the booker's key (else ``UNKNOWN``); quantity 0."""
    rooms = small_side(dims.rooms.select(F.col("room_key").alias("_room")).distinct())
    with_room = staged.join(rooms, F.col("room_key") == F.col("_room"), "left").withColumn(
        "room_key", F.when(F.col("_room").isNotNull(), F.col("room_key")).otherwise(F.lit(UNKNOWN_ROOM))
    )
    resolved = _student_keys(
        _with_calendar_flag(with_room.drop("_room"), dims.calendar), dims.students, "student_id", keys.unknown_student
    )
    rows = resolved.select(
        "booking_id",
        "_in_calendar",
        "date_key",
        "student_key",
        _lit_long(keys.department).alias("department_key"),
        _lit_long(None).alias("resource_key"),
        "room_key",
        _lit_long(None).alias("time_slot_key"),
        "duration_minutes",
        _lit_long(0).alias("quantity"),
        "purpose",
        *also,
    )
    reason = _reason(
        (~F.col("_in_calendar"), "no_date"),
        (F.col("student_key").isNull(), "no_student"),
    )
    return _finish(rows, BOOKINGS_FEED, F.col("booking_id").cast("string"), reason, also)


@dataclass(frozen=True)
class Staged:
    """The three feeds after staging; ``digital`` holds every record and placeholder
    with its ``quarantined`` flag."""

    loans: DataFrame
    digital: DataFrame
    bookings: DataFrame

    @staticmethod
    def of(loans: DataFrame, lines: DataFrame, bookings: DataFrame) -> Staged:
        return Staged(stage_loans(loans), stage_digital_records(lines), stage_bookings(bookings))


def candidates(staged: Staged, dims: Dimensions, keys: Keys | None = None) -> DataFrame:
    """Candidates of all three feeds (see the module docstring)."""
    keys = Keys.of(dims) if keys is None else keys
    return (
        loan_candidates(staged.loans, dims, keys)
        .unionByName(digital_candidates(staged.digital, dims, keys))
        .unionByName(booking_candidates(staged.bookings, dims, keys))
    )


def accepted_rows(cands: DataFrame) -> DataFrame:
    """The fact rows: accepted candidates in fact column order."""
    return cands.filter(F.col("reject_reason").isNull()).select(*FACT_COLUMNS)


def rejected_rows(cands: DataFrame) -> DataFrame:
    """The quarantine: ``feed, source_ref, reject_reason`` of every rejected candidate."""
    return cands.filter(F.col("reject_reason").isNotNull()).select("feed", "source_ref", "reject_reason")


def audit_counts() -> list[Column]:
    """Counts that :func:`counted_audit` needs, to be observed while candidates are written."""
    feed, reason = F.col("feed"), F.col("reject_reason")
    return [F.count_if((feed == f) & reason.eqNullSafe(F.lit(r))).alias(f"{f} {r}") for f in FEEDS for r in (None, *REASONS)]


def counted_audit(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """What :func:`load_audit` gives, from counts that were observed."""
    rows = [[counts[f"{f} {r}"] for r in (None, *REASONS)] for f in FEEDS]
    rows.append([sum(n) for n in zip(*rows, strict=True)])
    columns = ", ".join(f"{c} long" for c in ("rows_read", "rows_added", *REASONS))
    return spark.createDataFrame([(f, sum(n), *n) for f, n in zip((*FEEDS, "all"), rows, strict=True)], f"feed string, {columns}")


def load_audit(cands: DataFrame) -> DataFrame:
    """Rows read, appended and rejected by reason per feed, plus an ``all`` row of sums."""
    reason = F.col("reject_reason")
    per_feed = cands.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(reason.isNull()).alias("rows_added"),
        *[F.count_if(reason == r).alias(r) for r in REASONS],
    )
    spark = cands.sparkSession
    feeds = spark.createDataFrame([(f,) for f in FEEDS], "feed string")
    measures = ["rows_read", "rows_added", *REASONS]
    filled = feeds.join(F.broadcast(per_feed), "feed", "left").select(
        "feed", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures]
    )
    total = filled.agg(*[F.sum(m).cast("long").alias(m) for m in measures]).select(F.lit("all").alias("feed"), *measures)
    return filled.unionByName(total)


__all__ = [
    "Dimensions",
    "Keys",
    "accepted_rows",
    "audit_counts",
    "booking_candidates",
    "candidates",
    "counted_audit",
    "digital_candidates",
    "Staged",
    "load_audit",
    "loan_candidates",
    "rejected_rows",
]
