"""Jobs over a folder of feed and warehouse tables: parsing, profiling, staging,
dimension maintenance, per-feed fact rows and audits.

Each job takes ``(spark, root)``, reads the tables it needs from ``root`` and returns a
DataFrame.  Jobs whose purpose is to write a table (staging, dimension versions) write
it under the session's shared checkpoint folder, or ``out`` when given, and return the
table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import audits, exports, facts, profiles
from shelfmark.operators import dimensions as dims_ops
from shelfmark.operators.calendar import build_calendar
from shelfmark.operators.staging import booked_rooms, split_digital, stage_bookings, stage_digital_records, stage_loans
from shelfmark.plans.load import Feeds
from shelfmark.schema import (
    BOOKINGS,
    DIGITAL_LINES,
    DIM_DEPARTMENT,
    DIM_RESOURCE,
    DIM_ROOM,
    DIM_STUDENT,
    FACT,
    LOANS,
)
from shelfmark.session import shared_dir
from shelfmark.sources.feeds import read_bookings_csv, read_export_files
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_table


def _write_and_read(spark: SparkSession, df: DataFrame, out: str | None, name: str) -> DataFrame:
    path = out or shared_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- export parsing and profiles ------------------------------------------------------
def digital_line_split_job(spark: SparkSession, root: str) -> DataFrame:
    return exports.split_lines(read_table(spark, root, DIGITAL_LINES))


def feed_header_conformance_job(spark: SparkSession, root: str) -> DataFrame:
    return exports.header_conformance(read_table(spark, root, DIGITAL_LINES))


def date_text_keys_job(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds.read(spark, root)
    return profiles.date_text_keys(f.loans, f.lines, f.bookings)


def date_key_parse_profile_job(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds.read(spark, root)
    return profiles.date_key_parse_profile(f.loans, f.lines, f.bookings)


def numeric_text_coercion_job(spark: SparkSession, root: str) -> DataFrame:
    return profiles.numeric_text_coercion(read_table(spark, root, DIGITAL_LINES), read_table(spark, root, BOOKINGS))


def room_label_standardize_job(spark: SparkSession, root: str) -> DataFrame:
    return profiles.room_label_standardize(read_table(spark, root, BOOKINGS), read_table(spark, root, DIM_ROOM))


def resource_label_mapping_job(spark: SparkSession, root: str) -> DataFrame:
    return profiles.resource_label_mapping(read_table(spark, root, DIGITAL_LINES))


def student_id_screen_job(spark: SparkSession, root: str) -> DataFrame:
    return profiles.student_id_screen(read_table(spark, root, LOANS), read_table(spark, root, BOOKINGS))


def missing_value_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return profiles.missing_value_profile(read_table(spark, root, LOANS), read_table(spark, root, BOOKINGS))


# -- staging ---------------------------------------------------------------------------
def loan_feed_staging_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _write_and_read(spark, stage_loans(read_table(spark, root, LOANS)), out, "staged_loans")


def digital_feed_staging_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage every export file; see :func:`stage_export_lines`."""
    return stage_export_lines(spark, read_table(spark, root, DIGITAL_LINES), out)


def stage_export_lines(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Stage export lines into one table partitioned by ``quarantined``: records longer than
    their header form the quarantine half; the staged records are returned."""
    records = stage_digital_records(lines)
    path = out or shared_dir(spark, "staged_digital")
    records.write.mode("errorifexists").partitionBy("quarantined").parquet(path)
    staged, _ = split_digital(spark.read.schema(records.schema).parquet(path))
    return staged


def booking_feed_staging_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _write_and_read(spark, stage_bookings(read_table(spark, root, BOOKINGS)), out, "staged_bookings")


def stage_export_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Stage the export files under ``path``, whatever their size."""
    return stage_export_lines(spark, read_export_files(spark, path), out)


def stage_booking_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Stage booking CSV files, each with its own header, into one table."""
    return _write_and_read(spark, stage_bookings(read_bookings_csv(spark, path)), out, "staged_bookings")


# -- dimensions --------------------------------------------------------------------------
def _dimension_store(spark: SparkSession, root: str, out: str | None) -> TableStore:
    return TableStore(spark, out or shared_dir(spark, "dimensions"), seed_root=root)


def dim_student_merge_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _dimension_store(spark, root, out)
    merged = dims_ops.merge_students(
        store.read(DIM_STUDENT),
        profiles.kept_student_ids(read_table(spark, root, LOANS), read_table(spark, root, BOOKINGS)),
    )
    return spark.read.parquet(store.write_version(DIM_STUDENT, merged.table))


def dim_room_purge_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _dimension_store(spark, root, out)
    return spark.read.parquet(store.write_version(DIM_ROOM, dims_ops.purge_rooms(store.read(DIM_ROOM))))


def dim_room_merge_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _dimension_store(spark, root, out)
    keys = booked_rooms(read_table(spark, root, BOOKINGS))
    return spark.read.parquet(store.write_version(DIM_ROOM, dims_ops.merge_rooms(store.read(DIM_ROOM), keys).table))


def dim_resource_seed_job(spark: SparkSession, root: str) -> DataFrame:
    return dims_ops.seed_resources(read_table(spark, root, DIM_RESOURCE)).table


def dim_department_seed_job(spark: SparkSession, root: str) -> DataFrame:
    return dims_ops.seed_department(read_table(spark, root, DIM_DEPARTMENT)).table


# -- fact rows per feed ------------------------------------------------------------------
def resolved_dimensions(spark: SparkSession, root: str, feeds: Feeds, student_ids: bool, rooms: bool) -> tuple[facts.Dimensions, facts.Keys]:
    """Dimensions after the merges one feed's rows depend on: new student members from
    loans and bookings only when ``student_ids``; the room merge only when ``rooms``."""
    kept = (
        profiles.kept_student_ids(feeds.loans, feeds.bookings)
        if student_ids
        else spark.createDataFrame([], "student_id string")
    )
    room_dim = read_table(spark, root, DIM_ROOM)
    dims = facts.Dimensions(
        calendar=build_calendar(spark),
        students=dims_ops.merge_students(read_table(spark, root, DIM_STUDENT), kept).table,
        rooms=dims_ops.merge_rooms(room_dim, booked_rooms(feeds.bookings)).table if rooms else room_dim,
        departments=dims_ops.seed_department(read_table(spark, root, DIM_DEPARTMENT)).table,
        resources=dims_ops.seed_resources(read_table(spark, root, DIM_RESOURCE)).table,
    )
    return dims, facts.Keys.of(dims)


def loan_fact_rows_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds.read(spark, root)
    dims, keys = resolved_dimensions(spark, root, feeds, student_ids=True, rooms=False)
    return facts.accepted_rows(facts.loan_candidates(stage_loans(feeds.loans), dims, keys))


def digital_fact_rows_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds.read(spark, root)
    dims, keys = resolved_dimensions(spark, root, feeds, student_ids=False, rooms=False)
    return facts.accepted_rows(facts.digital_candidates(stage_digital_records(feeds.lines), dims, keys))


def booking_fact_rows_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds.read(spark, root)
    dims, keys = resolved_dimensions(spark, root, feeds, student_ids=True, rooms=True)
    return facts.accepted_rows(facts.booking_candidates(stage_bookings(feeds.bookings), dims, keys))


# -- audits ----------------------------------------------------------------------------
def fact_orphan_check_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.fact_orphan_check(
        read_table(spark, root, FACT),
        read_table(spark, root, DIM_STUDENT),
        read_table(spark, root, DIM_DEPARTMENT),
        read_table(spark, root, DIM_RESOURCE),
        read_table(spark, root, DIM_ROOM),
        build_calendar(spark),
    )


def fact_duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.fact_duplicate_audit(read_table(spark, root, FACT))


def booking_repeat_detection_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.booking_repeat_detection(read_table(spark, root, BOOKINGS))


def digital_lateness_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.digital_lateness_profile(read_table(spark, root, DIGITAL_LINES))


