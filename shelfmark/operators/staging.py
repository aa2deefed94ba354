"""Staging: the three feeds as typed, marked tables, the first step of every load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import date_key
from shelfmark.functions.labels import MISSING_ID_TEXT, room_key
from shelfmark.functions.numbers import hours_to_minutes
from shelfmark.operators import exports
from shelfmark.operators.parallel import spread
from shelfmark.schema import BOOKING_DEFAULTS, BOOKING_SCHEMA, LOAN_SCHEMA
from shelfmark.session import materialize

MISSING_MARKER = MISSING_ID_TEXT  # text that stands for a missing value in staging


def stage_loans(loans: DataFrame) -> DataFrame:
    """Every loan row with each null text value replaced by the marker ``NULL``.

    Nothing is dropped, merged, trimmed or re-cased; ``TransactionID`` keeps its value.
    """
    loans = spread(loans)
    present = set(loans.columns)
    cols = []
    for field in LOAN_SCHEMA.fields:
        c = F.col(field.name) if field.name in present else F.lit(None)
        if field.name != "TransactionID":
            c = F.coalesce(c.cast("string"), F.lit(MISSING_MARKER))
        cols.append(c.cast(field.dataType).alias(field.name))
    return loans.select(*cols)


def stage_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with canonical room keys, day keys and minutes; repeats are kept.

    Columns: ``booking_id, room_key, date_key, time_slot, student_id,
    duration_minutes, purpose``; missing texts become the marker ``NULL``.  Columns the
    feed lacks take the defaults of :func:`booking_columns_present`.
    """
    missing = F.lit(MISSING_MARKER)
    return spread(booking_columns_present(bookings)).select(
        F.col("BookingID").cast("long").alias("booking_id"),
        room_key(F.col("RoomNumber")).alias("room_key"),
        date_key(F.col("BookingDate")).alias("date_key"),
        F.coalesce(F.col("TimeSlot"), missing).alias("time_slot"),
        F.coalesce(F.col("StudentID"), missing).alias("student_id"),
        hours_to_minutes(F.col("DurationHours")).alias("duration_minutes"),
        F.coalesce(F.col("Purpose"), missing).alias("purpose"),
    )


def booked_rooms(bookings: DataFrame) -> DataFrame:
    """``room_key``: what :func:`stage_bookings` makes of each distinct room label."""
    # Written, since filters on the key would otherwise work it out for every booking.
    labels = materialize(booking_columns_present(bookings).select("RoomNumber").distinct(), "room_labels")
    return labels.select(room_key(F.col("RoomNumber")).alias("room_key"))


def booking_columns_present(bookings: DataFrame) -> DataFrame:
    """Fill booking columns a feed lacks: hours from ``Duration`` else 1.0, purpose
    ``Study``, room ``R-UNKNOWN``; other absent columns are null."""
    names = set(bookings.columns)
    cols = []
    for field in BOOKING_SCHEMA.fields:
        if field.name in names:
            cols.append(F.col(field.name).cast("string" if field.name != "BookingID" else "long").alias(field.name))
        elif field.name == "DurationHours" and "Duration" in names:
            cols.append(F.col("Duration").cast("string").alias(field.name))
        else:
            cols.append(F.lit(BOOKING_DEFAULTS.get(field.name)).cast(field.dataType).alias(field.name))
    return bookings.select(*cols)


DIGITAL_STAGED_COLUMNS = ("file_name", "line_no", "date_key", "resource_id", "download_count", "duration_minutes")
QUARANTINE_COLUMNS = ("file_name", "line_no", "n_fields", "n_columns")


def stage_digital_records(lines: DataFrame, dates: Callable[[Column], Column] | None = None) -> DataFrame:
    """Every digital record and placeholder, typed, with ``quarantined`` marking records
    longer than their header (those also keep ``n_fields`` and ``n_columns``).

    The lines are read twice: once for their headers, which are written, and once for the records.
    ``dates`` rewrites the raw date texts before they are read."""
    heads = materialize(exports.file_heads(lines), "export_headers").where("line IS NOT NULL")
    return stage_records(lines, exports.file_layouts(heads), dates).unionByName(stage_placeholders(heads.where("NOT has_records")))


def stage_records(lines: DataFrame, layouts: DataFrame, dates: Callable[[Column], Column] | None = None) -> DataFrame:
    """The records of files whose header layout is known, as :func:`stage_digital_records` has them."""
    found = exports.records(lines, layouts)
    if dates:
        found = found.withColumn("date_text", dates(F.col("date_text")))
    return exports.staged_values(found).withColumnRenamed("too_long", "quarantined")


def stage_placeholders(empty: DataFrame) -> DataFrame:
    """Placeholders of files without records, as :func:`stage_digital_records` has them."""
    return exports.placeholder_records(empty).withColumnRenamed("too_long", "quarantined").select(
        "file_name",
        "line_no",
        "quarantined",
        F.lit(None).cast("int").alias("n_fields"),
        F.lit(None).cast("int").alias("n_columns"),
        *DIGITAL_STAGED_COLUMNS[2:],
        "faculty",
    )


def split_digital(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(staged, quarantined)`` views of :func:`stage_digital_records` output."""
    staged = records.filter(~F.col("quarantined")).select(*DIGITAL_STAGED_COLUMNS)
    quarantined = records.filter(F.col("quarantined")).select(*QUARANTINE_COLUMNS)
    return staged, quarantined


def stage_digital(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Digital export lines as ``(staged, quarantined)``.

    ``staged`` has one row per record whose field count does not exceed its header's,
    plus one placeholder per file without records: ``file_name, line_no, date_key,
    resource_id, download_count, duration_minutes``.  ``quarantined`` lists the longer
    records: ``file_name, line_no, n_fields, n_columns``.
    """
    return split_digital(stage_digital_records(lines))
