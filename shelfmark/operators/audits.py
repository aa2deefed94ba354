"""Warehouse and feed audits: orphan keys, duplicated fact rows, repeated bookings and
how late digital records arrive.

All of them are grouped counts.  Large groups are counted with partial aggregation, so even a
group holding a third of all rows is pre-counted inside every task before one row per
task and group is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import CLAMPED, DEFAULTED, with_parsed_date
from shelfmark.operators.calendar import CALENDAR_SQL
from shelfmark.operators import exports
from shelfmark.operators.joins import HOT_MIN_ROWS, hot_keys, small_side
from shelfmark.schema import FACT_COLUMNS
from shelfmark.session import materialize

BOOKING_REPEAT_COLUMNS = ("RoomNumber", "BookingDate", "TimeSlot", "StudentID", "DurationHours", "Purpose")
# Fact rows that one task compares (about 200 bytes each), and groups of rows in which very frequent ones are looked for.
ROWS_AT_ONCE, ROW_SLOTS = 2_000_000, 1 << 16
# The drop date in an export file name: the eight digits after "digital_usage_".
DROP_DATE_PATTERN = r"digital_usage_([0-9]{8})"


def fact_orphan_check(
    fact: DataFrame,
    students: DataFrame,
    departments: DataFrame,
    resources: DataFrame,
    rooms: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Non-null fact keys with no member in their dimension, with rows carrying each.

    The fact is scanned once: every row contributes its five keys as
    ``(dimension, key)`` pairs, which are counted before any dimension is consulted.
    """
    pairs = F.array(
        F.struct(F.lit("student").alias("dimension"), F.col("student_key").cast("string").alias("k")),
        F.struct(F.lit("department").alias("dimension"), F.col("department_key").cast("string").alias("k")),
        F.struct(F.lit("resource").alias("dimension"), F.col("resource_key").cast("string").alias("k")),
        F.struct(F.lit("room").alias("dimension"), F.col("room_key").alias("k")),
        F.struct(F.lit("date").alias("dimension"), F.col("date_key").cast("string").alias("k")),
    )
    # Written once: each of the five dimension checks reads it.
    counted = materialize(
        fact.select(F.explode(pairs).alias("p"))
        .select("p.dimension", F.col("p.k").alias("missing_key"))
        .filter(F.col("missing_key").isNotNull())
        .groupBy("dimension", "missing_key")
        .agg(F.count(F.lit(1)).cast("long").alias("rows")),
        "fact_key_counts",
    )
    members = {
        "student": students.select(F.col("student_key").cast("string").alias("missing_key")),
        "department": departments.select(F.col("department_id").cast("string").alias("missing_key")),
        "resource": resources.select(F.col("resource_key").cast("string").alias("missing_key")),
        "room": rooms.select(F.col("room_key").alias("missing_key")),
        "date": calendar.select(F.col("date_key").cast("string").alias("missing_key")),
    }
    orphans = [
        counted.filter(F.col("dimension") == name).join(small_side(keys.distinct()), "missing_key", "left_anti")
        for name, keys in members.items()
    ]
    return reduce(DataFrame.unionByName, orphans).select("dimension", "missing_key", "rows")


FACT_ORPHAN_CHECK_SQL = f"""
WITH cal AS ({CALENDAR_SQL}),
k AS (
  SELECT 'student' AS dimension, CAST(student_key AS VARCHAR) AS missing_key FROM fact_library_usage f
  WHERE student_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_student d WHERE d.student_key = f.student_key)
  UNION ALL
  SELECT 'department', CAST(department_key AS VARCHAR) FROM fact_library_usage f
  WHERE department_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_department d WHERE d.department_id = f.department_key)
  UNION ALL
  SELECT 'resource', CAST(resource_key AS VARCHAR) FROM fact_library_usage f
  WHERE resource_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_resource d WHERE d.resource_key = f.resource_key)
  UNION ALL
  SELECT 'room', room_key FROM fact_library_usage f
  WHERE room_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_room d WHERE d.room_key = f.room_key)
  UNION ALL
  SELECT 'date', CAST(date_key AS VARCHAR) FROM fact_library_usage f
  WHERE date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cal WHERE cal.date_key = f.date_key))
SELECT dimension, missing_key, CAST(count(*) AS BIGINT) AS rows FROM k GROUP BY dimension, missing_key
"""


def fact_duplicate_audit(fact: DataFrame) -> DataFrame:
    """Each fact row stored more than once (all nine columns equal, nulls equal) with
    its number of copies.

    Most rows are stored once, so counting them where they are read would hold nearly a whole piece of
    the table in memory.  A large fact is dealt out by its rows first, a bounded number to each task;
    only rows with very many copies are counted where they are read.
    """
    counted = lambda rows: rows.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("copies")).filter(F.col("copies") > 1)
    n = fact.count()
    if n <= ROWS_AT_ONCE:
        return counted(fact)
    fact = fact.withColumn("_slot", F.pmod(F.xxhash64(*FACT_COLUMNS), F.lit(ROW_SLOTS)))
    often = hot_keys(fact, "_slot", HOT_MIN_ROWS) if n > HOT_MIN_ROWS else []
    dealt = counted(fact.where(~F.col("_slot").isin(often)).select(*FACT_COLUMNS).repartition(math.ceil(n / ROWS_AT_ONCE), *FACT_COLUMNS))
    return dealt.unionByName(counted(fact.where(F.col("_slot").isin(often)))) if often else dealt


FACT_DUPLICATE_AUDIT_SQL = """
SELECT date_key, student_key, department_key, resource_key, room_key, time_slot_key,
       duration_minutes, quantity, purpose, CAST(count(*) AS BIGINT) AS copies
FROM fact_library_usage
GROUP BY date_key, student_key, department_key, resource_key, room_key, time_slot_key,
         duration_minutes, quantity, purpose
HAVING count(*) > 1
"""


def booking_repeat_detection(bookings: DataFrame) -> DataFrame:
    """Groups of two or more bookings equal in all six raw values, with the group size,
    its number of distinct booking ids and its smallest booking id."""
    keys = list(BOOKING_REPEAT_COLUMNS)
    # Two levels of counting: per (values, id), then per values.  Both are partial
    # aggregates, so a huge group of copies is never collected in one task.
    per_id = bookings.groupBy(*keys, "BookingID").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.groupBy(*keys)
        .agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_ids"),
            F.min("BookingID").cast("long").alias("first_booking_id"),
        )
        .filter(F.col("rows") >= 2)
    )


BOOKING_REPEAT_DETECTION_SQL = """
SELECT RoomNumber, BookingDate, TimeSlot, StudentID, DurationHours, Purpose,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT BookingID) AS BIGINT) AS distinct_ids,
       CAST(min(BookingID) AS BIGINT) AS first_booking_id
FROM room_bookings
GROUP BY RoomNumber, BookingDate, TimeSlot, StudentID, DurationHours, Purpose
HAVING count(*) >= 2
"""


def digital_lateness_profile(lines: DataFrame) -> DataFrame:
    """Records per lateness in days: the file's drop date minus the record's own date.

    Records whose date was defaulted or clamped, placeholders and records longer than
    their header are left out.
    """
    recs = exports.records(lines).filter(~F.col("too_long") & F.col("date_pos").isNotNull())
    parsed = with_parsed_date(recs.select("file_name", "date_text"), "date_text")
    usable = parsed.filter(~F.col("outcome").isin(DEFAULTED, CLAMPED))
    drop = F.try_to_date(F.regexp_extract(F.col("file_name"), DROP_DATE_PATTERN, 1), "yyyyMMdd")
    used = F.try_to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return (
        usable.select(F.datediff(drop, used).cast("int").alias("lateness_days"))
        .filter(F.col("lateness_days").isNotNull())
        .groupBy("lateness_days")
        .agg(F.count(F.lit(1)).cast("long").alias("records"))
        .orderBy("lateness_days")
    )
