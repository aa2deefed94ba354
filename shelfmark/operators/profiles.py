"""Profiles of the raw feeds: how each distinct raw text is cleaned, and how often.

Every profile first counts rows per distinct raw text (a partial aggregate, so repeated
texts cost one row each), then applies the cleansing rule to the distinct texts only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import date_key, with_parsed_date
from shelfmark.functions.labels import resource_id, room_key, student_id_text, student_reject_reason
from shelfmark.functions.numbers import hours_to_minutes, whole_number
from shelfmark.functions.text import is_blank
from shelfmark.operators import exports
from shelfmark.operators.facts import BOOKINGS_FEED, DIGITAL_FEED, LOANS_FEED
from shelfmark.operators.joins import small_side
from shelfmark.schema import BOOKING_SCHEMA, BOOKINGS, LOAN_SCHEMA, LOANS


def _count_texts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def feed_date_texts(loans: DataFrame, lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """``feed, raw_text``: the date text of every loan, digital record and booking."""
    recs = exports.records(lines)
    return reduce(
        DataFrame.unionByName,
        [
            loans.select(F.lit(LOANS_FEED).alias("feed"), F.col("CheckoutDate").alias("raw_text")),
            recs.select(F.lit(DIGITAL_FEED).alias("feed"), F.col("date_text").alias("raw_text")),
            bookings.select(F.lit(BOOKINGS_FEED).alias("feed"), F.col("BookingDate").alias("raw_text")),
        ],
    )


def date_text_keys(loans: DataFrame, lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each distinct raw date text of the three feeds with its day key and row count."""
    counted = _count_texts(feed_date_texts(loans, lines, bookings).select("raw_text"), "raw_text")
    return counted.select("raw_text", date_key(F.col("raw_text")).alias("date_key"), "rows")


def date_key_parse_profile(loans: DataFrame, lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Rows per feed, first matching format and outcome (parsed, clamped, defaulted)."""
    counted = _count_texts(feed_date_texts(loans, lines, bookings), "feed", "raw_text")
    parsed = with_parsed_date(counted, "raw_text")
    return (
        parsed.groupBy("feed", "matched_format", "outcome")
        .agg(F.sum("rows").cast("long").alias("rows"))
        .orderBy("feed", "matched_format", "outcome")
    )


def numeric_text_coercion(lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each distinct count, minutes or hours text with the whole number it is stored as."""
    recs = exports.records(lines)
    texts = reduce(
        DataFrame.unionByName,
        [
            recs.filter(F.col("download_pos").isNotNull()).select(
                F.lit(exports.DOWNLOAD_COUNT).alias("field"), F.col("download_text").alias("raw_text")
            ),
            recs.filter(F.col("duration_pos").isNotNull()).select(
                F.lit(exports.DURATION).alias("field"), F.col("duration_text").alias("raw_text")
            ),
            bookings.select(F.lit("DurationHours").alias("field"), F.col("DurationHours").alias("raw_text")),
        ],
    )
    counted = _count_texts(texts, "field", "raw_text")
    value = F.when(F.col("field") == "DurationHours", hours_to_minutes(F.col("raw_text"))).otherwise(
        whole_number(F.col("raw_text"))
    )
    return counted.select("field", "raw_text", value.alias("value"), "rows")


def room_label_standardize(bookings: DataFrame, dim_room: DataFrame) -> DataFrame:
    """Each distinct raw room label with its canonical key and whether the room
    dimension (as given, exact match) holds that key."""
    counted = _count_texts(bookings.select(F.col("RoomNumber").alias("raw_room")), "raw_room")
    keyed = counted.withColumn("room_key", room_key(F.col("raw_room")))
    known = small_side(dim_room.select(F.col("room_key").alias("_known")).distinct())
    return keyed.join(known, F.col("room_key") == F.col("_known"), "left").select(
        "raw_room", "room_key", F.col("_known").isNotNull().alias("in_dim_room"), "rows"
    )


ROOM_LABEL_STANDARDIZE_SQL = """
WITH r AS (SELECT RoomNumber AS raw_room, count(*) AS rows FROM room_bookings GROUP BY RoomNumber),
k AS (
  SELECT raw_room, rows,
         CASE WHEN raw_room IS NULL OR upper(raw_room) IN ('', 'NULL', 'UNKNOWN')
                   OR regexp_replace(raw_room, '[^0-9]', '', 'g') = '' THEN 'R-UNKNOWN'
              ELSE 'R' || regexp_replace(raw_room, '[^0-9]', '', 'g') END AS room_key
  FROM r)
SELECT raw_room, room_key,
       EXISTS (SELECT 1 FROM dim_room d WHERE d.room_key = k.room_key) AS in_dim_room,
       CAST(rows AS BIGINT) AS rows
FROM k
"""


def resource_label_mapping(lines: DataFrame) -> DataFrame:
    """Each distinct raw resource-type label of digital records with its resource id."""
    recs = exports.records(lines).filter(F.col("resource_pos").isNotNull())
    counted = _count_texts(recs.select(F.col("resource_text").alias("raw_type")), "raw_type")
    return counted.select("raw_type", resource_id(F.col("raw_type")).alias("resource_id"), "rows")


def student_id_screen(loans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each distinct raw student id (null read as ``NULL``) with whether it may become
    a student member and, if not, why."""
    ids = loans.select(student_id_text(F.col("StudentID")).alias("student_id")).unionByName(
        bookings.select(student_id_text(F.col("StudentID")).alias("student_id"))
    )
    counted = _count_texts(ids, "student_id")
    reason = student_reject_reason(F.col("student_id"))
    return counted.select("student_id", reason.isNull().alias("kept"), reason.alias("reason"), "rows")


STUDENT_ID_SCREEN_SQL = """
WITH ids AS (
  SELECT coalesce(StudentID, 'NULL') AS student_id FROM book_transactions
  UNION ALL
  SELECT coalesce(StudentID, 'NULL') FROM room_bookings),
r AS (
  SELECT student_id, count(*) AS rows,
         CASE WHEN length(student_id) = 0 THEN 'empty'
              WHEN contains(upper(student_id), 'NULL') THEN 'NULL'
              WHEN contains(upper(student_id), 'UNKNOWN') THEN 'UNKNOWN'
              WHEN contains(upper(student_id), 'STAFF') THEN 'STAFF'
              WHEN contains(upper(student_id), 'FACULTY') THEN 'FACULTY'
              WHEN contains(upper(student_id), 'DIGITAL') THEN 'DIGITAL'
              WHEN contains(upper(student_id), 'NAN') THEN 'NAN' END AS reason
  FROM ids GROUP BY student_id)
SELECT student_id, reason IS NULL AS kept, reason, CAST(rows AS BIGINT) AS rows FROM r
"""


def kept_student_ids(loans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct ids of loans and bookings that pass the student-id screen."""
    ids = loans.select(student_id_text(F.col("StudentID")).alias("student_id")).unionByName(
        bookings.select(student_id_text(F.col("StudentID")).alias("student_id"))
    )
    return ids.filter(student_reject_reason(F.col("student_id")).isNull()).distinct()


def _missing_value_sql() -> str:
    parts = []
    for table, schema in ((LOANS, LOAN_SCHEMA), (BOOKINGS, BOOKING_SCHEMA)):
        for field in schema.fields:
            c = f'"{field.name}"'
            text = field.dataType.simpleString() == "string"
            null_text = f"count(*) FILTER (WHERE {c} = 'NULL')" if text else "0"
            blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST({null_text} AS BIGINT) AS null_text, "
                f"CAST({blank} AS BIGINT) AS blank FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# Per table and column of the two feeds: rows, nulls, NULL markers and blank values.
MISSING_VALUE_PROFILE_SQL = _missing_value_sql()


def missing_value_profile(loans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per table and column: rows, nulls, values exactly ``NULL`` and blank values."""
    parts = []
    for table_name, df in ((LOANS, loans), (BOOKINGS, bookings)):
        measures = [F.count(F.lit(1)).alias("_rows")]
        specs = []
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            is_text = field.dataType.simpleString() == "string"
            measures.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
            measures.append((F.count_if(c == "NULL") if is_text else F.lit(0)).alias(f"{field.name}__null_text"))
            measures.append((F.count_if(is_blank(c)) if is_text else F.lit(0)).alias(f"{field.name}__blank"))
            specs.append(field.name)
        one = df.agg(*measures)
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"`{name}__nulls`").cast("long").alias("nulls"),
                    F.col(f"`{name}__null_text`").cast("long").alias("null_text"),
                    F.col(f"`{name}__blank`").cast("long").alias("blank"),
                )
                for name in specs
            ]
        )
        parts.append(
            one.select(F.lit(table_name).alias("table_name"), F.col("_rows").cast("long").alias("rows"), F.explode(rows).alias("m"))
            .select("table_name", "m.column_name", "rows", "m.nulls", "m.null_text", "m.blank")
        )
    return reduce(DataFrame.unionByName, parts)
