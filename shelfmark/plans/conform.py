"""Conforming free-typed labels: departments and booking time slots.

Loans and digital records carry the borrower's department as typed (``Comp. Science``,
``COMPUTER SCI``, ``  Engg ``...).  Bookings carry a time slot in many spellings
(``8AM-10AM``, ``10:00-12:00``, ``morning``...).  Both are mapped by rules to a small
set of canonical members.  Distinct spellings are counted first, so the rules run once
per spelling, not once per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.slots import clock_text, slot_key, slot_minutes
from shelfmark.functions.text import WS_CLASS
from shelfmark.operators import exports
from shelfmark.operators.dimensions import UNKNOWN_DEPARTMENT
from shelfmark.operators.joins import lookup, small_side
from shelfmark.schema import BOOKINGS, DIGITAL_LINES, DIM_DEPARTMENT, LOANS
from shelfmark.sources.tables import read_table

# Canonical departments and other ways to write each; case, white space and full stops
# do not matter, but the whole text has to match.
DEPARTMENT_SPELLINGS = {
    "Computer Science": ("Computing", "Computer Sci", "Comp Science", "CompSci", "CS"),
    "Biology": ("Biological Sciences", "Bio"),
    "Economics": ("Econ",),
    "Engineering": ("Engg", "Engr", "Eng"),
    "History": ("Hist",),
    "Mathematics": ("Maths", "Math"),
}


_SPELLED = {re.sub(r"[\s.]", "", x).lower(): name for name, others in DEPARTMENT_SPELLINGS.items() for x in (name, *others)}


def department_label(col: Column) -> Column:
    """A department as typed, without what does not matter."""
    return F.lower(F.regexp_replace(col, rf"{WS_CLASS}|\.", ""))


def canonical_department(col: Column) -> Column:
    """The canonical department a typed label denotes, else null."""
    return F.try_element_at(F.create_map(*(F.lit(x) for pair in _SPELLED.items() for x in pair)), department_label(col))


def department_ids(departments: DataFrame) -> DataFrame:
    """``label, department_id`` for every way to write a member of the department dimension.  A member's
    own name comes before another one's spelling; of members that read the same, the lowest id."""
    members = departments.select(department_label(F.col("department_name")).alias("label"), "department_id")
    spelled = departments.sparkSession.createDataFrame(list(_SPELLED.items()), "label string, name string")
    spelled = spelled.join(members.withColumnRenamed("label", "member"), department_label(F.col("name")) == F.col("member"))
    ways = members.withColumn("way", F.lit(0)).unionByName(spelled.select("label", "department_id", F.lit(1).alias("way")))
    return ways.groupBy("label").agg(F.min(F.struct("way", "department_id"))["department_id"].alias("department_id"))


def _faculty_texts(lines: DataFrame) -> DataFrame:
    cols = exports.header_columns(lines).filter(F.lower(F.col("source_name")) == "faculty")
    pos = cols.groupBy("file_name").agg(F.max("position").alias("faculty_pos"))
    recs = exports.split_lines(lines).filter(F.col("n_fields") >= 1)
    joined = lookup(recs, pos, "file_name", "file_name", ["faculty_pos"]).filter(F.col("faculty_pos").isNotNull())
    return joined.select(F.get(F.col("fields"), F.col("faculty_pos") - 1).alias("raw_department"))


def department_spelling_conform(loans: DataFrame, lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Each distinct department spelling per feed with its canonical department and id.

    Columns: ``feed, raw_department, department_name, department_id, rows``.  Spellings
    that denote no department (null, free text) map to ``Unknown``.
    """
    texts = loans.select(F.lit("loans").alias("feed"), F.col("Department").alias("raw_department")).unionByName(
        _faculty_texts(lines).select(F.lit("digital").alias("feed"), "raw_department")
    )
    counted = texts.groupBy("feed", "raw_department").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    named = counted.withColumn(
        "department_name", F.coalesce(canonical_department(F.col("raw_department")), F.lit(UNKNOWN_DEPARTMENT))
    )
    ids = small_side(departments.groupBy("department_name").agg(F.min("department_id").alias("department_id")))
    return named.join(ids, "department_name", "left").select(
        "feed", "raw_department", "department_name", "department_id", "rows"
    )


UNKNOWN_SLOT = "Unknown"


def time_slot_conform(bookings: DataFrame) -> DataFrame:
    """Each distinct time-slot spelling with the slot it denotes.

    Columns: ``raw_time_slot, time_slot_key, time_slot_name, start_hour, end_hour, rows``.
    The key is made of the slot's start and end (0 for an unknown slot), so it is the same in every
    load without numbering members, and a named slot and its hours are one slot.
    """
    counted = bookings.groupBy(F.col("TimeSlot").alias("raw_time_slot")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    start, end = slot_minutes(F.col("raw_time_slot"))
    start_at, end_at = F.col("start"), F.col("end")
    return counted.withColumns({"start": start, "end": end}).select(
        "raw_time_slot",
        F.coalesce(slot_key(start_at, end_at), F.lit(0)).alias("time_slot_key"),
        F.coalesce(F.concat(clock_text(start_at), F.lit("-"), clock_text(end_at)), F.lit(UNKNOWN_SLOT)).alias("time_slot_name"),
        F.floor(start_at / 60).cast("int").alias("start_hour"),
        F.floor(end_at / 60).cast("int").alias("end_hour"),
        "rows",
    )


def time_slot_dimension(bookings: DataFrame) -> DataFrame:
    """The time-slot dimension: one row per conformed slot."""
    return (
        time_slot_conform(bookings)
        .groupBy("time_slot_key", "time_slot_name", "start_hour", "end_hour")
        .agg(F.sum("rows").cast("long").alias("bookings"))
    )


def department_spelling_conform_job(spark: SparkSession, root: str) -> DataFrame:
    return department_spelling_conform(
        read_table(spark, root, LOANS), read_table(spark, root, DIGITAL_LINES), read_table(spark, root, DIM_DEPARTMENT)
    )


def time_slot_conform_job(spark: SparkSession, root: str) -> DataFrame:
    return time_slot_conform(read_table(spark, root, BOOKINGS))


def time_slot_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return time_slot_dimension(read_table(spark, root, BOOKINGS))
