"""Fact rows with the department, the time slot and the day that the load leaves open.

The load gives every row the department ``Unknown`` and no time slot, as the warehouse's
history has it, and puts every date that it can't read on 2024-01-01.  These jobs resolve the same feed
rows with their own department, slot or day and write them as a separate fact table, so reports by
department or time of day have something to show, and dashboards no false peak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.dates import restated
from shelfmark.functions.slots import clock_text, slot_key, slot_minutes
from shelfmark.operators import facts
from shelfmark.operators.joins import lookup
from shelfmark.operators.staging import stage_bookings, stage_digital_records, stage_loans
from shelfmark.plans.conform import department_ids, department_label
from shelfmark.plans.feed_jobs import resolved_dimensions
from shelfmark.plans.load import Feeds
from shelfmark.schema import FACT, FACT_COLUMNS
from shelfmark.session import shared_dir

TIME_SLOTS = "dim_time_slot"


def _write(df: DataFrame, folder: str, table: str) -> DataFrame:
    path = f"{folder}/{table}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def department_attribution(staged: facts.Staged, dims: facts.Dimensions, keys: facts.Keys) -> DataFrame:
    """The load's fact rows, each with the department typed in its loan or digital record.

    Bookings, missing texts and texts that name no member keep ``Unknown``.
    """
    typed = [
        facts.loan_candidates(staged.loans, dims, keys, ["Department"]).withColumnRenamed("Department", "typed"),
        facts.digital_candidates(staged.digital, dims, keys, ["faculty"]).withColumnRenamed("faculty", "typed"),
        facts.booking_candidates(staged.bookings, dims, keys).withColumn("typed", F.lit(None).cast("string")),
    ]
    rows = typed[0].unionByName(typed[1]).unionByName(typed[2]).where("reject_reason IS NULL")
    rows = rows.withColumn("label", department_label(F.col("typed"))).drop("typed")
    named = lookup(rows, department_ids(dims.departments), "label", "label", ["department_id"])
    return named.withColumn("department_key", F.coalesce("department_id", "department_key")).select(*FACT_COLUMNS)


def with_time_slots(bookings: DataFrame) -> DataFrame:
    """Staged bookings with ``slot_start`` and ``slot_end`` as minutes of the day."""
    start, end = slot_minutes(F.col("time_slot"))
    return bookings.withColumns({"slot_start": start, "slot_end": end})


def time_slot_members(slotted: DataFrame) -> DataFrame:
    """The time-slot dimension of bookings with slots: one member per start and end."""
    start, end = F.col("slot_start"), F.col("slot_end")
    slots = slotted.where("slot_start IS NOT NULL").select("slot_start", "slot_end").distinct()
    return slots.select(slot_key(start, end).alias("time_slot_key"), clock_text(start).alias("slot_start"), clock_text(end).alias("slot_end"))


def time_slot_attribution(slotted: DataFrame, dims: facts.Dimensions, keys: facts.Keys) -> DataFrame:
    """Booking fact rows with the key, start and end of their slot; null where the text names none."""
    start, end = F.col("slot_start"), F.col("slot_end")
    rows = facts.booking_candidates(slotted, dims, keys, ["slot_start", "slot_end"]).where("reject_reason IS NULL")
    return rows.withColumn("time_slot_key", slot_key(start, end)).select(*FACT_COLUMNS, clock_text(start).alias("slot_start"), clock_text(end).alias("slot_end"))


def with_stated_days(feeds: Feeds) -> facts.Staged:
    """The staged feeds, with the day that a date text states where the load reads none."""
    loans = feeds.loans.withColumn("CheckoutDate", restated(F.col("CheckoutDate")))
    bookings = feeds.bookings.withColumn("BookingDate", restated(F.col("BookingDate")))
    return facts.Staged(stage_loans(loans), stage_digital_records(feeds.lines, restated), stage_bookings(bookings))


def fact_date_recovery_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fact rows of the feeds under ``root`` with the days that their date texts state."""
    feeds = Feeds.read(spark, root)
    dims, keys = resolved_dimensions(spark, root, feeds, student_ids=True, rooms=True)
    rows = facts.accepted_rows(facts.candidates(with_stated_days(feeds), dims, keys))
    return _write(rows, out or shared_dir(spark, "fact_date_recovery"), FACT)


def department_attribution_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fact rows of the feeds under ``root`` with their own departments."""
    feeds = Feeds.read(spark, root)
    dims, keys = resolved_dimensions(spark, root, feeds, student_ids=True, rooms=True)
    rows = department_attribution(facts.Staged.of(feeds.loans, feeds.lines, feeds.bookings), dims, keys)
    return _write(rows, out or shared_dir(spark, "department_attribution"), FACT)


def time_slot_attribution_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the time slots that the bookings under ``root`` name, then the booking fact rows with them."""
    feeds, folder = Feeds.read(spark, root), out or shared_dir(spark, "time_slot_attribution")
    slotted = with_time_slots(stage_bookings(feeds.bookings))
    _write(time_slot_members(slotted), folder, TIME_SLOTS)
    dims, keys = resolved_dimensions(spark, root, feeds, student_ids=True, rooms=True)
    return _write(time_slot_attribution(slotted, dims, keys), folder, FACT)
