"""Lists for the library's staff: how titles circulate and which go together, rooms that are booked twice, and how full rooms are."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import DATE_FORMATS, MAX_DATE_KEY, MIN_DATE_KEY, day
from shelfmark.functions.labels import UNKNOWN_ROOM, room_key, same_student, student_id_text, student_reject_reason
from shelfmark.functions.slots import DAY_MINUTES, clock_text, slot_minutes
from shelfmark.functions.text import WS_CLASS
from shelfmark.schema import BOOKINGS, LOANS
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table


def title_of(isbn: Column) -> Column:
    """The first 12 digits of an ISBN's long form, which both forms share; null if unreadable."""
    text = F.upper(F.regexp_replace(isbn, rf"{WS_CLASS}|-", ""))
    return F.when(text.rlike(r"\A[0-9]{13}\z"), F.left(text, F.lit(12))).when(text.rlike(r"\A[0-9]{9}[0-9X]\z"), F.concat(F.lit("978"), F.left(text, F.lit(9))))


def title_circulation(loans: DataFrame) -> DataFrame:
    """``title, loans, on_loan, avg_days``: loans of each title, those not returned, and their mean length.

    Loans whose ISBN cannot be read share a null title.  The mean leaves out loans with an unreadable
    day, one outside the calendar, or a return before the checkout.
    """
    first, last = (F.to_date(F.lit(str(k)), "yyyyMMdd") for k in (MIN_DATE_KEY, MAX_DATE_KEY))
    in_calendar = lambda name: F.when(day(F.col(name)).between(first, last), day(F.col(name)))
    days = F.date_diff(in_calendar("ReturnDate"), in_calendar("CheckoutDate"))
    rows = loans.select(title_of(F.col("BookISBN")).alias("title"), F.col("ReturnDate").isNull().alias("out"), days.alias("days"))
    return rows.groupBy("title").agg(
        F.count("*").alias("loans"),
        F.count_if("out").alias("on_loan"),
        F.avg(F.when(F.col("days") >= 0, F.col("days"))).alias("avg_days"),
    )


# Titles to recommend for each title, and loans for which the titles to recommend are compared in one more part.
RECOMMENDED, TITLES_AT_ONCE = 10, 25_000_000


def _most_shared(most: int) -> Callable[[pa.Table], pa.Table]:
    """For each title in ``own``, the ``most`` titles of ``other`` that stand beside it in most rows, which
    are the borrowers.  Ties go to the smaller title."""

    def compare(group: pa.Table) -> pa.Table:
        own, other = (group.column(c).combine_chunks() for c in ("own", "other"))
        first = np.append(0, np.cumsum(other.value_lengths().to_numpy())).tolist()
        named = other.flatten().to_numpy()
        titles = np.unique(named)
        named, every = np.searchsorted(titles, named), np.arange(len(titles))
        borrower = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
        wanted = own.flatten().to_numpy()
        order = np.argsort(wanted, kind="stable")
        borrower = borrower[order]
        wanted, start = np.unique(wanted[order], return_index=True)
        found = []
        for title, a, b in zip(wanted, start, np.append(start[1:], len(borrower)), strict=True):
            beside = np.concatenate([named[first[i] : first[i + 1]] for i in borrower[a:b].tolist()])
            if 4 * len(beside) > len(titles):
                which, shared = every, np.bincount(beside, minlength=len(titles))
            else:
                which, shared = np.unique(beside, return_counts=True)
            shared[titles[which] == title] = 0
            # The count that the last of the best has: all titles above it belong to them, and the first ones with it.
            reached = np.cumsum(np.bincount(shared)[:0:-1])
            least = max(1, len(reached) - int(np.searchsorted(reached, most)))
            above = np.flatnonzero(shared > least)
            best = np.append(above, np.flatnonzero(shared == least)[: most - len(above)])
            found.append((np.full(len(best), title), titles[which[best]], shared[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(dict(zip(("title", "recommended_title", "shared_borrowers"), columns, strict=True)))

    return compare


def title_recommendations(loans: DataFrame) -> DataFrame:
    """``title, rank, recommended_title, shared_borrowers``: the titles that share most borrowers with each title.

    Borrowers are student ids that may become members, whatever their case and white space; a title
    borrowed again counts once.  Ties go to the smaller title.  Titles are dealt into parts, and a task
    counts the shared borrowers of two parts, so pairs of titles are never written: only the best ones
    of each part leave the task.
    """
    staged = student_id_text(F.col("StudentID"))
    read = loans.where(student_reject_reason(staged).isNull()).select(title_of(F.col("BookISBN")).cast("long").alias("title"), same_student(staged).alias("borrower"))
    others = max(4, math.ceil(loans.count() / TITLES_AT_ONCE))
    part = F.pmod(F.xxhash64("title"), F.lit(4 * others)).cast("int")
    own = read.where("title IS NOT NULL").groupBy("borrower", part.alias("part")).agg(F.collect_set("title").alias("own"))
    own = materialize(own, "borrowed_titles")
    other = own.groupBy("borrower", (F.col("part") % others).alias("other_part")).agg(F.flatten(F.collect_list("own")).alias("other"))
    beside = own.join(other, "borrower").where("size(other) > 1 OR own != other").select("part", "other_part", "own", "other")
    shared = beside.groupBy("part", "other_part").applyInArrow(_most_shared(RECOMMENDED), "title long, recommended_title long, shared_borrowers long")
    best = Window.partitionBy("title").orderBy(F.desc("shared_borrowers"), "recommended_title")
    text = lambda name: F.lpad(F.col(name).cast("string"), 12, "0").alias(name)
    return shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= RECOMMENDED).select(text("title"), "rank", text("recommended_title"), "shared_borrowers")


def booked_slots(bookings: DataFrame) -> DataFrame:
    """Bookings with a known room, a readable day and a slot with a length: ``start``, ``end`` and ``until``
    in minutes of the day.  Rows equal in every column are one booking, and a slot past midnight counts ``until`` midnight."""
    start, end = slot_minutes(F.col("TimeSlot"))
    date = day(F.col("BookingDate"), (*DATE_FORMATS, "d-MMM-yyyy", "MMM d, yyyy"))
    found = bookings.distinct().select(F.col("BookingID").alias("booking_id"), room_key(F.col("RoomNumber")).alias("room_key"), date.alias("booking_date"), start.alias("start"), end.alias("end"))
    found = found.withColumn("until", F.when(F.col("end") < F.col("start"), F.lit(DAY_MINUTES)).otherwise(F.col("end")))
    return found.where((F.col("room_key") != UNKNOWN_ROOM) & F.col("booking_date").isNotNull() & (F.col("start") < F.col("until")))


def room_occupancy(bookings: DataFrame) -> DataFrame:
    """``room_key, day_of_week, hour, booked_days, open_days``: on how many days each room was booked at an
    hour of a weekday, of those on which any room was booked at all."""
    hours = F.sequence(F.floor(F.col("start") / 60).cast("int"), F.floor((F.col("until") - 1) / 60).cast("int"))
    booked = booked_slots(bookings).select("room_key", "booking_date", F.explode(hours).alias("hour")).distinct()
    booked = materialize(booked.withColumn("day_of_week", F.date_format("booking_date", "EEEE")), "booked_hours")
    opened = booked.select("day_of_week", "booking_date").distinct().groupBy("day_of_week").agg(F.count("*").alias("open_days"))
    days = booked.groupBy("room_key", "day_of_week", "hour").agg(F.count("*").alias("booked_days"))
    return days.join(F.broadcast(opened), "day_of_week").select("room_key", "day_of_week", "hour", "booked_days", "open_days")


def room_double_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings that overlap another one of the same room and day, with how many they overlap.

    Rows equal in every column are one booking.  Overlaps are counted, not paired: those that
    start before a slot ends, less those that end before it starts, from running totals over the
    minutes of a day.  A room booked any number of times a day is thus a few rows.
    """
    found = booked_slots(bookings)
    place = ["room_key", "booking_date"]
    slots = found.groupBy(*place, "start", "until").agg(F.count("*").alias("n"))
    zero = F.lit(0).cast("long")
    edges = F.explode(F.array(
        F.struct(F.col("start").alias("minute"), F.col("n").alias("starts"), zero.alias("ends")),
        F.struct(F.col("until").alias("minute"), zero.alias("starts"), F.col("n").alias("ends")),
    ))
    minutes = slots.select(*place, edges.alias("e")).groupBy(*place, "e.minute").agg(F.sum("e.starts").alias("starts"), F.sum("e.ends").alias("ends"))
    upto = Window.partitionBy(*place).orderBy("minute")
    minutes = minutes.select(*place, "minute", (F.sum("starts").over(upto) - F.col("starts")).alias("started"), F.sum("ends").over(upto).alias("ended"))
    at_end = minutes.select(*place, F.col("minute").alias("until"), "started")
    at_start = minutes.select(*place, F.col("minute").alias("start"), "ended")
    counted = slots.join(at_end, [*place, "until"]).join(at_start, [*place, "start"])
    counted = counted.select(*place, "start", "until", (F.col("started") - F.col("ended") - 1).alias("clashes")).where("clashes > 0")
    return found.join(counted, [*place, "start", "until"]).select("booking_id", *place, clock_text(F.col("start")).alias("slot_start"), clock_text(F.col("end")).alias("slot_end"), "clashes")


def title_circulation_job(spark: SparkSession, root: str) -> DataFrame:
    return title_circulation(read_table(spark, root, LOANS))


def room_double_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return room_double_bookings(read_table(spark, root, BOOKINGS))


def title_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return title_recommendations(read_table(spark, root, LOANS))


def room_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    return room_occupancy(read_table(spark, root, BOOKINGS))
