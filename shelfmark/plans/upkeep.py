"""Upkeep of the stored fact: compare it with its feeds, repair its keys, and rewrite it by day.

The fact only grows by appended loads, so a load that ran twice, a lost one, keys whose member is
gone and rows scattered over many small files stay in it until one of these jobs runs.  Jobs that
rewrite the fact write a new version first; readers see the old one until it is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.dates import DEFAULT_DATE_KEY, MAX_DATE_KEY, MIN_DATE_KEY
from shelfmark.functions.labels import UNKNOWN_ROOM, room_key
from shelfmark.operators import dimensions as dims_ops
from shelfmark.operators import facts
from shelfmark.operators.audits import fact_orphan_check
from shelfmark.operators.calendar import build_calendar
from shelfmark.operators.joins import lookup
from shelfmark.operators.staging import booked_rooms
from shelfmark.plans.feed_jobs import resolved_dimensions
from shelfmark.plans.load import Feeds, new_batch_id
from shelfmark.schema import BOOK_PURPOSE, BOOKINGS, DIGITAL_PURPOSE, DIM_DEPARTMENT, DIM_RESOURCE, DIM_ROOM, DIM_STUDENT, FACT, FACT_COLUMNS
from shelfmark.session import shared_dir
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_table

OTHER_FEED = "other"


# -- comparing the fact with its feeds -------------------------------------------------
def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows and quantity per day and feed that one load of the feeds gives (``expected``, accepted
    candidates) beside those that the fact has (``stored``); a side without rows counts 0.

    A stored row belongs to bookings if it has a room, else to the feed that its purpose names, else
    to ``other``.  A day that was loaded twice has twice its expected rows, a lost day none.
    """
    feed = F.when(F.col("room_key").isNotNull(), facts.BOOKINGS_FEED).when(F.col("purpose") == BOOK_PURPOSE, facts.LOANS_FEED)
    feed = feed.when(F.col("purpose") == DIGITAL_PURPOSE, facts.DIGITAL_FEED).otherwise(OTHER_FEED)
    sides = {"expected": expected.select("date_key", "feed", "quantity"), "stored": stored.select("date_key", feed.alias("feed"), "quantity")}
    counted = []
    for side, rows in sides.items():
        sums = rows.groupBy("date_key", "feed").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
        zero = F.lit(0).cast("long")
        columns = {f"{s}_{kind}": F.coalesce(F.col(c), zero) if s == side else zero for c, kind in (("n", "rows"), ("q", "quantity")) for s in sides}
        counted.append(sums.select("date_key", "feed", *(c.alias(name) for name, c in columns.items())))
    both = counted[0].unionByName(counted[1]).groupBy("date_key", "feed")
    return both.agg(*(F.sum(c).cast("long").alias(c) for c in ("expected_rows", "stored_rows", "expected_quantity", "stored_quantity")))


def warehouse_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact under ``root`` held against one load of the feeds there."""
    feeds = Feeds.read(spark, root)
    # A row is accepted whichever student or room it gets, so the members that the feeds would add are not needed.
    dims, keys = resolved_dimensions(spark, root, feeds, student_ids=False, rooms=False)
    cands = facts.candidates(facts.Staged.of(feeds.loans, feeds.lines, feeds.bookings), dims, keys)
    return reconcile(cands.where("reject_reason is null"), read_table(spark, root, FACT))


# -- repairing keys ----------------------------------------------------------------------
def repaired_date_key(key: Column) -> Column:
    """A day key inside the calendar: the nearer bound for days outside, the default for what is no day."""
    inside = F.when(key < MIN_DATE_KEY, MIN_DATE_KEY).when(key > MAX_DATE_KEY, MAX_DATE_KEY).otherwise(key)
    is_day = F.try_to_date(inside.cast("string"), "yyyyMMdd").isNotNull()
    return F.when(is_day | key.isNull(), inside).otherwise(F.lit(DEFAULT_DATE_KEY)).cast("int")


def repair_keys(fact: DataFrame, orphans: DataFrame, dims: facts.Dimensions) -> DataFrame:
    """``fact`` with members in place of keys that have none (``orphans``, see :func:`fact_orphan_check`).

    A student becomes ``UNKNOWN``, a department ``Unknown``, and a room the one that its label means,
    if that exists, else ``R-UNKNOWN``.  A resource has no such member and stays.  Nulls and all other columns stay.
    Only keys without a member are joined to the fact, not the dimensions.
    """
    student, department = dims_ops.unknown_student_key(dims.students), dims_ops.unknown_department_id(dims.departments)
    missing = lambda dimension: orphans.where(F.col("dimension") == dimension).select("missing_key")
    rooms = lookup(missing("room").withColumn("_meant", room_key(F.col("missing_key"))), dims.rooms.select("room_key").distinct().withColumn("_room", F.col("room_key")), "_meant", "room_key", ["_room"])
    replaced = {
        "student_key": missing("student").select(F.col("missing_key").cast("long"), F.lit(student).cast("long").alias("_new")),
        "department_key": missing("department").select(F.col("missing_key").cast("long"), F.lit(department).cast("long").alias("_new")),
        "room_key": rooms.select("missing_key", F.coalesce("_room", F.lit(UNKNOWN_ROOM)).alias("_new")),
    }
    for column, new in replaced.items():
        fact = lookup(fact, new, column, "missing_key", ["_new"]).withColumn(column, F.coalesce("_new", column)).drop("_new")
    return fact.withColumn("date_key", repaired_date_key(F.col("date_key"))).select(*FACT_COLUMNS)


def run_key_repair(store: TableStore, bookings: DataFrame) -> DataFrame:
    """Repair the keys of the stored fact, as a new version of it; returns that version.

    Rooms are purged and merged from ``bookings`` first, and the ``UNKNOWN`` student and ``Unknown``
    department are added where they are absent.  What had no member is kept as the table
    ``orphan_keys``; its ``resource`` rows are those that still have none.
    """
    spark = store.spark
    merges = {
        DIM_ROOM: dims_ops.merge_rooms(store.read(DIM_ROOM), booked_rooms(bookings)),
        DIM_DEPARTMENT: dims_ops.seed_department(store.read(DIM_DEPARTMENT)),
        DIM_STUDENT: dims_ops.merge_students(store.read(DIM_STUDENT), spark.createDataFrame([], "student_id string")),
    }
    tables = {name: store.write(name, merged.table) for name, merged in merges.items() if merged.changed}
    read = {name: store.open(tables[name]) if name in tables else store.read(name) for name in (*merges, DIM_RESOURCE)}
    dims = facts.Dimensions(build_calendar(spark), read[DIM_STUDENT], read[DIM_ROOM], read[DIM_DEPARTMENT], read[DIM_RESOURCE])
    fact = store.read_fact()
    orphans = fact_orphan_check(fact, dims.students, dims.departments, dims.resources, dims.rooms, dims.calendar)
    orphans = spark.read.parquet(store.write_audit("orphan_keys", orphans, new_batch_id("repair")))
    repaired = store.write(FACT, repair_keys(fact, orphans, dims))
    store.commit(tables, repaired, replace=True)
    return store.read_fact()


def fact_key_repair_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The fact of a warehouse seeded from ``root`` after the repair of its keys."""
    store = TableStore(spark, store_root or shared_dir(spark, "warehouse"), seed_root=root)
    return run_key_repair(store, read_table(spark, root, BOOKINGS))


# -- rewriting the fact by day --------------------------------------------------------------
# Rows in one file of a rewritten fact, and the least number of files, so that even a small fact can be read in parts.
ROWS_PER_FILE, LEAST_FILES = 20_000_000, 16


def run_compaction(store: TableStore) -> DataFrame:
    """Rewrite the stored fact so that rows of a day lie together and days follow each other; returns it.

    Parquet keeps the smallest and largest day of each part of a file, so a report on a day or a year
    skips the files and parts without it.  A day with very many rows is spread over several files.
    No row changes, and loads appended later are read together with the new version.
    """
    fact = store.read_fact()
    files = max(LEAST_FILES, -(-fact.count() // ROWS_PER_FILE))
    by_day = fact.withColumn("_spread", F.xxhash64(*FACT_COLUMNS)).repartitionByRange(files, "date_key", "_spread").drop("_spread")
    store.commit(batch=store.write(FACT, by_day.sortWithinPartitions("date_key")), replace=True)
    return store.read_fact()
