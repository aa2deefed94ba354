"""The warehouse loads: one full load, an idempotent rebuild and an incremental load.

A load runs in this order, and stops before writing any fact row if the ``Unknown``
department cannot be found:

1. make sure the 2010-2035 calendar exists (keep, replace or top it up);
2. make sure the ``Unknown`` department exists;
3. purge non-canonical room keys, then merge room, student and resource members;
4. write the dimensions that changed, to new folders;
5. stage the three feeds (optionally writing the staged tables);
6. resolve every staged row against the written dimensions into a candidate, and write
   the candidates once, accepted ones apart from rejected ones;
7. write the rejected rows' reasons and the per-feed counts;
8. commit: the accepted rows join the fact, together with the new members and progress.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators import dimensions as dims_ops
from shelfmark.operators import facts
from shelfmark.operators.calendar import CalendarRepair, build_calendar, fact_dates_missing, repair_calendar
from shelfmark.operators.profiles import kept_student_ids
from shelfmark.operators.staging import booked_rooms, stage_bookings, stage_digital_records, stage_loans
from shelfmark.schema import (
    BOOKINGS,
    DIGITAL_LINES,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_RESOURCE,
    DIM_ROOM,
    DIM_STUDENT,
    FACT,
    LOANS,
)
from shelfmark.session import shared_dir
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_table

REJECT_TABLE = "reject_audit"
AUDIT_TABLE = "load_audit"


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds of one load."""

    loans: DataFrame
    lines: DataFrame
    bookings: DataFrame

    @staticmethod
    def read(spark: SparkSession, root: str) -> Feeds:
        return Feeds(
            read_table(spark, root, LOANS),
            read_table(spark, root, DIGITAL_LINES),
            read_table(spark, root, BOOKINGS),
        )


@dataclass(frozen=True)
class MergedDimensions:
    """Dimensions after this run's merges, with what each merge changed."""

    calendar: CalendarRepair
    merges: dict[str, dims_ops.Merged]

    @property
    def students(self) -> DataFrame:
        return self.merges[DIM_STUDENT].table

    @property
    def rooms(self) -> DataFrame:
        return self.merges[DIM_ROOM].table

    @property
    def departments(self) -> DataFrame:
        return self.merges[DIM_DEPARTMENT].table

    @property
    def resources(self) -> DataFrame:
        return self.merges[DIM_RESOURCE].table

    def changed(self) -> dict[str, bool]:
        """Which dimensions differ from before the merges."""
        return {DIM_DATE: self.calendar.case != "kept", **{n: m.changed for n, m in self.merges.items()}}

    def as_dimensions(self) -> facts.Dimensions:
        return facts.Dimensions(
            calendar=self.calendar.table,
            students=self.students,
            rooms=self.rooms,
            departments=self.departments,
            resources=self.resources,
        )


def merge_dimensions(
    spark: SparkSession,
    feeds: Feeds,
    students: DataFrame,
    rooms: DataFrame,
    departments: DataFrame,
    resources: DataFrame,
    calendar: DataFrame | None = None,
) -> MergedDimensions:
    """All dimension merges of one load, computed without writing anything."""
    if calendar is None:
        repaired = CalendarRepair(build_calendar(spark), "built", 0, None, None)
    else:
        repaired = repair_calendar(calendar)
    new_departments = dims_ops.seed_department(departments)
    dims_ops.unknown_department_id(new_departments.table)
    merges = {
        DIM_DEPARTMENT: new_departments,
        DIM_ROOM: dims_ops.merge_rooms(rooms, booked_rooms(feeds.bookings)),
        DIM_STUDENT: dims_ops.merge_students(students, kept_student_ids(feeds.loans, feeds.bookings)),
        DIM_RESOURCE: dims_ops.seed_resources(resources),
    }
    return MergedDimensions(repaired, merges)


def _write_dimensions(store: TableStore, merged: MergedDimensions) -> tuple[facts.Dimensions, dict[str, str | list[str]]]:
    """The dimensions as written, and the folders of those that changed, for the load's commit.
    Students are only added, so just the new ones are written."""
    tables = {
        DIM_DATE: merged.calendar.table,
        DIM_DEPARTMENT: merged.departments,
        DIM_ROOM: merged.rooms,
        DIM_STUDENT: merged.students,
        DIM_RESOURCE: merged.resources,
    }
    changed = merged.changed()
    current = store.state()["tables"]
    written = {n: store.write(n, df) for n, df in tables.items() if (changed[n] and n != DIM_STUDENT) or (n == DIM_DATE and n not in current)}
    if changed[DIM_STUDENT]:
        written[DIM_STUDENT] = store.add_rows(DIM_STUDENT, merged.merges[DIM_STUDENT].new)
    # Read back what was written, so the fact resolves against the stored members.
    opened = lambda n: store.open_parts(n, written[n]) if isinstance(written[n], list) else store.open(written[n])
    read = {n: opened(n) if n in written else store.read(n) for n in tables}
    dims = facts.Dimensions(
        calendar=read[DIM_DATE],
        students=read[DIM_STUDENT],
        rooms=read[DIM_ROOM],
        departments=read[DIM_DEPARTMENT],
        resources=read[DIM_RESOURCE],
    )
    return dims, written


def _existing_calendar(store: TableStore) -> DataFrame | None:
    if store.latest_version(DIM_DATE) is not None or store.has_seed(DIM_DATE):
        return store.read(DIM_DATE)
    return None


def write_staged(store: TableStore, feeds: Feeds, batch_id: str) -> facts.Staged:
    """Stage the three feeds, write the staged tables and return them as written.

    Digital records are parsed once and written as one table partitioned by the
    ``quarantined`` flag; the staged records and the quarantine are its two halves.
    """
    spark = store.spark
    loans_path = store.write_audit("staged_loans", stage_loans(feeds.loans), batch_id)
    bookings_path = store.write_audit("staged_bookings", stage_bookings(feeds.bookings), batch_id)
    records = stage_digital_records(feeds.lines)
    digital_path = f"{store.root}/staged_digital/batch={batch_id}"
    records.write.mode("errorifexists").partitionBy("quarantined").parquet(digital_path)
    return facts.Staged(
        loans=spark.read.parquet(loans_path),
        digital=spark.read.schema(records.schema).parquet(digital_path),
        bookings=spark.read.parquet(bookings_path),
    )


@dataclass(frozen=True)
class LoadResult:
    batch_id: str
    calendar_case: str
    appended: DataFrame
    rejects: DataFrame
    audit: DataFrame
    rows_appended: int


def new_batch_id(prefix: str = "load") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def _resolved(store: TableStore, feeds: Feeds, batch_id: str, write_staging: bool = False) -> tuple[DataFrame, dict[str, str], str]:
    """The candidates of a load, not written yet, with the dimension folders that its commit must
    name and what was done to the calendar."""
    merged = merge_dimensions(
        store.spark,
        feeds,
        store.read(DIM_STUDENT),
        store.read(DIM_ROOM),
        store.read(DIM_DEPARTMENT),
        store.read(DIM_RESOURCE),
        _existing_calendar(store),
    )
    dims, tables = _write_dimensions(store, merged)
    keys = facts.Keys.of(dims)  # raises before any fact write if Unknown is missing
    staged = write_staged(store, feeds, batch_id) if write_staging else facts.Staged.of(feeds.loans, feeds.lines, feeds.bookings)
    return facts.candidates(staged, dims, keys), tables, merged.calendar.case


def run_load(
    store: TableStore,
    feeds: Feeds,
    replace_fact: bool = False,
    batch_id: str | None = None,
    progress: dict | None = None,
    write_staging: bool = False,
) -> LoadResult:
    """Load ``feeds`` into ``store``; append to the fact, or replace it when
    ``replace_fact`` (an idempotent rebuild).

    Every feed row is written once, as a candidate, and counted on the way; the accepted ones are the
    fact batch.  Rejected rows and counts are written next, and one commit then shows the batch, the new
    members and how far the feeds are loaded.  ``write_staging`` also keeps the staged feeds.
    """
    spark = store.spark
    batch_id = batch_id or new_batch_id("rebuild" if replace_fact else "load")
    progress = feed_positions(feeds, store.progress()) if progress is None else progress
    cands, tables, calendar_case = _resolved(store, feeds, batch_id, write_staging)
    counted = Observation()
    cands, batch = store.write_candidates(cands.observe(counted, *facts.audit_counts()), batch_id)
    reject_path = store.write_audit(REJECT_TABLE, facts.rejected_rows(cands.where("NOT accepted")), batch_id)
    audit = spark.read.parquet(store.write_audit(AUDIT_TABLE, facts.counted_audit(spark, counted.get), batch_id))
    store.commit(tables, batch, replace=replace_fact, progress=progress)
    return LoadResult(
        batch_id=batch_id,
        calendar_case=calendar_case,
        appended=store.read_batches([batch] if batch else []),
        rejects=spark.read.parquet(reject_path),
        audit=audit,
        rows_appended=audit.where("feed = 'all'").first()["rows_added"],
    )


# -- incremental loading ------------------------------------------------------------
# Feeds that grow by ascending id.  A row without an id counts as older than all others.
ID_COLUMNS = {"loans": "TransactionID", "bookings": "BookingID"}
NO_ID = -(1 << 63)


def _ids(name: str) -> Column:
    return F.coalesce(F.col(ID_COLUMNS[name]).cast("long"), F.lit(NO_ID))


def _content(feed: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in sorted(feed.columns)])


def feed_positions(feeds: Feeds, before: dict) -> dict:
    """How far the feeds go: the last export file, and for loans and bookings the highest id with
    the number of its rows by content, since a repeat of that row may still arrive."""
    out = {}
    for name in ID_COLUMNS:
        feed, old = getattr(feeds, name), before.get(name)
        last = feed.agg(F.max(_ids(name))).first()[0]
        if last is not None and (old is None or last >= old["last"]):
            rows = feed.where(_ids(name) == F.lit(last)).groupBy(_content(feed).alias("content")).count().collect()
            out[name] = {"last": last, "rows": {str(r["content"]): r["count"] for r in rows}}
    last = feeds.lines.agg(F.max("file_name")).first()[0]
    if last is not None and last >= before.get("files", ""):
        out["files"] = last
    return {**before, **out}


def _rows_after(feed: DataFrame, name: str, position: dict | None) -> DataFrame:
    if position is None:
        return feed
    loaded = F.create_map(*[F.lit(x) for content, n in position["rows"].items() for x in (int(content), n)])
    again = feed.where(_ids(name) == F.lit(position["last"])).withColumn("_content", _content(feed))
    again = again.withColumn("_copy", F.row_number().over(Window.partitionBy("_content").orderBy("_content")))
    again = again.where(F.col("_copy") > F.coalesce(F.try_element_at(loaded, F.col("_content")), F.lit(0)))
    return feed.where(_ids(name) > F.lit(position["last"])).unionByName(again.drop("_content", "_copy"))


def pending_feeds(feeds: Feeds, progress: dict) -> Feeds:
    """Source rows that no committed load had: later loans and bookings by id, further rows of the
    last id, and export files whole by ``file_name``."""
    lines = feeds.lines
    if "files" in progress:
        lines = lines.where(F.col("file_name") > F.lit(progress["files"]))
    return Feeds(_rows_after(feeds.loans, "loans", progress.get("loans")), lines, _rows_after(feeds.bookings, "bookings", progress.get("bookings")))


def run_incremental(store: TableStore, feeds: Feeds) -> LoadResult | None:
    """Load every source row not loaded by an earlier committed run, full loads and rebuilds included.

    The positions reached are committed together with the rows, so a run that stops before
    its commit leaves nothing visible, and the next run loads the same rows again.  Returns None
    when there is nothing new.
    """
    before = store.progress()
    after = feed_positions(feeds, before)
    if after == before:
        return None
    return run_load(store, pending_feeds(feeds, before), batch_id=new_batch_id("incremental"), progress=after)


def incremental_rows(store: TableStore) -> DataFrame:
    """All fact rows appended by committed incremental runs since the last rebuild."""
    return store.read_batches(store.fact_batches("incremental-"))


# -- jobs over a folder of tables ---------------------------------------------------
def _store(spark: SparkSession, root: str, store_root: str | None, name: str) -> TableStore:
    return TableStore(spark, store_root or shared_dir(spark, name), seed_root=root)


def warehouse_load_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the feeds under ``root`` into a warehouse seeded from ``root``; the rows appended."""
    store = _store(spark, root, store_root, "warehouse")
    return run_load(store, Feeds.read(spark, root)).appended


def warehouse_rebuild_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the fact from the feeds under ``root``; the whole fact afterwards."""
    store = _store(spark, root, store_root, "warehouse")
    run_load(store, Feeds.read(spark, root), replace_fact=True)
    return store.read_fact()


def incremental_warehouse_load_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Run incremental loads until the feeds under ``root`` are caught up; all rows appended."""
    store = _store(spark, root, store_root, "warehouse")
    feeds = Feeds.read(spark, root)
    while run_incremental(store, feeds) is not None:
        pass
    return incremental_rows(store)


def reject_audit_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rows that a load over ``root`` would not append, with their reasons; the fact stays as it is."""
    store = _store(spark, root, store_root, "warehouse")
    batch_id = new_batch_id("audit")
    cands, _, _ = _resolved(store, Feeds.read(spark, root), batch_id)
    return spark.read.parquet(store.write_audit(REJECT_TABLE, facts.rejected_rows(cands), batch_id))


def load_audit_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per-feed counts of what a load over ``root`` would append and reject; the fact stays as it is."""
    store = _store(spark, root, store_root, "warehouse")
    batch_id = new_batch_id("audit")
    cands, _, _ = _resolved(store, Feeds.read(spark, root), batch_id)
    return spark.read.parquet(store.write_audit(AUDIT_TABLE, facts.load_audit(cands), batch_id))


def write_calendar(store: TableStore, existing: DataFrame | None, fact: DataFrame) -> DataFrame:
    """Write a calendar that has every day of 2010-2035, as a new version of ``dim_date``.

    An ``existing`` calendar is kept, topped up or replaced.  Two reports are written beside it:
    ``calendar_check`` says which of these applied, and ``missing_fact_days`` has the fact's date
    keys without a day in the calendar, with their number of rows.
    """
    spark, batch = store.spark, new_batch_id("calendar")
    repaired = CalendarRepair(build_calendar(spark), "built", 0, None, None) if existing is None else repair_calendar(existing)
    store.write_version(DIM_DATE, repaired.table)
    calendar = store.read(DIM_DATE)
    store.write_audit("calendar_check", spark.createDataFrame([(repaired.case,)], "case string"), batch)
    store.write_audit("missing_fact_days", fact_dates_missing(fact, calendar), batch)
    return calendar


def calendar_build_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the calendar, with a report of the fact's days that it lacks; returns the calendar."""
    return write_calendar(_store(spark, root, store_root, "calendar"), None, read_table(spark, root, FACT))
