"""Digital-usage export files streamed into the warehouse as they arrive.

Lines of a file may arrive in any number of micro-batches.  The header layout of every
file is kept, and records wait in a table until their header has arrived.  Records become fact
rows attributed to the ``UNKNOWN`` student; records longer than their header go to a quarantine
table.  Whether a file has no records at all is known only when it is complete, so placeholder
rows are written by :func:`close_files`.

Exactly once: one commit shows an epoch's fact rows, the layouts, the waiting records and the
number of the epoch; a replayed epoch that was committed is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import dimensions as dims_ops
from shelfmark.operators import exports, facts
from shelfmark.operators.calendar import build_calendar
from shelfmark.operators.joins import lookup
from shelfmark.operators.staging import stage_placeholders, stage_records
from shelfmark.schema import (
    DIGITAL_LINES,
    DIM_DEPARTMENT,
    DIM_RESOURCE,
    DIM_STUDENT,
    EXPORT_LINE_SCHEMA,
)
from shelfmark.session import shared_dir
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import stream_table

STREAM_NAME = "digital_usage"
# The fixed schema of Spark's binaryFile source, which a stream must state up front.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
QUARANTINE_TABLE = "quarantined_digital"
FILES_TABLE = "digital_files"
WAITING_TABLE = "digital_waiting"


def export_file_stream(spark: SparkSession, folder: str, glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export files arriving in ``folder`` as a stream of ``(file_name, line_no, line)``.

    Every file arrives whole in one micro-batch.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder)
    text = F.decode(F.col("content"), "UTF-8")
    exploded = files.select(
        F.col("path").alias("file_name"),
        F.posexplode(F.split(text, "\n")).alias("pos", "line"),
        F.size(F.split(text, "\n")).alias("n_pieces"),
    )
    kept = exploded.filter(~((F.col("pos") == F.col("n_pieces") - 1) & (F.col("line") == "")))
    return kept.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def prepare_dimensions(store: TableStore) -> facts.Dimensions:
    """Make sure the members digital rows point at exist (``UNKNOWN`` student, ``Unknown``
    department, the resource members), writing any that were missing."""
    spark = store.spark
    merges = {
        DIM_STUDENT: dims_ops.merge_students(store.read(DIM_STUDENT), spark.createDataFrame([], "student_id string")),
        DIM_DEPARTMENT: dims_ops.seed_department(store.read(DIM_DEPARTMENT)),
        DIM_RESOURCE: dims_ops.seed_resources(store.read(DIM_RESOURCE)),
    }
    for name, merged in merges.items():
        if merged.changed:
            store.write_version(name, merged.table)
    return facts.Dimensions(
        calendar=build_calendar(spark),
        students=store.read(DIM_STUDENT),
        rooms=spark.createDataFrame([], "room_key string"),
        departments=store.read(DIM_DEPARTMENT),
        resources=store.read(DIM_RESOURCE),
    )


def _arrived(batch: DataFrame, store: TableStore) -> DataFrame:
    """One row per export file seen so far: its header layout, null until line 1 arrives, and
    whether it has records."""
    layouts = exports.file_layouts(batch).withColumn("has_records", F.lit(False))
    busy = exports.split_lines(batch).select("file_name").distinct().withColumn("has_records", F.lit(True))
    files = layouts.unionByName(busy, allowMissingColumns=True)
    if store.latest_version(FILES_TABLE):
        files = files.unionByName(store.read(FILES_TABLE), allowMissingColumns=True)
    return files.groupBy("file_name").agg(*[F.max(c).alias(c) for c in files.columns if c != "file_name"])


def _load(records: DataFrame, store: TableStore, dims: facts.Dimensions, keys: facts.Keys, name: str, tables: dict, progress: dict | None = None) -> None:
    attempt = f"stream-{name}-{uuid.uuid4().hex[:8]}"
    cands, rows = store.write_candidates(facts.digital_candidates(records, dims, keys), attempt)
    store.write_audit(QUARANTINE_TABLE, facts.rejected_rows(cands), attempt)
    store.commit(tables, rows, progress=progress)


def start_digital_stream(lines: DataFrame, store: TableStore, checkpoint_dir: str, trigger: dict | None = None):
    """Start loading a stream of export lines into ``store``; returns the query."""
    dims = prepare_dimensions(store)
    keys = facts.Keys.of(dims)

    def load_batch(batch: DataFrame, epoch: int) -> None:
        if epoch <= store.progress().get(STREAM_NAME, -1):
            return
        tables = {FILES_TABLE: store.write(FILES_TABLE, _arrived(batch, store))}
        layouts = store.open(tables[FILES_TABLE]).where("n_columns IS NOT NULL").drop("has_records")
        if store.latest_version(WAITING_TABLE):
            batch = batch.unionByName(store.read(WAITING_TABLE))
        placed = lookup(batch.where("line_no > 1"), layouts, "file_name", "file_name", ["n_columns"])
        tables[WAITING_TABLE] = store.write(WAITING_TABLE, placed.where("n_columns IS NULL").select("file_name", "line_no", "line"))
        known = placed.where("n_columns IS NOT NULL").drop("n_columns")
        _load(stage_records(known, layouts), store, dims, keys, f"{epoch:012d}", tables, {STREAM_NAME: epoch})

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(load_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def close_files(store: TableStore) -> None:
    """Give each export file that has a header but no record its placeholder row.

    Call it when all lines of the files have arrived; a second call adds nothing.
    """
    if not store.latest_version(FILES_TABLE):
        return
    files = store.read(FILES_TABLE)
    empty = F.col("n_columns").isNotNull() & ~F.col("has_records")
    closed = store.write(FILES_TABLE, files.withColumn("has_records", F.col("has_records") | empty))
    dims = prepare_dimensions(store)
    _load(stage_placeholders(files.where(empty)), store, dims, facts.Keys.of(dims), "closed", {FILES_TABLE: closed})


def streamed_rows(store: TableStore) -> DataFrame:
    """Fact rows appended by committed stream epochs."""
    return store.read_batches(store.fact_batches("stream-"))


def digital_usage_stream_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the export lines under ``root`` into a warehouse seeded from ``root``;
    returns every fact row the stream appended."""
    work = work_dir or shared_dir(spark, "streams", STREAM_NAME)
    store = TableStore(spark, f"{work}/warehouse", seed_root=root)
    lines = stream_table(spark, root, DIGITAL_LINES, EXPORT_LINE_SCHEMA)
    start_digital_stream(lines, store, f"{work}/checkpoint").awaitTermination()
    close_files(store)
    return streamed_rows(store)
