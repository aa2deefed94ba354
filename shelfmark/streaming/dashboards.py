"""Live dashboards over the fact table read as a stream of appended rows.

The daily view is a stateful aggregation keyed by ``date_key`` with no watermark: a
row for a long-past day updates that day's state whenever it arrives, and nothing is
dropped for lateness.  State holds one small row per calendar day, so it is bounded by
the calendar whatever the fact's size.  Each micro-batch emits the days it changed
("update" mode), and these replace their rows in the dashboard's table.  One commit shows
the new version with the number of its epoch, so a replayed epoch is skipped.  The executive
view is the same with a single global group.

Progress and state live in a checkpoint folder, so a stopped query restarts where it
left off without losing or double counting a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.operators.calendar import build_calendar
from shelfmark.plans.common import with_calendar
from shelfmark.plans.dashboards import OPERATIONAL_COLUMNS, daily_measures, executive_measures
from shelfmark.schema import FACT, FACT_SCHEMA
from shelfmark.session import shared_dir
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import stream_table

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("total_usage", T.LongType()),
        T.StructField("digital_usage", T.LongType()),
        T.StructField("room_bookings", T.LongType()),
    ]
)
EXECUTIVE_SCHEMA = T.StructType(
    [
        T.StructField("total_books", T.LongType()),
        T.StructField("total_digital", T.LongType()),
        T.StructField("total_room_bookings", T.LongType()),
        T.StructField("total_usage", T.LongType()),
    ]
)


DAILY, EXECUTIVE = "daily_dashboard", "executive_totals"


def _start(measures: DataFrame, table: str, keys: list[str], out_dir: str, checkpoint_dir: str, trigger: dict | None):
    """Keep ``table`` in the store at ``out_dir`` current with a stream of changed rows."""
    store = TableStore(measures.sparkSession, out_dir)
    values = [c for c in measures.columns if c not in keys]

    def update(batch: DataFrame, epoch: int) -> None:
        if epoch <= store.progress().get(table, -1):
            return
        rows = batch.withColumn("_new", F.lit(1))
        if store.latest_version(table):
            rows = rows.unionByName(store.read(table).withColumn("_new", F.lit(0)))
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("r")).select(*keys, "r.*")
        store.commit({table: store.write(table, latest)}, progress={table: epoch})

    writer = measures.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(update)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _current(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    store = TableStore(spark, out_dir)
    return store.read(table) if store.latest_version(table) else spark.createDataFrame([], schema)


def start_daily_dashboard(fact_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Start the daily dashboard query; returns the ``StreamingQuery``."""
    return _start(fact_stream.groupBy("date_key").agg(*daily_measures()), DAILY, ["date_key"], out_dir, checkpoint_dir, trigger)


def read_daily_dashboard(spark: SparkSession, out_dir: str, calendar: DataFrame) -> DataFrame:
    """The current daily dashboard, by date."""
    flat = _current(spark, out_dir, DAILY, DAILY_SCHEMA)
    return with_calendar(flat, calendar, ["full_date"]).select(*OPERATIONAL_COLUMNS).orderBy("full_date")


def start_executive_totals(fact_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Start the running headline totals query; returns the ``StreamingQuery``."""
    return _start(fact_stream.agg(*executive_measures()), EXECUTIVE, [], out_dir, checkpoint_dir, trigger)


def read_executive_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted headline totals (zeros before any row has arrived)."""
    latest = _current(spark, out_dir, EXECUTIVE, EXECUTIVE_SCHEMA)
    return latest.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in EXECUTIVE_SCHEMA.fieldNames()])


def streaming_operational_dashboard_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the fact under ``root`` to completion into the daily dashboard."""
    work = work_dir or shared_dir(spark, "streams", "operational_dashboard")
    query = start_daily_dashboard(stream_table(spark, root, FACT, FACT_SCHEMA), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return read_daily_dashboard(spark, f"{work}/out", build_calendar(spark))


def streaming_executive_totals_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the fact under ``root`` to completion into the headline totals."""
    work = work_dir or shared_dir(spark, "streams", "executive_totals")
    query = start_executive_totals(stream_table(spark, root, FACT, FACT_SCHEMA), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return read_executive_totals(spark, f"{work}/out")
