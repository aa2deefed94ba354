"""Streaming dashboards and the digital stream: final results equal the batch views,
and a restart from the checkpoint neither loses nor double counts a row."""

from pyspark.sql import functions as F

from shelfmark.operators.calendar import build_calendar
from shelfmark.plans import dashboards
from shelfmark.plans.feed_jobs import digital_fact_rows_job
from shelfmark.schema import EXPORT_LINE_SCHEMA, FACT_SCHEMA
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_table
from shelfmark.streaming import dashboards as live
from shelfmark.streaming import digital


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dashboards_survive_restart_with_late_rows(spark, data_dir, scratch):
    fact = read_table(spark, f"{data_dir}/sf0.01", "fact_library_usage")
    recent = fact.filter(F.col("date_key") >= 20240101)
    older = fact.filter(F.col("date_key") < 20240101)  # arrives later, for long-past days
    inbox = f"{scratch}/inbox"
    recent.write.parquet(f"{inbox}/part1")
    calendar = build_calendar(spark)

    def run():
        stream = spark.readStream.schema(FACT_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        live.start_daily_dashboard(stream, f"{scratch}/daily", f"{scratch}/daily_ckpt").awaitTermination()
        stream = spark.readStream.schema(FACT_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        live.start_executive_totals(stream, f"{scratch}/exec", f"{scratch}/exec_ckpt").awaitTermination()

    run()
    assert _rows(live.read_daily_dashboard(spark, f"{scratch}/daily", calendar)) == _rows(
        dashboards.operational_dashboard(recent, calendar))
    older.write.parquet(f"{inbox}/part2")
    run()
    run()  # nothing new: a replay must not change anything
    assert _rows(live.read_daily_dashboard(spark, f"{scratch}/daily", calendar)) == _rows(
        dashboards.operational_dashboard(fact, calendar))
    assert _rows(live.read_executive_totals(spark, f"{scratch}/exec")) == _rows(dashboards.executive_dashboard(fact))


def test_digital_stream_of_scattered_files_equals_batch_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lines = read_table(spark, root, "digital_usage_lines")
    inbox = f"{scratch}/lines"
    store = TableStore(spark, f"{scratch}/wh", seed_root=root)

    def run():
        stream = spark.readStream.schema(EXPORT_LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        digital.start_digital_stream(stream, store, f"{scratch}/ckpt").awaitTermination()

    # Every file is spread over both drops, and its header comes with the second.
    first = (F.col("line_no") > 1) & (F.col("line_no") % 2 == 0)
    lines.filter(first).write.parquet(f"{inbox}/drop1")
    run()
    assert digital.streamed_rows(store).count() == 0
    lines.filter(~first).write.parquet(f"{inbox}/drop2")
    run()
    digital.close_files(store)
    digital.close_files(store)
    assert _rows(digital.streamed_rows(store)) == _rows(digital_fact_rows_job(spark, root))


def test_export_file_stream_reads_whole_files(spark, scratch):
    inbox = f"{scratch}/drop"
    import os

    os.makedirs(inbox)
    # A made-up export file: header, one record, a blank line, a record, trailing newline.
    with open(f"{inbox}/digital_usage_20240301_000000.csv", "w", newline="") as fh:
        fh.write('"Date;""ResourceType"";""DownloadCount"""\r\n"2024-03-01;""Journal"";""2"""\r\n\r\n"2024-02-20;""ebook"";""5"""\r\n')
    store = TableStore(spark, f"{scratch}/wh", seed_root=None)
    from shelfmark.schema import DEPARTMENT_SCHEMA, RESOURCE_SCHEMA, STUDENT_SCHEMA

    for name, schema in (("dim_student", STUDENT_SCHEMA), ("dim_department", DEPARTMENT_SCHEMA), ("dim_resource", RESOURCE_SCHEMA)):
        store.write_version(name, spark.createDataFrame([], schema))
    stream = digital.export_file_stream(spark, inbox)
    digital.start_digital_stream(stream, store, f"{scratch}/ckpt").awaitTermination()
    rows = sorted((r.date_key, r.resource_key, r.quantity, r.duration_minutes, r.student_key) for r in digital.streamed_rows(store).collect())
    keys = {r.resource_id: r.resource_key for r in store.read("dim_resource").collect()}
    assert rows == [(20240220, keys["RES-E-BOOK"], 5, 30, 1), (20240301, keys["RES-JOURNAL"], 2, 30, 1)]
