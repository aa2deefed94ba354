"""Student members merged or erased, in the dimension and in every fact row that points to them.

Both jobs write the dimension, the fact and a report first, and one commit then shows them together.
No fact row is dropped and no measure changes, so totals by day, room or resource stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.labels import same_student
from shelfmark.operators import dimensions as dims_ops
from shelfmark.operators.joins import lookup
from shelfmark.plans.load import Feeds, new_batch_id, run_load
from shelfmark.schema import BOOKINGS, DIM_STUDENT, FACT, FACT_COLUMNS, LOANS
from shelfmark.session import shared_dir
from shelfmark.sources.store import TableStore


# Replaced keys up to this many are broadcast (two numbers each, about 100 MB), so that the fact is not shuffled.
BROADCAST_KEYS = 2_000_000


def with_new_students(fact: DataFrame, replaced: DataFrame) -> DataFrame:
    """``fact`` with each ``student_key`` of ``replaced`` turned into its ``new_key``; others stay."""
    found = lookup(fact, replaced, "student_key", "student_key", ["new_key"], max_broadcast_rows=BROADCAST_KEYS)
    return found.withColumn("student_key", F.coalesce("new_key", "student_key")).select(*FACT_COLUMNS)


# -- one member per student ------------------------------------------------------------
def repeated_students(students: DataFrame) -> DataFrame:
    """``student_key, student_id, new_key``: members whose id is another spelling of that of the member
    ``new_key``, which has the smallest key of them."""
    named = students.select("student_key", "student_id", same_student(F.col("student_id")).alias("student"))
    first = named.groupBy("student").agg(F.min("student_key").alias("new_key"))
    return named.join(first, "student").where("student_key != new_key").select("student_key", "student_id", "new_key")


def run_identity_merge(store: TableStore) -> DataFrame:
    """Merge members that are one student in the stored dimension and fact; returns the new fact.

    The removed members are kept as the table ``merged_students``, with the key that replaces each.
    A second run changes nothing.
    """
    students = store.read(DIM_STUDENT)
    report = store.write_audit("merged_students", repeated_students(students), new_batch_id("merge"))
    replaced = store.spark.read.parquet(report)
    left = students.join(replaced.select("student_key"), "student_key", "left_anti").select(students.columns)
    tables = {DIM_STUDENT: store.write(DIM_STUDENT, left)}
    store.commit(tables, store.write(FACT, with_new_students(store.read_fact(), replaced)), replace=True)
    return store.read_fact()


def student_identity_merge_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the feeds under ``root``, which adds a member for each spelling, then merge these."""
    store = TableStore(spark, store_root or shared_dir(spark, "warehouse"), seed_root=root)
    run_load(store, Feeds.read(spark, root))
    return run_identity_merge(store)


# -- students who have left ------------------------------------------------------------
def left_students(students: DataFrame) -> DataFrame:
    """``student_key, student``: members to erase, which are inactive or another spelling of an inactive one."""
    members = students.where(F.col("student_id") != dims_ops.UNKNOWN_STUDENT).withColumn("student", same_student(F.col("student_id")))
    return members.join(members.where("is_active = 0").select("student").distinct(), "student", "left_semi").select("student_key", "student")


def without_students(feed: DataFrame, gone: DataFrame) -> DataFrame:
    """``feed`` with a null ``StudentID`` wherever it names one of these students (``student``)."""
    names = gone.select("student").distinct().withColumn("_gone", F.lit(True))
    found = lookup(feed.withColumn("_student", same_student(F.col("StudentID"))), names, "_student", "student", ["_gone"])
    return found.withColumn("StudentID", F.when(F.col("_gone").isNull(), F.col("StudentID"))).select(feed.columns)


def run_erasure(store: TableStore) -> DataFrame:
    """Erase students who have left from the stored dimension, fact, loans and bookings; returns the new fact.

    Their fact rows go to the ``UNKNOWN`` student, and their loans and bookings name nobody, so that
    loading the cleaned feeds brings none of them back.  Earlier versions of the tables still hold them
    until their folders are deleted.
    """
    students = dims_ops.merge_students(store.read(DIM_STUDENT), store.spark.createDataFrame([], "student_id string")).table
    gone, unknown = left_students(students), dims_ops.unknown_student_key(students)
    replaced = gone.select("student_key", F.lit(unknown).cast("long").alias("new_key"))
    tables = {DIM_STUDENT: store.write(DIM_STUDENT, students.join(gone, "student_key", "left_anti").select(students.columns))}
    tables |= {name: store.write(name, without_students(store.read(name), gone)) for name in (LOANS, BOOKINGS)}
    store.commit(tables, store.write(FACT, with_new_students(store.read_fact(), replaced)), replace=True)
    return store.read_fact()


def student_erasure_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The fact of a warehouse seeded from ``root`` after the erasure."""
    return run_erasure(TableStore(spark, store_root or shared_dir(spark, "warehouse"), seed_root=root))
