"""The place of every row in its group, however large the group is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize


def with_position(rows: DataFrame, group: list[str], order: list[str], name: str = "at") -> DataFrame:
    """`rows` with each one's place in its group, counted from 0 by `order` (nulls first).

    Rows are dealt by ranges, so a large group is spread over many tasks.  Only a group that begins in
    an earlier range has rows before its first one here: that is one group a range at most, and these
    counts are all that is sent to every task.  Rows that are equal in `order` follow in any order.
    """
    # Written first, since the ranges are found in one pass and used in another.
    rows = materialize(rows, "to_order")
    ranged = materialize(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*group, "_range").count().withColumn("_before", F.sum("count").over(earlier)).where(F.col("_before") > 0)
    counts = counts.select(F.col("_range").alias("_r"), *(F.col(c).alias(f"_g{i}") for i, c in enumerate(group)), "_before")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group)), F.col("_range") == F.col("_r"))
    own = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order)) - 1
    placed = ranged.withColumn(name, own.cast("long")).join(F.broadcast(counts), same, "left")
    return placed.withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).select(*rows.columns, name)


def with_next(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with the values (`next_...`) that these columns have in the row after it; the first follows the last."""
    placed = materialize(with_position(rows.withColumn("_all", F.lit(0)), ["_all"], order, "_at").drop("_all"), "placed")
    after = placed.select(F.pmod(F.col("_at") - 1, F.lit(max(1, placed.count()))).alias("_at"), *(F.col(c).alias(f"next_{c}") for c in order))
    return placed.join(after, "_at").drop("_at")
