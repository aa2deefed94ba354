"""Stable surrogate keys for new dimension members, numbered without a single-task sort.

New members get ``base + 1, base + 2, ...`` in ascending code-point order of their
natural key.  The members are range-partitioned on that key and written to the shared
checkpoint folder, which fixes which partition each member is in.  A count per
partition (one row per partition), a running sum over that small table and a row number
inside each partition then give every member its global position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize

# Aim for about this many new members per numbering partition.
MEMBERS_PER_PARTITION = 2_000_000


def number_in_order(members: DataFrame, order_col: str, key_col: str, base: int) -> tuple[DataFrame, int]:
    """Add ``key_col = base + position`` where position 1 is the smallest ``order_col``;
    also returns how many members were numbered.

    ``order_col`` must be unique in ``members``.  Strings compare by code point.
    """
    # Finding the members may take a pass over the feeds; they are then counted, cut into ranges and numbered.
    members = materialize(members, "new_members")
    total = members.count()
    if total == 0:
        return members.withColumn(key_col, F.lit(None).cast("long")).limit(0), 0
    parts = max(1, -(-total // MEMBERS_PER_PARTITION))
    # Written once, so the partition each member landed in is fixed from here on.
    ranged = materialize(
        members.repartitionByRange(parts, F.col(order_col)).withColumn("_part", F.spark_partition_id()),
        "numbering",
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(F.col(order_col))
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        key_col, (F.lit(base) + F.col("_offset") + F.row_number().over(within)).cast("long")
    )
    return numbered.drop("_part", "_offset"), total
