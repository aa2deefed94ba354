"""Spreading small scans over the cluster before CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A splittable scan in fewer pieces than this is about 1 GB at most, at Spark's usual piece size.
FEW_PIECES = 8


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when its scan has only a
    few pieces (a small table, or a large file that cannot be split), so per-row parsing
    runs on every core.  Larger tables are never shuffled for this, however many cores
    the cluster has."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(parallelism, FEW_PIECES):
        return df.repartition(parallelism)
    return df
