"""Join helpers that keep the star joins shuffle-free where a side is provably small and
skew-safe where a lookup key is hot.

* :func:`small_side` broadcasts a table only after counting that it has at most
  ``max_rows`` rows; otherwise it is left to a shuffle join (and adaptive execution).
* :func:`lookup` resolves a natural key to a surrogate key with a left join.  Keys that
  have more rows than one task should join (a junk id such as ``NULL`` on a fifth of all
  bookings) are split off and joined against a broadcast of just their dimension rows,
  so no single reducer receives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast (about 8 MB at 80 bytes a row).
BROADCAST_ROWS = 100_000
# A probe key with more rows than this is hot: they are more than one task should join.  A table of
# 10^12 rows can have a hundred thousand such keys at most.
HOT_MIN_ROWS = 10_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, min_rows: int) -> list:
    """All keys of ``df[key]`` with more than ``min_rows`` rows.  Counting is a partial
    aggregate, so the rows of a hot key never meet in one task."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [row[key] for row in counts.where(F.col("_n") > min_rows).collect()]


def lookup(
    probe: DataFrame,
    dim: DataFrame,
    probe_key: str,
    dim_key: str,
    values: list[str],
    max_broadcast_rows: int | None = None,
    hot_min_rows: int | None = None,
) -> DataFrame:
    """Left-join ``values`` of ``dim`` onto every ``probe`` row by ``probe_key == dim_key``.

    ``dim`` must hold each key at most once; each probe row comes out exactly once.  Limits
    left as None take the module settings.
    """
    max_broadcast_rows = BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    hot_min_rows = HOT_MIN_ROWS if hot_min_rows is None else hot_min_rows
    right = dim.select(F.col(dim_key).alias("_lookup_key"), *values)
    if row_count_at_most(right, max_broadcast_rows):
        joined = probe.join(F.broadcast(right), F.col(probe_key) == F.col("_lookup_key"), "left")
        return joined.drop("_lookup_key")
    hot = hot_keys(probe, probe_key, hot_min_rows)
    if not hot:
        joined = probe.join(right, F.col(probe_key) == F.col("_lookup_key"), "left")
        return joined.drop("_lookup_key")
    is_hot = F.col(probe_key).isin(hot)
    hot_rows = probe.filter(is_hot).join(
        F.broadcast(right.filter(F.col("_lookup_key").isin(hot))),
        F.col(probe_key) == F.col("_lookup_key"),
        "left",
    )
    cold_rows = probe.filter(~is_hot | F.col(probe_key).isNull()).join(
        right, F.col(probe_key) == F.col("_lookup_key"), "left"
    )
    return hot_rows.unionByName(cold_rows).drop("_lookup_key")
