"""Writers for report extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(
    df: DataFrame,
    path: str,
    order_by: list[str] | None = None,
    single_file: bool = True,
) -> str:
    """Write a report as CSV with a header line, in ``order_by`` order.

    ``single_file`` gathers the rows into one file; use it only for results whose size
    is bounded (dashboards, small aggregates), never for row-level data.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_csv_back(spark, path: str, schema: str) -> DataFrame:
    """Read an extract written by :func:`export_csv` with an explicit schema."""
    return spark.read.option("header", True).schema(schema).csv(path)
