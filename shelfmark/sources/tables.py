"""Reading warehouse and feed tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``root``; ``columns`` prunes the scan up front."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of appended Parquet files.

    A folder is streamed as is; a table kept as a single file is streamed from its
    parent folder with a file-name filter, so files appended beside it are picked up
    only when they share its name pattern.
    """
    from shelfmark.sources import fs

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root.rstrip("/"))
