"""Small file-system queries (list, exists, write a marker) on any Hadoop file system.

They go through the Hadoop ``FileSystem`` of the session, so the same code works on a
local folder, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from fnmatch import fnmatch

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def empty_files(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Locations of the files of length 0 at any depth under ``path`` whose names match; Spark's readers skip these."""
    fs, hpath = _fs_and_path(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() == 0 and fnmatch(status.getPath().getName(), pattern):
            found.append(status.getPath().toString())
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a commit marker."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        chunks = []
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
        while line is not None:
            chunks.append(line)
            line = reader.readLine()
        return "\n".join(chunks)
    finally:
        stream.close()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears whole or not at all; it must not exist yet."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    if not fs.rename(_fs_and_path(spark, draft)[1], hpath):
        raise FileExistsError(path)
