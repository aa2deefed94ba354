"""Labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that no model sees in training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """About `rows` labelled texts (`label`, `text`), or all there are, none of them held out.

    Ids are drawn by their hash, so a repeated run learns from the same rows, and only the
    ids drawn, whose number is bounded, are sent to the tasks that read the documents.
    A document with labels that differ counts as the higher one; rows without a label, an id
    or a text are left out.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out(F.col("doc_id")))
    total = max(usable.count(), 1)
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 20)) < int((1 << 20) * min(1.0, rows / total)))
    drawn = drawn.groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text")
