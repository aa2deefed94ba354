"""Removing long byte strings that occur more than once anywhere in a corpus.

Candidates come from `repeats`; the runs of one anchor are joined to one text whose suffixes are
sorted by external induction.  Neighbours in that order that share as many bytes as a
repeat must have are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.induced import sorted_suffixes
from shelfmark.llm.repeats import Pieces, covered, document_key, repeated_spans
from shelfmark.llm.text import added, blocks
from shelfmark.sources.tables import read_table

REPEAT_BYTES = 200
GRAM_BYTES = 32


def byte_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start = np.arange(len(data))
    return data, start, start + 1, bounds


def resolver(width: int):
    def resolve(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        n, size = len(pieces.windows), np.diff(pieces.bounds)
        # Bytes of UTF-8 leave room for a mark after each piece and one at the end.
        text = np.ones(len(pieces.data) + n + 1, np.uint8)
        text[-1] = 0
        text[np.arange(len(pieces.data)) + np.repeat(np.arange(n), size)] = pieces.data + 2
        at, common = sorted_suffixes(text, width)
        equal = np.flatnonzero(common >= width)
        repeated = np.zeros(len(text), np.bool_)
        repeated[at[equal]] = repeated[at[equal - 1]] = True
        begin = pieces.bounds[:-1] + np.arange(n)
        copied = np.zeros(len(text) + 1, np.int64)
        several = pieces.copies > 1
        copied[begin[several]] += 1
        copied[(begin + pieces.windows)[several]] -= 1
        windows = np.zeros(len(text) + 1, np.int64)
        windows[begin] += 1
        windows[begin + pieces.windows] -= 1
        repeated = (repeated | (np.cumsum(copied[:-1]) > 0)) & (np.cumsum(windows[:-1]) > 0)
        edge = np.flatnonzero(np.diff(np.append(repeated, False).astype(np.int8), prepend=0)).reshape(-1, 2)
        which = np.searchsorted(begin, edge[:, 0], "right") - 1
        return which, edge[:, 0] - begin[which], edge[:, 1] - begin[which], pieces.first[which]

    return resolve


def remove_repeats(docs: DataFrame, width: int = REPEAT_BYTES, whole_characters: bool = False) -> DataFrame:
    """`docs` with `removed`, the longest stretches of bytes that strings of `width` repeated bytes
    cover, and `kept`, the other bytes.

    A string is repeated if it also starts anywhere else, in the same text or another one; all of
    its copies go.  A null text is empty.  A row that occurs twice is a repeat of itself.  With
    `whole_characters`, a character of which one byte goes is removed as a whole, so `kept` is valid
    UTF-8.  Columns of `docs` with these names are replaced.
    """
    docs = docs.drop("removed", "kept", "doc", "tag", "spans").withColumn("doc", document_key())
    found = repeated_spans(docs, width, GRAM_BYTES, byte_units, resolver(width), earlier_only=False)

    names = [x for x in found.columns if x not in ("doc", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                removed, kept = [], []
                for spans, a, b in zip(part.column("spans").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    gone, own = covered(spans, b - a), data[a:b]
                    if whole_characters and len(gone):
                        character = np.append(np.cumsum(own & 0xC0 != 0x80), -1)
                        for x in gone:
                            x[:] = np.searchsorted(character[:-1], character[x[0]]), np.searchsorted(character[:-1], character[x[1] - 1], "right")
                    removed.append([{"start": x, "end": y} for x, y in gone.tolist()])
                    edges = [0, *gone.ravel().tolist(), b - a]
                    kept.append(b"".join(own[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2], strict=True)))
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in names), pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(kept, pa.binary())], [*names, "removed", "kept"])

    return found.mapInArrow(run, added(found.drop("doc", "spans"), "removed array<struct<start:long,end:long>>, kept binary"))


def removed_length() -> F.Column:
    return F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere too."""
    found = remove_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", (F.length("kept") + removed_length()).cast("long").alias("n_bytes"), removed_length().alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
