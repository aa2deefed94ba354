"""Vectorised work on the UTF-8 bytes of many texts at once, for use inside Arrow tasks.

A block is a run of whole documents of about 256 kB; a longer document is a block of
its own, so a task needs memory in proportion to the longest document, not to its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
SPACES = bytes(range(0x09, 0x0E)) + b" "
#: ASCII characters that belong to no word when only digits, letters and non-ASCII count.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others as they are."""
    return _LOWER[data]


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batch with the joined bytes of their texts and each text's bounds.
    A null text is empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at), data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Hasher:
    """64-bit hashes of any slices of one sequence of codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(16, int(len(codes)).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every slice of that width."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


def words(data: np.ndarray, bounds: np.ndarray, apart: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text
    (with the total at the end). Words are the longest runs of bytes not in `apart`."""
    table = np.ones(256, np.bool_)
    table[np.frombuffer(apart, np.uint8)] = False
    inside = table[data]
    change = np.empty(len(data) + 1, np.bool_)
    change[0] = len(data) > 0 and inside[0]
    change[-1] = len(data) > 0 and inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1]) if len(data) else None
    first = np.zeros(len(data) + 1, np.bool_)
    first[bounds] = True  # a word ends where its text ends
    starts = np.flatnonzero(inside & (change[:-1] | first[:-1]))
    ends = np.flatnonzero(np.concatenate([[False], inside]) & (change | first))
    return starts, ends, np.searchsorted(starts, bounds)


def within(bounds: np.ndarray, width: int) -> np.ndarray:
    """Of all slices of that width over the joined texts: which lie inside one text."""
    n = bounds[-1] - width + 1
    if n <= 0:
        return np.zeros(0, np.bool_)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return owner[:n] == owner[width - 1 :]


def added(docs: DataFrame, columns: str) -> StructType:
    """The schema of `docs` with further columns at its end."""
    return StructType([*docs.schema, *StructType.fromDDL(columns)])
