"""Packing tokenised documents into training sequences of a fixed length, without padding.

A document is tokenised, closed with an end token and cut into whole windows; what is left
of it, shorter than a window, waits in a pool.  Windows are filled from the pool by minimum
bin slack: a bitset of reachable sums finds the multiset of remaining lengths that comes
closest to the window, and walking the bitsets back gives how many of each length to take.
What is still free is filled by cutting one more piece.  The last tokens of a partition,
fewer than a window, go into sequences whose lengths are powers of two, so none is padded.

Each partition is packed on its own while it is read: nothing is shuffled, a task holds at
most one pool of pieces, and a repeated task gives the same sequences again.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.tables import read_table

WINDOW = 1024
END_ID = 0
#: Pieces that wait in a task before windows are filled from them.
POOL = 4096
#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space, by its definition in Unicode, that are long enough to be taken out of a text.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to `capacity`
    as possible without passing it, given how many there are of each."""
    mask = (1 << capacity + 1) - 1
    reached, steps = 1, []
    # Mixed sizes early: about ten lengths then reach every sum.
    for length in sorted((x for x in counts if x <= capacity), key=lambda x: x * 619 % 1021):
        steps.append((length, reached))
        left, copies = min(counts[length], capacity // length), 1
        while left:
            copies = min(copies, left)
            reached |= reached << copies * length & mask
            left, copies = left - copies, copies * 2
        if reached >> capacity:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Pool:
    """Pieces (document, start, ids, tokens of the document) by their length in tokens."""

    def __init__(self):
        self.by_length: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = self.pieces = 0

    def add(self, doc, start: int, ids: bytes, of: int) -> None:
        self.by_length[len(ids) // 4].append((doc, start, ids, of))
        self.tokens += len(ids) // 4
        self.pieces += 1

    def take(self, length: int) -> tuple:
        found = self.by_length[length].pop()
        if not self.by_length[length]:
            del self.by_length[length]
        self.tokens -= length
        self.pieces -= 1
        return found

    def fill(self, capacity: int) -> list[tuple]:
        """Pieces that fill `capacity` tokens exactly; the pool must hold as many."""
        longest = max((x for x in self.by_length if x <= capacity), default=0)
        out = [self.take(longest)] if longest else []
        counts = {length: len(x) for length, x in self.by_length.items()}
        for length, n in closest_fill(counts, capacity - longest).items():
            out += [self.take(length) for _ in range(n)]
        if free := capacity - sum(len(x[2]) // 4 for x in out):
            doc, start, ids, of = self.take(max(self.by_length))
            out.append((doc, start, ids[: 4 * free], of))
            self.add(doc, start + free, ids[4 * free :], of)
        return out


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; the end-of-text marker follows its last rank."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={"<|endoftext|>": len(tokens)})


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text.

    The pattern that splits texts can't read a run of about a million white-space characters.  In a
    text with such a run, all but the last character of long runs are taken out: they are
    one piece wherever they stand, and the last one belongs to what follows.
    """
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        parts, at = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [encoder.encode_to_numpy(text[at : run.start()], allowed_special="all"), np.array(encoder._encode_single_piece(text[run.start() : end]), np.uint32)]
            at = end
        return np.concatenate([*parts, encoder.encode_to_numpy(text[at:], allowed_special="all")])


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: its ids and where they stand in which sequence.

    `docs` needs `doc_id` and `text`; other columns are ignored.  `tokenizer` is the path of
    a BPE rank file on the driver.  A null text is empty and leaves one end token; repeated
    rows are packed as often as they occur; an empty table gives no rows.  `ids` holds
    little-endian unsigned 32-bit integers.
    """
    model = Path(tokenizer).read_bytes()
    end = np.array([end_id], "<u4").tobytes()
    names = [x.split()[0] for x in PACKED.split(", ")]
    types = [pa.binary() if x == "ids" else pa.int64() for x in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool, rows = encoding(model), Pool(), []
        sequence = TaskContext.get().partitionId() << 33

        def put(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, of in pieces:
                rows.append((doc, start, len(ids) // 4, ids, of, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def ready() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
            rows.clear()
            return out

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = token_ids(encoder, text or "").astype("<u4").tobytes() + end
                    n = len(ids) // 4
                    whole = n - n % window
                    for start in range(0, whole, window):
                        put([(doc, start, ids[4 * start : 4 * (start + window)], n)])
                    if whole < n:
                        pool.add(doc, whole, ids[4 * whole :], n)
                while pool.pieces > POOL:
                    put(pool.fill(window))
                if rows:
                    yield ready()
        while pool.tokens:
            put(pool.fill(min(window, 1 << pool.tokens.bit_length() - 1)))
            if len(rows) > POOL:
                yield ready()
        if rows:
            yield ready()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PACKED)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a checksum of its ids."""
    packed = pack(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
