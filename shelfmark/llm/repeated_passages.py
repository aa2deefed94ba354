"""Removing passages of words that an earlier document has already.

Candidates come from `repeats`.  The windows of words in them are suffixes of a word tree that is
never held whole: suffixes are split by their first words, by as many as it takes until a
group fits in memory, and each group grows its own subtree.  Nodes as deep as a window under which
several suffixes remain are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.repeats import Pieces, covered, document_key, repeated_spans
from shelfmark.llm.text import SPACES, Hasher, added, blocks, words
from shelfmark.sources.tables import read_table

PASSAGE_WORDS = 13
GRAM_WORDS = 4
#: Suffixes in one subtree.
SUBTREE = 1 << 18


def word_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start, end, first = words(data, bounds, SPACES)
    return Hasher(data)(start, end), start, end, first


def deep_nodes(codes: np.ndarray, suffixes: np.ndarray, depth: int, memory: int = SUBTREE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Suffixes that share their first `depth` codes with another, and a number for each such node."""
    groups = [(suffixes, 0)]
    while groups:
        own, known = groups.pop()
        node = np.zeros(len(own), np.int64)
        small = len(own) <= memory
        for level in range(known, depth if small else min(known + 1, depth)):
            _, code = np.unique(codes[own + level], return_inverse=True)
            _, node, count = np.unique(node * (len(own) + 1) + code, return_inverse=True, return_counts=True)
            shared = count[node] > 1
            own, node = own[shared], node[shared]
        if small or known + 1 >= depth:
            yield own, node
        elif len(own):
            order = np.argsort(node, kind="stable")
            groups += [(x, known + 1) for x in np.split(own[order], np.flatnonzero(np.diff(node[order])) + 1)]


def resolver(width: int):
    def resolve(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        codes, _, _, first = word_units(pieces.data, pieces.bounds)
        piece = np.repeat(np.arange(len(pieces.windows)), pieces.windows)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(pieces.windows) - pieces.windows, pieces.windows)
        suffixes = first[piece] + at
        never = np.iinfo(np.int64).max
        least = np.full(len(codes) + 1, never)
        least[suffixes] = np.where(pieces.copies > 1, pieces.first, never)[piece]
        owner = np.zeros(len(codes) + 1, np.int64)
        owner[suffixes] = pieces.first[piece]
        for own, node in deep_nodes(codes, suffixes, width):
            if len(own):
                smallest = np.full(node.max() + 1, never)
                np.minimum.at(smallest, node, owner[own])
                least[own] = smallest[node]
        own = least[suffixes]
        cut = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (piece[1:] != piece[:-1])))
        end = np.append(cut[1:], len(own))
        cut, end = cut[own[cut] != never], end[own[cut] != never]
        return piece[cut], at[cut], at[end - 1] + 1, own[cut]

    return resolve


def remove_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """`docs` with `n_words`, `n_removed` and `kept`, the words that remain, joined by single spaces.

    A word goes if it is inside `width` words in a row that also stand in a document with a smaller
    `doc_id`; the first document keeps them.  Words are set apart by white space.  A null text has
    none.  A null id is smaller than all others; rows with the same id do not affect each other.
    Columns of `docs` with these names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept", "doc", "tag", "spans").withColumn("doc", document_key())
    found = repeated_spans(docs, width, GRAM_WORDS, word_units, resolver(width), earlier_only=True)

    names = [x for x in found.columns if x not in ("doc", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n_words, n_removed, kept = [], [], []
            for spans, text in zip(batch.column("spans").to_pylist(), texts, strict=True):
                own = (text or "").encode().split()  # of bytes, only ASCII white space counts
                gone = covered(spans, len(own)).tolist()
                edges = [0, *(x for span in gone for x in span), len(own)]
                n_words.append(len(own))
                n_removed.append(sum(b - a for a, b in gone))
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in own[a:b]))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], [*names, "n_words", "n_removed", "kept"])

    return found.mapInArrow(run, added(found.drop("doc", "spans"), "n_words long, n_removed long, kept string"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that an earlier document has."""
    found = remove_passages(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
