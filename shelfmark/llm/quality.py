"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per measure of a text, and one per chosen pair of
measures.  Training goes round the measures again and again and adds a small tree, fitted to
what is still wrong, to the table of each.  A score is then a few table lookups per text, and
each table can be read to see what the model rewards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.samples import held_out, labelled_sample
from shelfmark.llm.text import SPACES, Hasher, added, blocks, lower_ascii, words
from shelfmark.sources.tables import read_table

TRAINING_ROWS = 20_000
THRESHOLD = 0.7
BINS = 32
PAIR_BINS = 8
MEASURES = ("bytes", "word_bytes", "capitals", "digits", "marks", "symbols", "non_ascii", "distinct_words", "line_words", "distinct_lines", "top_word")
_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "marks": b".,;:!?'\"()-", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~!", "non_ascii": bytes(range(0x80, 0x100))}


def measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of MEASURES for each text."""
    size = np.diff(bounds)
    texts = len(size)
    owner = np.repeat(np.arange(texts), size)
    per_byte = {}
    for name, members in _CLASSES.items():
        table = np.zeros(256, np.bool_)
        table[np.frombuffer(members, np.uint8)] = True
        per_byte[name] = np.bincount(owner[table[data]], minlength=texts) / np.maximum(size, 1)
    hashes = Hasher(lower_ascii(data))

    def parts(apart: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many words or lines each text has, how many distinct, and the most frequent one's count."""
        starts, ends, first = words(data, bounds, apart)
        text = np.repeat(np.arange(texts), np.diff(first))
        order = np.lexsort((h := hashes(starts, ends), text))
        new = np.flatnonzero(np.concatenate([[True], (np.diff(text[order]) != 0) | (h[order][1:] != h[order][:-1])])) if len(h) else np.zeros(0, np.int64)
        top = np.zeros(texts)
        np.maximum.at(top, text[order][new], np.diff(np.append(new, len(h))))
        return np.diff(first), np.bincount(text[order][new], minlength=texts), top

    n_words, distinct, top = parts(SPACES)
    n_lines, distinct_lines, _ = parts(b"\n")
    share = lambda a, b: a / np.maximum(b, 1)
    values = per_byte | {
        "bytes": np.log1p(size), "word_bytes": share(size, n_words), "distinct_words": share(distinct, n_words), "line_words": np.log1p(share(n_words, n_lines)),
        "distinct_lines": share(distinct_lines, n_lines), "top_word": share(top, n_words),
    }
    return np.stack([values[x] for x in MEASURES], 1)


class Model(NamedTuple):
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        at = np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], 1)
        total = np.full(len(rows), self.base)
        for i, table in enumerate(self.tables):
            total += table[at[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[at[:, i] * PAIR_BINS // BINS, at[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2, least: float = 2.0) -> np.ndarray:
    """The value of each bin under a tree that splits neighbouring bins apart; g and h are the
    sums of gradients and of their variances in each bin."""
    value = np.full(len(g), g.sum() / (h.sum() + 1.0))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        right_g, right_h = g.sum() - left_g, h.sum() - left_h
        gain = np.where((left_h > least) & (right_h > least), left_g**2 / (left_h + 1.0) + right_g**2 / (right_h + 1.0), 0.0)
        if gain.max() > g.sum() ** 2 / (h.sum() + 1.0) + 1e-9:
            cut = int(gain.argmax()) + 1
            value = np.concatenate([_shallow_tree(g[:cut], h[:cut], depth - 1, least), _shallow_tree(g[cut:], h[cut:], depth - 1, least)])
    return value


def train(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 4) -> Model:
    """Boost the tables of single measures first, then those of the pairs that explain most of the rest."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T] if len(rows) else [np.zeros(0)] * len(MEASURES)
    at = np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(edges)], 1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    tables = [np.zeros(BINS) for _ in edges]

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(tables):
            g, h = wrong()
            step = rate * _shallow_tree(np.bincount(at[:, i], g, BINS), np.bincount(at[:, i], h, BINS))
            table += step
            total += step[at[:, i]]
    cell = {(i, j): at[:, i] * PAIR_BINS // BINS * PAIR_BINS + at[:, j] * PAIR_BINS // BINS for i, j in combinations(range(len(edges)), 2)}
    g, h = wrong()
    gain = {k: (np.bincount(c, g, PAIR_BINS**2) ** 2 / (np.bincount(c, h, PAIR_BINS**2) + 1.0)).sum() for k, c in cell.items()}
    pairs = sorted(gain, key=lambda k: (-gain[k], k))[:n_pairs]
    pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in pairs]
    for _ in range(rounds // 5):
        for pair, table in zip(pairs, pair_tables, strict=True):
            g, h = (np.bincount(cell[pair], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in wrong())
            # A split of the first measure, and within each side one of the second.
            side = _shallow_tree(g.sum(1), h.sum(1), depth=1)
            step = np.zeros_like(table)
            for value in np.unique(side):
                step[side == value] = rate * _shallow_tree(g[side == value].sum(0), h[side == value].sum(0), depth=1)
            table += step
            total += step.ravel()[cell[pair]]
    return Model(base, edges, tables, pairs, pair_tables)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from about `rows` labelled documents, of which only the measures come to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("label"), *(pa.array(x) for x in measures(data, bounds).T)], ["label", *MEASURES])

    columns = ", ".join(f"{x} double" for x in MEASURES)
    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(run, f"label int, {columns}").toArrow()
    return train(np.stack([sample.column(x).to_numpy() for x in MEASURES], 1), sample.column("label").to_numpy().astype(float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with `score`, the probability that the text is good.  A null text is scored as an
    empty one; rows and other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                yield part.append_column("score", pa.array(model.score(measures(data, bounds))))

    docs = docs.drop("score")
    return docs.mapInArrow(run, added(docs, "score double"))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether it reaches the threshold for use."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    scored = score(docs, fit(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
