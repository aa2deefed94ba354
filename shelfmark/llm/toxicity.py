"""Toxicity scores by logistic regression over hashed word n-grams, trained by FTRL-proximal.

Every word, pair of neighbours and pair with one word between them is hashed to a slot.
Training visits one text at a time; each slot has its own learning rate, and the L1 term
leaves most weights at zero, so the few that remain are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.samples import held_out, labelled_sample
from shelfmark.llm.text import PUNCTUATION, Hasher, added, blocks, lower_ascii, mix, words
from shelfmark.sources.tables import read_table

SLOTS = 1 << 20
TRAINING_ROWS = 15_000
THRESHOLD = 0.3


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams of each text and the bounds of each text's slots."""
    starts, ends, first = words(lower_ascii(data), bounds, PUNCTUATION)
    h = Hasher(lower_ascii(data))(starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    slots, owner = [h], [text]
    for step, factor in ((1, 3), (2, 5)):
        same = text[:-step] == text[step:]
        slots.append(mix(h[:-step] * np.uint64(factor) + h[step:])[same])
        owner.append(text[:-step][same])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(slots)[order] % np.uint64(SLOTS)).astype(np.int32), np.searchsorted(owner[order], np.arange(len(bounds)))


def train(rows: list[tuple[int, np.ndarray]], passes: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over (label, distinct slots): the slots in use, their weights and the bias."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        w = (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) > l1, w, 0.0)

    for _ in range(passes):
        for label, slots in rows:
            at = np.append(slots, SLOTS)  # the last slot is the bias
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(SLOTS + 1))
    used = np.flatnonzero(w[:-1])
    return used.astype(np.int32), w[used].astype(np.float32), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from about `rows` labelled documents; their slots, not their texts, come to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                slots, first = features(data, bounds)
                own = [np.unique(slots[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(own, pa.list_(pa.int32()))], ["label", "slots"])

    sample = labelled_sample(docs, labels, "toxic", rows).mapInArrow(run, "label int, slots array<int>").toArrow()
    slots = sample.column("slots").to_pylist() if not sample.num_rows else [x.values.to_numpy() for x in sample.column("slots")]
    found = sorted(zip(sample.column("label").to_pylist(), slots, strict=True), key=lambda x: (len(x[1]), x[1].tobytes()))
    order = np.random.default_rng(0).permutation(len(found))
    return train([found[i] for i in order])


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """`docs` with `score`, the probability that the text is toxic.  A null or empty text has
    the score of the bias alone; rows and other columns stay as they are."""
    used, values, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(SLOTS, np.float32)
        weights[used] = values
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                slots, first = features(data, bounds)
                # A word that occurs often counts once, as in training.
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                at = np.flatnonzero(weights[slots])
                distinct = np.unique(text[at].astype(np.int64) * SLOTS + slots[at])
                total = np.bincount(distinct // SLOTS, weights[distinct % SLOTS], part.num_rows)
                yield part.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(total + bias, -30, 30)))))

    docs = docs.drop("score")
    return docs.mapInArrow(run, added(docs, "score double"))


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, and whether it reaches the threshold for removal."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    scored = score(docs, fit(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
