"""Finding benchmark passages in a corpus with an FM-index per shard.

A shard is one batch of documents.  Words that occur in no benchmark item cannot be part of a
passage, so the index is built over the rest, with a separator wherever something was left
out.  All benchmark phrases are then searched backwards at once: a wavelet matrix over the
Burrows-Wheeler transform counts symbols in front of any row, and rows lead to their places in
the text by steps to the nearest sampled suffix position.  The places, merged, are the spans
of words to remove.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.text import PUNCTUATION, Hasher, blocks, lower_ascii, words
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

PHRASE_WORDS = 13
#: Benchmark items whose phrases one search holds in memory; more are searched one group after the other.
ITEMS_AT_ONCE = 20_000
SAMPLED = 16


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by doubling the length that ranks compare."""
    _, rank = np.unique(codes, return_inverse=True)
    step, n = 1, len(codes)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.diff(key[order]) != 0])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FmIndex:
    """Counts and places of phrases in a sequence of codes from 0 up."""

    def __init__(self, codes: np.ndarray):
        codes = np.append(codes, -1) + 1  # the end sorts before everything
        order = suffix_array(codes)
        self.last = codes[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.levels = []
        rest = self.last
        for bit in reversed(range(int(codes.max()).bit_length())):
            ones = rest >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(codes) - int(ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        self.place = np.where(order % SAMPLED == 0, order, -1)

    def rank(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each code stands in front of each row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = code >> bit & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return row - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase (a row of equally long phrases) and position of every occurrence."""
        phrases = phrases + 1
        known = phrases.max(1, initial=0) < len(self.before) - 1
        phrases = np.where(known[:, None], phrases, 0)
        low, high = np.zeros(len(phrases), np.int64), np.where(known, len(self.last), 0)
        for code in phrases.T[::-1]:
            low, high = (self.before[code] + self.rank(code, x) for x in (low, high))
        size = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), size)
        row = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        at, steps, open_ = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            found = self.place[row] >= 0
            at[open_[found]] = self.place[row[found]] + steps
            open_, row = open_[~found], row[~found]
            row, steps = self.before[self.last[row]] + self.rank(self.last[row], row), steps + 1
        return which, at


class Phrases:
    """Every window of so many words of the benchmark items, as codes of their own vocabulary;
    an item with fewer words is one phrase."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        batch = pa.RecordBatch.from_pydict({"text": pa.array([x[1] for x in items], pa.string())})
        sequences = []
        for _, data, bounds in blocks(batch, "text"):
            data = lower_ascii(data)
            starts, ends, first = words(data, bounds, PUNCTUATION)
            h = Hasher(data)(starts, ends)
            sequences += [h[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        self.vocabulary = np.unique(np.concatenate([*sequences, np.zeros(0, np.uint64)]))
        owners: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for (item, _), h in zip(items, sequences, strict=True):
            codes = np.searchsorted(self.vocabulary, h) + 1
            n = min(size, len(h))
            for at in range(len(h) - n + 1 if n else 0):
                owners[n][codes[at : at + n].tobytes()].add(item)
        self.by_length = {n: (np.stack([np.frombuffer(x, np.int64) for x in found]), [sorted(i for i in x if i is not None) for x in found.values()]) for n, found in owners.items()}

    def codes(self, h: np.ndarray) -> np.ndarray:
        """From 1 up for words of the vocabulary, 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(h), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, h), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == h, at + 1, 0)

    def search(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[set]]:
        """Which words are inside an occurrence, and the items that occur in each text."""
        texts = len(first) - 1
        hit, items = np.zeros(len(codes) + 1, np.int64), [set() for _ in range(texts)]
        # Stretches of known words that are long enough for the shortest phrase, with a 0 after each.
        text = np.repeat(np.arange(texts), np.diff(first))
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | ((codes[1:] == 0) != (codes[:-1] == 0))])) if len(codes) else np.zeros(0, np.int64)
        size = np.diff(np.append(cut, len(codes)))
        long = (size >= min(self.by_length, default=1)) & (codes[cut] > 0)
        if not self.by_length or not long.any():
            return hit[:-1] > 0, items
        cut, size = cut[long], size[long] + 1
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(cut, size)
        kept = np.append(codes, 0)[place]
        kept[np.cumsum(size) - 1] = 0
        index = FmIndex(kept)
        for n, (phrases, owners) in self.by_length.items():
            which, at = index.find(phrases)
            np.add.at(hit, place[at], 1)
            np.add.at(hit, place[at] + n, -1)
            for phrase, doc in np.unique(np.stack([which, text[place[at]]], 1), axis=0).tolist():
                items[doc].update(owners[phrase])
        return np.cumsum(hit[:-1]) > 0, items


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add what these phrases hit to the columns `spans` and `items`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_words", "spans", "items"]
        for batch in batches:
            counts, codes = [], []
            for _, data, bounds in blocks(batch, "text"):
                data = lower_ascii(data)
                starts, ends, first = words(data, bounds, PUNCTUATION)
                counts.append(np.diff(first))
                codes.append(phrases.codes(Hasher(data)(starts, ends)))
            if not counts:
                continue
            first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            hit, items = phrases.search(np.concatenate(codes), first)
            earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
            spans, found = [], []
            for (own, ids), new, a, b in zip(earlier, items, first[:-1], first[1:], strict=True):
                if new or hit[a:b].any():
                    inside = np.concatenate([[False], hit[a:b], [False]])
                    for x in own:
                        inside[x["start"] + 1 : x["end"] + 1] = True
                    edge = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()
                    own, ids = [{"start": x, "end": y} for x, y in edge], sorted({*ids, *new})
                spans.append(own)
                found.append(ids)
            kept = [x for x in batch.schema.names if x not in names]
            columns = [pa.array(np.diff(first)), pa.array(spans, batch.schema.field("spans").type), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), *columns], [*kept, *names])

    return docs.mapInArrow(run, docs.schema)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """`docs` with `n_words`, the merged `spans` of words that repeat `size` words of a
    benchmark item (or a whole shorter item), and the ids of those `items`.

    Words are digits, letters and non-ASCII characters; A-Z count as lower case.  A null text
    has no words, nor has a null item.  Occurrences of an item without an id count as spans
    only.  Columns of `docs` with these three names are replaced.  The benchmark is read in groups of
    ITEMS_AT_ONCE, and the result is written after each, so what a task holds does not grow with it.
    """
    found = docs.drop("n_words", "spans", "items").withColumns({"n_words": F.lit(0).cast("long"), "spans": F.expr("cast(array() as array<struct<start:long,end:long>>)"), "items": F.expr("cast(array() as array<long>)")})
    group: list[tuple[int, str]] = []
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if len(group) == ITEMS_AT_ONCE:
            found, group = materialize(_search(found, Phrases(group, size)), "searched"), []
        group.append((row[0], row[1]))
    return _search(found, Phrases(group, size))


def contaminated() -> F.Column:
    """Whether at least a twentieth of a text's words are inside benchmark passages."""
    hit = n_hit()
    return (hit > 0) & (20 * hit >= F.col("n_words"))


def n_hit() -> F.Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def benchmark_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether that makes it unfit for training."""
    found = find_benchmark(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), contaminated().alias("contaminated"))
