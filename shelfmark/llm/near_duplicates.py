"""Groups of documents that share most of their word shingles.

Candidates come from fast similarity sketches.  In each of a series of rounds, all shingles of a
document are thrown into the coordinates of its sketch, and a coordinate keeps the smallest hash of
the first round that reached it; rounds after the last coordinate fill one coordinate each, so
every sketch is full, and most documents need two or three rounds.  Documents whose sketches
agree in a band of coordinates are candidates; their full sets of shingles then decide.

Documents with equal sets are one node from the start, so a text that makes up a large part of
the corpus is compared once.

Candidates are chained into clusters, and a cluster that fits in one task is compared there.  A
larger one, such as pages of one template, is first split by its rarest shingles: similar sets must
share one of them, while pages that have only the template in common do not.  What is still too
large is mostly one text in many versions; its members are compared with one of them, and
only those unlike it with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.components import connected_components
from shelfmark.llm.text import SPACES, Hasher, blocks, lower_ascii, mix, within, words
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
#: With 32 bands of 6, a pair at a similarity of 0.85 is missed once in four million times, one at 0.8 once in 20,000.
BANDS, BAND_SIZE = 32, 6
#: Candidates that one task compares with each other; a long document counts as one for each WEIGHT shingles.
BLOCK_DOCS = 4000
WEIGHT = 500
#: Hashes that tell which documents have candidates.
SLOTS = 1 << 22


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order; fewer words than a shingle has make one."""
    data = lower_ascii(data)
    starts, ends, first = words(data, bounds, SPACES)
    hashes = Hasher(Hasher(data)(starts, ends))
    rolling = hashes.rolling(size)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            yield np.unique(rolling[a : b - size + 1])
        else:
            yield hashes(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray, size: int = BANDS * BAND_SIZE) -> np.ndarray:
    """A value for each coordinate; two sets agree in each with the probability of their similarity."""
    values = np.full(size, np.iinfo(np.uint64).max)
    at, together = 0, max(2, 2048 // len(shingles))
    while at < 2 * size and values.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(at, min(at + together, 2 * size), dtype=np.uint64)[:, None]
        h = mix(shingles[None, :] ^ mix(rounds + np.uint64(1)))
        where = np.where(rounds < size, h % np.uint64(size), rounds % np.uint64(size)).ravel().astype(np.int64)
        h = (rounds << np.uint64(52) | h >> np.uint64(12)).ravel()
        order = np.argsort(h)[::-1]  # of several writes to a coordinate the last stays
        new = np.full(size, np.iinfo(np.uint64).max)
        new[where[order]] = h[order]
        values = np.minimum(values, new)
        at += together
    return values


def _sketched(docs: DataFrame) -> DataFrame:
    """`doc`, `n_shingles`, `node` (a hash of the set) and the hashes of its `bands`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                sets = list(shingle_sets(data, bounds))
                bands = [Hasher(sketch(s)).rolling(BAND_SIZE)[::BAND_SIZE] + np.arange(BANDS, dtype=np.uint64) if len(s) else np.zeros(0, np.uint64) for s in sets]
                nodes = np.array([node_of(s) for s in sets], np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes), pa.array([b.view(np.int64) for b in bands], pa.list_(pa.int64()))], ["doc", "n_shingles", "node", "bands"])

    return docs.mapInArrow(run, "doc long, n_shingles long, node long, bands array<long>")


def node_of(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets, enough of them to connect all that are linked."""
    size = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner = owner[order]
    values, start, count = np.unique(values[order], return_index=True, return_counts=True)
    root, out = list(range(len(sets))), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, own in enumerate(sets):
        at = np.searchsorted(values, own)
        n = count[at]
        shared = np.bincount(owner[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[at], n)], minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= percent * (size + size[i] - shared)).tolist():
            if (a := find(i)) != (b := find(j)):
                root[a] = b
                out.append((i, j))
    return out


def _chained(keyed: DataFrame) -> DataFrame:
    """`node` and `component` of all nodes that common values of `key` link, directly or not."""
    shared = keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most").select("key", "b")
    return connected_components(keyed.join(shared, "key").select(F.col("node").alias("a"), "b"))


def _sized(members: DataFrame) -> DataFrame:
    """Add how many `blocks` of bounded size each component makes, and the `block` of each member."""
    size = members.groupBy("component").agg(F.ceil(F.sum("weight") / BLOCK_DOCS).cast("int").alias("blocks"))
    return members.join(size, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def _sets_of(group: pa.Table) -> dict[int, np.ndarray]:
    found: dict[int, np.ndarray] = {}
    for batch in group.to_batches():
        for part, data, bounds in blocks(batch, "text"):
            # Rows that share an id but not a text are told apart by their set.
            found |= {n: s for n, s in zip(part.column("node").to_pylist(), shingle_sets(data, bounds), strict=True) if node_of(s) == n}
    return found


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """`docs` joined with their `members` by `doc`.

    Most texts have no candidate.  They are left out before texts are dealt to tasks, by a broadcast of
    hashes that has a fixed greatest size; the join drops those that pass by chance.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(SLOTS)).alias("slot")
    wanted = F.broadcast(members.select(slot).distinct())
    return docs.select("*", slot).join(wanted, "slot", "left_semi").drop("slot").join(members, "doc")


def _split_by_rare_shingles(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """`node` and new `component` of the members that share one of their rarest shingles with another.

    Sets of which `percent` in a hundred are common cannot differ in all of the first shingles of any
    fixed order, if these are one more than the rest that may differ.  Rare ones come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                sets = list(shingle_sets(data, bounds))
                size = np.array([len(s) if node_of(s) == n else 0 for s, n in zip(sets, part.column("node").to_pylist(), strict=True)])
                repeat = lambda x: pa.array(np.repeat(x, size))
                shingles = np.concatenate([np.zeros(0, np.uint64), *(s for s, n in zip(sets, size, strict=True) if n)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([repeat(part.column("node").to_numpy()), repeat(part.column("component").to_numpy()), repeat(size), pa.array(shingles)], ["node", "component", "size", "shingle"])

    rows = _texts_of(docs, members.select("doc", "node", "component")).select("node", "component", "text")
    rows = materialize(rows.mapInArrow(run, "node long, component long, size long, shingle long"), "shingles")
    # Written first, so that Spark can split the join where a shingle stands in very many documents.
    common = materialize(rows.groupBy("component", "shingle").agg(F.count("*").alias("n")).where("n > 1"), "common_shingles")
    rarest = Window.partitionBy("node").orderBy(F.coalesce("n", F.lit(1)), "shingle")
    first = rows.join(common, ["component", "shingle"], "left").withColumn("rank", F.dense_rank().over(rarest))
    first = first.where(F.col("n").isNotNull() & (F.col("rank") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1))
    return _chained(materialize(first.select("node", F.xxhash64("component", "shingle").alias("key")), "rare_shingles"))


def _like_the_first(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links `a`, `b` between the smallest node `b` of each component and all members that are similar to it."""

    def compare(group: pa.Table) -> pa.Table:
        found, first = _sets_of(group), group.column("component")[0].as_py()
        own = found.pop(first, np.zeros(0, np.uint64))
        shared = {n: len(np.intersect1d(own, s, assume_unique=True)) for n, s in found.items()}
        near = [n for n, s in found.items() if 100 * shared[n] >= percent * (len(own) + len(s) - shared[n])]
        return pa.table({"a": pa.array(near, pa.int64()), "b": pa.array([first] * len(near), pa.int64())})

    columns = ["doc", "node", "component", "block"]
    first = members.where("node = component").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = members.where("node != component").select(columns).unionByName(first.select(columns))
    return _texts_of(docs, rows).groupBy("component", "block").applyInArrow(compare, "a long, b long")


def _pairs_of_blocks(members: DataFrame, settled: DataFrame) -> DataFrame:
    """Bring each block of members that are not yet `settled` (`node`) together with every block of its component."""
    members = members.drop("blocks", "block").join(settled.withColumn("known", F.lit(1)), "node", "left").withColumn("known", F.coalesce("known", F.lit(0)))
    count = lambda known: F.ceil(F.sum(F.when(F.col("known") == known, F.col("weight")).otherwise(0)) / BLOCK_DOCS).cast("int")
    members = members.join(members.groupBy("component").agg(count(0).alias("open"), count(1).alias("closed")), "component").where("open > 0")
    own = F.when(F.col("known") == 0, F.pmod(F.xxhash64("node"), "open")).otherwise(F.col("open") + F.pmod(F.xxhash64("node"), "closed"))
    last = F.when(F.col("known") == 0, F.col("open") + F.col("closed")).otherwise(F.col("open")) - 1
    members = members.withColumn("own", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return members.select("doc", "node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _verified_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links `a`, `b` that connect all members (`doc`, `node`, `weight`, `component`) with similar sets."""

    def verify(group: pa.Table) -> pa.Table:
        found = _sets_of(group)
        names = list(found)
        pairs = links(list(found.values()), percent) if len(names) > 1 else []
        return pa.table({"a": pa.array([names[i] for i, _ in pairs], pa.int64()), "b": pa.array([names[j] for _, j in pairs], pa.int64())})

    whole = lambda x: x.where("blocks = 1").select("doc", "node", "component", F.lit(0).alias("low"), F.lit(0).alias("high"))
    members = materialize(_sized(members), "members")
    together, found = whole(members), None
    large = members.where("blocks > 1")
    if not large.isEmpty():
        parts = _split_by_rare_shingles(docs, large, percent)
        parts = materialize(_sized(large.select("doc", "node", "weight").join(parts, "node")), "members")
        together, large = together.unionByName(whole(parts)), parts.where("blocks > 1")
        if not large.isEmpty():
            found = materialize(_like_the_first(docs, large, percent), "links")
            settled = found.select(F.col("a").alias("node")).unionByName(large.where("node = component").select("node"))
            together = together.unionByName(_pairs_of_blocks(large, settled))
    linked = _texts_of(docs, together).groupBy("component", "low", "high").applyInArrow(verify, "a long, b long")
    return linked.unionByName(found) if found else linked


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs` (`doc_id`, `text`).

    Two documents are linked if they share at least `percent` in a hundred of their distinct shingles of
    five words, set apart by white space, with A-Z as lower case.  `component_id` is the smallest id
    that links lead to.  A text without words, or null, is linked with nothing; a null id counts as
    smaller than all others.  Of each component the rows with the smallest id are `kept`.
    """
    least = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc"), "text")
    sketched = materialize(_sketched(docs), "sketches")
    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(F.min("doc").alias("doc"), F.greatest(F.lit(1.0), F.max("n_shingles") / WEIGHT).alias("weight"))
    clusters = _chained(sketched.where("n_shingles > 0").select("node", F.explode("bands").alias("key")).distinct())
    linked = _verified_links(docs, nodes.join(clusters, "node"), percent)
    components = connected_components(linked)
    named = components.join(nodes, "node").groupBy("component").agg(F.min("doc").alias("least"))
    nodes = nodes.join(components.join(named, "component").select("node", "least"), "node", "left").select("node", F.coalesce("least", "doc").alias("component_id"))
    real = lambda x: F.when(x != least, x)
    found = sketched.select("doc", "n_shingles", "node").join(nodes, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc"))
    return found.select(real(F.col("doc")).alias("doc_id"), "n_shingles", real(F.col("component_id")).alias("component_id"), (F.col("doc") == F.col("component_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, at 85 in a hundred shared shingles."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]), percent=85)
