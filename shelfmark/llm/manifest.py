"""A manifest of a document table: one hash that stands for all of it, and proofs for single documents.

Every document has a hash, its leaf.  The leaves of a source, in the order of their ids, are hashed
in runs of 16, the results again in runs of 16, and so on up to one hash for the source; the hashes
of the sources lead to one root in the same way.  A row of the manifest holds the runs from 16
neighbouring documents up to the root, so these can be checked without any other document.

A parent's hash is taken over its children one after the other.  While a run is in use, the state of
that hash before each child is kept as a copy.  To see what root a changed child leads to, its
parent resumes from the copy and reads only the new child and those to its right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.ordering import with_position
from shelfmark.session import materialize

RUN = 16
#: Characters of a hash as text.
_WIDE = 64


def leaf(*columns: Column) -> Column:
    """The hash of a row: of each value its length in bytes, a colon and its text, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@dataclass(frozen=True)
class Manifest:
    """`root`, the hash of the whole table (none if it is empty), and `runs`: one row for up to 16
    neighbouring documents with these `members` (`at`, `doc_id`, `leaf`, `received`), `subroot`, the hash
    of their source, and `path`: for each level from the leaves to the root the joined hashes of
    the run and the place in it, which for the lowest run is null and each member's own."""

    root: str | None
    runs: DataFrame


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The runs of each level, lowest first: `tree`, `at`, the joined hashes `run` and their `digest`.
    A tree ends where its first run has one member, which is `alone`: its hash is that of the tree."""
    levels = []
    largest = nodes.agg(F.max("at")).first()[0]
    while largest is not None:
        hashes = F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"]
        runs = nodes.groupBy("tree", F.floor(F.col("at") / RUN).alias("at")).agg(F.array_join(hashes, "").alias("run"))
        runs = runs.withColumn("alone", (F.col("at") == 0) & (F.length("run") == _WIDE))
        levels.append(materialize(runs.withColumn("digest", F.when(F.col("alone"), F.col("run")).otherwise(F.sha2("run", 256))), "manifest_runs"))
        nodes = levels[-1].where("not alone").select("tree", "at", "digest")
        largest = largest // RUN if largest else None
    return levels


def _placed(path: Column, at: Column) -> Column:
    """The path of one member, given that of its run."""
    return F.transform(path, lambda x: F.struct(F.coalesce(x["slot"], (at % RUN).cast("int")).alias("slot"), x["run"].alias("run")))


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """`tree`, `at`, `subroot` and `path` of the lowest runs, given `subroot` and `path` of each tree.
    Every run takes the path of its parent and adds itself, so no join has more than 16 rows for a key."""
    tops = tops.select(F.col("tree").alias("_tree"), "subroot", "path")
    above = None
    for runs in reversed(levels):
        paths = runs.where("alone").join(tops, F.col("tree") == F.col("_tree")).select("tree", "at", "subroot", "path")
        if above is not None:
            above = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "subroot", "path")
            inner = runs.where("not alone").join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / RUN) == F.col("_at")))
            own = F.array(F.struct(F.lit(None).cast("int").alias("slot"), "run"))
            paths = paths.unionByName(inner.select("tree", "at", "subroot", F.concat(own, _placed(F.col("path"), F.col("at"))).alias("path")))
        above = paths
    return above


def seal(docs: DataFrame) -> Manifest:
    """The manifest of `docs`: `doc_id`, `source`, `leaf` and `received`, the leaf of a copy to be checked.

    Sources are ordered by their bytes, with null as the first one, and documents by id, null first.
    Rows with the same id follow by leaf; repeated rows are leaves of their own.  Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    docs = materialize(with_position(docs.select(tree.alias("tree"), "doc_id", "leaf", "received"), ["tree"], ["doc_id", "leaf"]), "manifest_leaves")
    levels = _climb(docs.select("tree", "at", F.col("leaf").alias("digest")))
    if not levels:
        runs = "members array<struct<at:long,doc_id:long,leaf:string,received:string>>, subroot string, path array<struct<slot:int,run:string>>"
        return Manifest(None, docs.sparkSession.createDataFrame([], runs))
    subroots = reduce(DataFrame.unionByName, (runs.where("alone") for runs in levels)).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("digest").alias("subroot"))
    subroots = materialize(with_position(subroots, ["tree"], ["source"]), "manifest_sources")

    upper = _climb(subroots.select("tree", "at", F.col("subroot").alias("digest")))
    root = upper[-1].first()["digest"]
    start = upper[-1].select("tree", F.lit(root).alias("subroot"), F.expr("cast(array() as array<struct<slot:int,run:string>>)").alias("path"))
    sources = subroots.join(_paths(upper, start).select(F.col("at").alias("_at"), "path"), F.floor(F.col("at") / RUN) == F.col("_at"))
    sources = materialize(sources.select(F.col("source").alias("tree"), "subroot", _placed(F.col("path"), F.col("at")).alias("path")), "manifest_sources")

    paths = _paths(levels, sources).select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "subroot", "path")
    members = docs.groupBy("tree", F.floor(F.col("at") / RUN).alias("run")).agg(F.array_sort(F.collect_list(F.struct("at", "doc_id", "leaf", "received"))).alias("members"))
    return Manifest(root, members.join(paths, (F.col("tree") == F.col("_tree")) & (F.col("run") == F.col("_at"))).select("members", "subroot", "path"))


@lru_cache(maxsize=256)
def _states(run: str) -> list[tuple]:
    """For each child of a run: the state of the parent's hash before it, and the children to its right."""
    state, kept = hashlib.sha256(), []
    data = run.encode()
    for at in range(0, len(data), _WIDE):
        kept.append((state.copy(), data[at + _WIDE :]))
        state.update(data[at : at + _WIDE])
    return kept


def fold(digest: str, path: list[tuple[int, str]]) -> str:
    """The root that a leaf leads to, with the other hashes on its path as they were sealed."""
    for slot, run in path:
        before, right = _states(run)[slot]
        state = before.copy()
        state.update(digest.encode())
        state.update(right)
        digest = state.hexdigest()
    return digest


def verify(manifest: Manifest) -> DataFrame:
    """For every document whether its received copy leads to the root.

    `doc_id`, `leaf`, `subroot`, `root`, `proof_sha256` (the hash of the other hashes on the path, from the leaf
    upwards), `folded_root`, the root that the received copy leads to, and `verified`: these roots are equal.
    """
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    sealed = manifest.root

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run in batch.to_pylist():
                for member in run["members"]:
                    path = [(member["at"] % RUN if x["slot"] is None else x["slot"], x["run"]) for x in run["path"]]
                    others = "".join(hashes[: slot * _WIDE] + hashes[(slot + 1) * _WIDE :] for slot, hashes in path)
                    root = fold(member["received"], path)
                    rows.append((member["doc_id"], member["leaf"], run["subroot"], sealed, hashlib.sha256(others.encode()).hexdigest(), root, root == sealed))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=[x.split()[0] for x in schema.split(", ")])

    return manifest.runs.mapInArrow(check, schema)
