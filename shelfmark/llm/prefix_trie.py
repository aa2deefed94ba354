"""Conversations that begin alike, as a trie: what they share, and what it would save to process it once.

A node is a sequence of turns with which at least one conversation begins.  It is built by
halving: conversations are cut at half their longest length, and what stands before the cut gets a
name.  The trie above the cut and the forests below it, each rooted at a name, are then cut in the same way,
all in one pass, so the passes needed grow with the logarithm of the longest conversation.
Totals of the forests are added to the trie above them in the same order, from the shortest pieces up.

No step needs the turns of a conversation, or the conversations of a node, in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.ordering import with_position
from shelfmark.operators.joins import lookup
from shelfmark.session import materialize

#: Ids that are joined to one text before they are hashed.
IDS_TOGETHER = 4096


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _half(column: str = "at") -> Column:
    return F.shiftright(F.col(column), 1).alias(column)


def _is(half: int) -> Column:
    return F.col("at").bitwiseAND(F.lit(1)) == half


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All conversations (`conv_id`) as elements `at` 0, 1, ...: first the root, then the turns, with their `item`."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    said = turns.where("conv_id is not null").select("conv_id", "turn", _digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("digest"), words.cast("long").alias("words"))
    said = with_position(said, ["conv_id"], ["turn", "digest"]).select("conv_id", F.col("at") + 1, F.struct("digest", "words"))
    ids = conversations.where("conv_id is not null").select("conv_id").union(turns.where("conv_id is not null").select("conv_id")).distinct()
    root = F.struct(F.unhex(F.lit("")).alias("digest"), F.lit(0).cast("long").alias("words"))
    return materialize(ids.select("conv_id", F.lit(0).cast("long").alias("at"), root.alias("item")).union(said), "sequences")


def _named_prefixes(sequences: DataFrame) -> DataFrame:
    """A row for each element: the `name` of the sequence that ends there, equal for equal sequences,
    with the `words` of the element and the `length` of its conversation."""
    longest = (sequences.agg(F.max("at")).first()[0] or 0) + 1
    pieces = [sequences.withColumn("length", F.lit(1).cast("long"))]
    for _ in range(longest.bit_length()):
        halves = pieces[-1].groupBy("conv_id", _half()).agg(*(F.max(F.when(_is(i), F.col("item"))).alias(x) for i, x in enumerate(("left", "right"))), F.sum("length").alias("length"))
        # Only a whole piece has an item; nothing follows a piece that is not whole.
        item = F.when(F.col("left.digest").isNotNull() & F.col("right.digest").isNotNull(), F.struct(_digest(F.col("left.digest"), F.col("right.digest")).alias("digest"), F.col("right.words").alias("words")))
        pieces.append(materialize(halves.select("conv_id", "at", item.alias("item"), "left", "length"), "pieces"))
    above = pieces[-1].select("conv_id", "at", "left", "length", F.unhex(F.lit("")).alias("root"))
    cuts = []
    for level in range(len(pieces) - 1, 0, -1):
        above = materialize(above.withColumn("name", _digest(F.col("root"), F.col("left.digest"))), "cuts")
        last = F.shiftleft(F.col("at"), level) + (1 << (level - 1)) - 1
        cuts.append(above.where("name is not null").select("conv_id", last.alias("at"), "name", "left.words", "length"))
        if level > 1:
            upper = F.struct((F.col("at") * 2).alias("at"), "root")
            lower = F.struct((F.col("at") * 2 + 1).alias("at"), F.col("name").alias("root"))
            both = above.select("conv_id", "length", F.explode(F.array(upper, lower)).alias("half")).select("conv_id", "length", "half.*")
            above = both.join(pieces[level - 1].select("conv_id", "at", "left"), ["conv_id", "at"])
    out = cuts[0]
    for cut in cuts[1:]:
        out = out.unionByName(cut)
    return materialize(out, "prefixes")


def _with_rest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """`rows` (`conv_id`, `at`) with each of these columns summed from there to the end of the conversation."""
    levels = [rows]
    longest = (rows.agg(F.max("at")).first()[0] or 0) + 1
    for _ in range(longest.bit_length()):
        sums = (x for c in columns for x in (F.sum(c).alias(c), F.sum(F.when(_is(1), F.col(c)).otherwise(0)).alias(f"_lower_{c}")))
        levels.append(materialize(levels[-1].groupBy("conv_id", _half()).agg(*sums), "piece_totals"))
    after = levels[-1].withColumns({f"_after_{c}": F.lit(0).cast("long") for c in columns})
    for level in levels[-2::-1]:
        above = after.select("conv_id", F.col("at").alias("_piece"), *(f"{x}{c}" for c in columns for x in ("_after_", "_lower_")))
        below = level.drop(*(f"_lower_{c}" for c in columns)) if level is rows else level.withColumnsRenamed({f"_lower_{c}": f"_own_{c}" for c in columns})
        joined = below.withColumn("_piece", F.shiftright("at", 1)).join(above, ["conv_id", "_piece"])
        joined = joined.withColumns({f"_after_{c}": F.col(f"_after_{c}") + F.when(_is(0), F.col(f"_lower_{c}")).otherwise(0) for c in columns})
        after = joined.drop("_piece", *(f"_lower_{c}" for c in columns)).withColumnsRenamed({f"_own_{c}": f"_lower_{c}" for c in columns})
    return after.withColumns({c: F.col(c) + F.col(f"_after_{c}") for c in columns}).drop(*(f"_after_{c}" for c in columns))


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for the texts of each node, which follow each other."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, depth, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if (own, depth) == node:
                state.update(b"," + text.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (own, depth), hashlib.sha256(text.encode())
        yield _hashes(done)
    yield _hashes([(*node, state.hexdigest())] if node else [])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"own": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def _ends(members: DataFrame) -> DataFrame:
    """The hash of the ids of all conversations that end at a node, ascending and joined by commas.
    A hash reads its input in order, so the ids of one node, already joined, pass through one task."""
    ends = with_position(members.where("at = length - 1").select("own", F.col("at").alias("depth"), "conv_id"), ["own", "depth"], ["conv_id"])
    texts = ends.groupBy("own", "depth", F.floor(F.col("at") / IDS_TOGETHER).alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    in_order = texts.repartition("own", "depth").sortWithinPartitions("own", "depth", "part")
    return in_order.select("own", "depth", "ids").mapInArrow(_hash_in_order, "own long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    `conversations` (`conv_id`) adds those that have no turns; the root, at depth 0, has all of them.
    Turns are ordered by `turn`, null first, and by content where numbers repeat; repeated rows are
    turns of their own.  A null role or text is empty.  Rows without a `conv_id` belong to no
    conversation and are left out.  Other columns are ignored.  For each node:

    `conv_id`, the smallest conversation that begins with it, and `depth`, its number of turns, which
    identify it; `parent_conv_id`; `n_convs`, how many begin with it; `n_children`; `n_leaves`, the nodes
    without children in its subtree, itself included; `saved_tokens`, the words in the last turns of all nodes there for each
    conversation but one; `ends_sha256`, the hash of the ids of conversations that end at it.
    """
    prefixes = _named_prefixes(_sequences(turns, conversations))
    nodes = prefixes.groupBy("name").agg(F.min("conv_id").alias("own"), F.max("length").alias("deepest"))
    members = lookup(prefixes, materialize(nodes, "trie_nodes").withColumnRenamed("name", "_name"), "name", "_name", ["own", "deepest"])
    first = F.col("conv_id") == F.col("own")
    ends = F.col("at") == F.col("deepest") - 1
    members = members.select("conv_id", "at", "own", "length", F.when(first, 0).otherwise(F.col("words")).alias("saved_tokens"), F.when(first & ends, 1).otherwise(0).cast("long").alias("n_leaves"))
    members = materialize(members, "trie_members")

    totals = _with_rest(members.select("conv_id", "at", "own", "saved_tokens", "n_leaves"), ["saved_tokens", "n_leaves"])
    totals = totals.groupBy("own", F.col("at").alias("depth")).agg(F.count("*").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    up = members.select("conv_id", (F.col("at") + 1).alias("at"), F.col("own").alias("parent_conv_id"))
    parents = materialize(members.where("conv_id = own and at > 0").select("conv_id", "at").join(up, ["conv_id", "at"]), "trie_parents")
    children = parents.groupBy(F.col("parent_conv_id").alias("own"), (F.col("at") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    parents = parents.select(F.col("conv_id").alias("own"), F.col("at").alias("depth"), "parent_conv_id")
    trie = totals.join(parents, ["own", "depth"], "left").join(children, ["own", "depth"], "left").join(_ends(members), ["own", "depth"], "left")
    return trie.select(
        F.col("own").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
