"""Manifests, conversation tries and URL verdicts against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import manifest, ordering, prefix_trie, url_filter


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_positions_continue_across_ranges(spark):
    rows = [(i % 3 or None, i) for i in range(2000)] + [(7, 1), (7, 1), (7, None)]
    placed = ordering.with_position(spark.createDataFrame(rows, "g int, x int").repartition(5), ["g"], ["x"]).collect()
    found = {}
    for r in placed:
        found.setdefault(r.g, []).append((r["at"], r.x is not None, r.x))
    assert len(placed) == len(rows)
    for own in found.values():
        assert [x[0] for x in sorted(own)] == list(range(len(own))) and sorted(own) == sorted(own, key=lambda x: (x[1], x[2] or 0))


def plain_tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The top hash of a tree, and for each node its place and run on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for k, path in enumerate(paths):
            path.append((at[k] % 16, runs[at[k] // 16]))
            at[k] //= 16
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


def test_manifest_finds_changed_documents(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "é", "", None]), f"text é {i}") for i in range(700)]
    rows += [(9000 + i, f"site {i}", None) for i in range(20)] + [(5, "a", "again"), (5, "a", "again"), (None, "a", "no id"), (None, None, None)]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], "doc_id long, source string, text string, root string, at string").repartition(4)
    changed = F.col("doc_id") % 7 == 0
    docs = docs.withColumn("leaf", manifest.leaf(F.col("doc_id"), F.col("source"), F.col("text")))
    docs = docs.withColumn("received", F.when(changed, manifest.leaf(F.col("doc_id"), F.col("source"), F.lit("changed"))).otherwise(F.col("leaf")))
    sealed = manifest.seal(docs)
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    by_source = {}
    for i, source, text in rows:
        by_source.setdefault(source, []).append((i is not None, i or 0, sha(field(i), field(source), field(text)), i, source))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[2] for x in sorted(by_source[s], key=lambda x: x[:3])]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    assert sealed.root == root
    expected = []
    for source, above in zip(order, upper, strict=True):
        for (_, _, own, i, _), path in zip(sorted(by_source[source], key=lambda x: x[:3]), trees[source][1], strict=True):
            path = path + above
            digest = sha(field(i), field(source), field("changed")) if i is not None and i % 7 == 0 else own
            for slot, run in path:
                digest = sha(*run[:slot], digest, *run[slot + 1 :])
            others = sha(*(x for slot, run in path for k, x in enumerate(run) if k != slot))
            expected.append((i, own, trees[source][0], root, others, digest, digest == root))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in manifest.verify(sealed).collect())
    assert {r[-1] for r in expected} == {True, False}


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node], saved[node], sha(ends)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("together", [prefix_trie.IDS_TOGETHER, 3])
def test_trie_of_conversations(spark, together, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", together)
    rng = random.Random(5)
    texts = ["", "a b", "a  b\n", "x\u00a0y z", "c d e"]
    conversations = {c: tuple((rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 9]))) for c in range(-3, 90)}
    conversations |= {500 + i: (("user", "a b"),) * 2 for i in range(40)} | {800: (("bot", "long"),) * 70, 801: (("bot", "long"),) * 64}
    rows = [(c, i or None, role or None, text or None, "own") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "own")], "conv_id long, turn int, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids).collect()
    assert sorted(map(tuple, found), key=repr) == plain_trie(conversations)


def test_url_verdicts_follow_rules_and_similar_pages(spark):
    odd = [None, "", "no scheme/org/", "x://", "http://ORG", "http://a.Example.org?x=/es/", "http://example.org/es/1#/de/", "http://notexample.org/es/1",
           "http://a.com/fr/\n1", "ftp://b.example.org/en/17", "http://b.example.org/en/27", "http://c.com/" + "long/" * 3000, "http://d.com/*|a/b://c"]
    rows = [(i, u) for i, u in enumerate(odd)] + [(6, odd[6]), (None, odd[6])]
    rows += [(100 + i, f"http://x{i % 3}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(300)] + [(1000 + i, f"http://new.net/{'de' if i % 2 else 'fr'}/{i}") for i in range(60)]
    pages = spark.createDataFrame([(*r, "own", "own") for r in rows], "page_id long, url string, host string, verdict string").repartition(3)
    found = url_filter.judge(pages).collect()
    assert len(found) == len(rows)
    urls = dict(rows)
    for r in found:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host) :]).group()
        fits = [x for x in url_filter.RULES if f".{host.lower()}".endswith(f".{x[0]}") and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=(None, "", r.verdict))
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, best[0] and best[0] + best[1], best[2])
    similar = {(r.template, r.verdict) for r in found if r.host == "new.net"}
    assert {v for t, v in similar} == {"allow", "block"}
    assert all((r.verdict == "block") == r.path.startswith("/de/") for r in found if r.host == "new.net")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, leaf string, received string")
    assert manifest.seal(docs).root is None and manifest.verify(manifest.seal(docs)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns, turns.select("conv_id")).count() == 0
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
