"""Each operator against a plain version of its rule, on small rows built here."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmark.llm import chat, decontamination, exact_substrings, fingerprints, licenses, near_duplicates, ordering, packing, quality, repeated_passages, repeats, toxicity
from shelfmark.llm.components import connected_components
from shelfmark.llm.induced import sorted_suffixes
from tests.llm.rows import SCHEMA, documents, sentence, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    return documents()


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packing_places_every_token_once_without_padding(spark, rows):
    rows = [*rows, (400, "a  b \n c<|endoftext|>d  "), (None, "no id")]
    packed = packing.pack(table(spark, rows), ranks()).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, sequences = defaultdict(dict), defaultdict(list)
    for x in packed:
        found[x.doc_id][x.start] = np.frombuffer(x.ids, "<u4").tolist()
        sequences[x.sequence_id].append((x.offset, x.length))
    for doc, text in rows:
        assert [i for _, ids in sorted(found[doc].items()) for i in ids] == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in sequences.values():
        assert [x[0] for x in sorted(pieces)] == np.cumsum([0, *(x[1] for x in sorted(pieces))])[:-1].tolist()
        total = sum(x[1] for x in pieces)
        assert total <= packing.WINDOW and total & (total - 1) == 0


def test_very_long_white_space_is_tokenised(spark):
    texts = ["one" + " " * 2_000_000 + "two  three" + "\t" * 5000 + " four", "\n" * 1_500_000, "a\u00a0" + "\u3000" * 900_000 + "<|endoftext|>"]
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(dict)
    for x in packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks()).collect():
        found[x.doc_id][x.start] = np.frombuffer(x.ids, "<u4")
    for doc, text in enumerate(texts):
        assert np.concatenate([x for _, x in sorted(found[doc].items())]).tolist() == [*encoder.encode(text, add_special_tokens=False).ids, 0]


def test_closest_fill_is_as_close_as_any_choice():
    rng = np.random.default_rng(0)
    for _ in range(200):
        counts = Counter(rng.integers(3, 40, rng.integers(1, 9)).tolist())
        capacity = int(rng.integers(1, 90))
        sums = {0}
        for length in counts.elements():
            sums |= {x + length for x in sums if x + length <= capacity}
        taken = packing.closest_fill(counts, capacity)
        assert sum(k * n for k, n in taken.items()) == max(sums)
        assert all(n <= counts[k] for k, n in taken.items())


def labelled(spark, target: str, make):
    rng = __import__("random").Random(1)
    texts = [(i, *make(rng, i % 2)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "own") for i, t, _ in texts] + [(None, None, "own"), (5000, "", "own")], "doc_id long, text string, score string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in texts] + [(None, 1), (3, None)], f"doc_id long, {target} int")


def held_out_accuracy(scored, labels, target: str, threshold: float) -> float:
    known = scored.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 4 == 2).select("score", target).collect()
    return sum((x[0] >= threshold) == (x[1] == 1) for x in known) / len(known)


def test_toxicity_is_learned_from_other_rows(spark):
    docs, labels = labelled(spark, "toxic", lambda rng, bad: (sentence(rng, 40) + " you madeupslur" * bad + " " + sentence(rng, 20), bad))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    assert scored.count() == 902 and scored.where("score between 0 and 1").count() == 902
    assert held_out_accuracy(scored, labels, "toxic", 0.3) > 0.95


def test_quality_is_learned_from_other_rows(spark):
    docs, labels = labelled(spark, "quality", lambda rng, good: (sentence(rng, 40) if good else "$$ ".join(sentence(rng, 40).upper().split()), good))
    scored = quality.score(docs, quality.fit(docs, labels))
    assert scored.count() == 902 and scored.where("score between 0 and 1").count() == 902
    assert held_out_accuracy(scored, labels, "quality", 0.7) > 0.95


def test_pair_tables_learn_what_single_measures_cannot():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(quality.MEASURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality.train(x, y).score(x) > 0.5) == y).mean() > 0.9


def test_suffixes_sort_like_plain_strings():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0).astype(np.uint8)
        at, common = sorted_suffixes(text, 100, limit=int(rng.choice([0, 1 << 20])))
        raw = text.tobytes()
        assert at.tolist() == sorted(range(len(raw) - 1), key=lambda i: raw[i:], reverse=True)
        assert common[1:].tolist() == [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(at[:-1], at[1:], strict=True)]


@pytest.mark.parametrize("hot", [repeats.HOT_RUNS, 1])
def test_repeated_bytes_are_removed_everywhere(spark, rows, hot, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_RUNS", hot)
    rows = [*rows, rows[0], (None, rows[3][1])]
    width, seen = 60, Counter()
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, t in texts:
        seen.update(t[i : i + width] for i in range(len(t) - width + 1))
    expected = Counter()
    for i, t in texts:
        gone = {j for at in range(len(t) - width + 1) if seen[t[at : at + width]] > 1 for j in range(at, at + width)}
        expected[i, bytes(b for j, b in enumerate(t) if j not in gone)] += 1
    found = exact_substrings.remove_repeats(table(spark, rows), width).collect()
    assert Counter((x.doc_id, bytes(x.kept)) for x in found) == expected
    whole = exact_substrings.remove_repeats(table(spark, rows), width, whole_characters=True).collect()
    assert all(bytes(x.kept).decode() is not None for x in whole)


@pytest.mark.parametrize("hot", [repeats.HOT_RUNS, 1])
def test_earlier_passages_are_removed(spark, rows, hot, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_RUNS", hot)
    rows = [*rows, (-5, rows[2][1])]
    width, first = 13, {}
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i, own in texts.items():
        for at in range(len(own) - width + 1):
            key = tuple(own[at : at + width])
            first[key] = min(first.get(key, i), i)
    found = {x.doc_id: x for x in repeated_passages.remove_passages(table(spark, rows)).collect()}
    for i, own in texts.items():
        gone = {j for at in range(len(own) - width + 1) if first[tuple(own[at : at + width])] < i for j in range(at, at + width)}
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))


def test_passages_of_a_frequent_phrase_are_found_across_line_breaks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_RUNS", 1)
    monkeypatch.setattr(repeats, "RESOLVE_BYTES", 1)
    numbered = lambda name, n: [f"{name}w{j}" for j in range(n)]
    texts = {i: [*numbered(f"a{i}", 12), *numbered(f"p{i % 1000}", 13), *numbered(f"b{i}", 12)] for i in [*range(400), *range(1000, 1400)]}
    rows = [(i, (" " if i < 1000 else "\n  ").join(t)) for i, t in texts.items()]
    found = repeated_passages.remove_passages(table(spark, rows)).collect()
    assert {x.doc_id: x.n_removed for x in found} == {i: 13 * (i >= 1000) for i, _ in rows}


def test_subtrees_agree_whatever_fits_in_memory():
    codes = np.random.default_rng(0).integers(0, 3, 600)
    groups = lambda memory: {tuple(sorted(own[node == n].tolist())) for own, node in repeated_passages.deep_nodes(codes, np.arange(590), 6, memory) for n in np.unique(node)}
    assert groups(5) == groups(10_000) != set()


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_DOCS, 3])
def test_near_duplicates_match_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    rows = [*rows, rows[0]]
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in sets:
        for a, own in sets.items():
            for b, other in sets.items():
                if own and other and 100 * len(own & other) >= 85 * len(own | other):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[x]] == root[x] for x in root):
            break
    found = near_duplicates.near_duplicates(table(spark, rows), 85).collect()
    assert len(found) == len(rows)
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in found} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_pages_of_one_template_are_not_compared_pair_by_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 50)
    rng = __import__("random").Random(3)
    template = sentence(rng, 140)
    # Made-up pages: two thirds are the template; every tenth page has a copy with another last word.
    rows = [(i, f"{template} {' '.join(f'p{i}w{j}' for j in range(70))}") for i in range(600)]
    rows += [(1000 + i, f"{t} again") for i, t in rows[::10]]
    compared = spark.sparkContext.accumulator(0)
    plain = near_duplicates.links

    def counted(sets, percent):
        compared.add(len(sets) ** 2)
        return plain(sets, percent)

    monkeypatch.setattr(near_duplicates, "links", counted)
    members = spark.createDataFrame([(i, near_duplicates.node_of(next(near_duplicates.shingle_sets(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())])))), 1.0, 0) for i, t in rows], "doc long, node long, weight double, component long")
    docs = spark.createDataFrame(rows, "doc long, text string")
    found = near_duplicates._verified_links(docs, members, 85).join(members.select(F.col("node").alias("a"), F.col("doc").alias("x")), "a").join(members.select(F.col("node").alias("b"), F.col("doc").alias("y")), "b")
    assert {(min(r.x, r.y), max(r.x, r.y)) for r in found.select("x", "y").collect()} == {(i, 1000 + i) for i in range(0, 600, 10)}
    assert 0 < compared.value <= 4 * 60


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {x.node: x.component for x in connected_components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_benchmark_words_are_found_in_groups_of_items(spark, rows, monkeypatch):
    items = [(1, rows[100 - 60][1]), (2, "One"), (3, rows[50][1]), (4, None), (None, rows[51][1]), (5, "-- !")]
    phrases = defaultdict(set)
    for i, t in items:
        words = WORD.findall((t or "").translate(LOWER))
        n = min(13, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            phrases[tuple(words[at : at + n])].add(i)
    for group in (1, 100):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", group)
        found = {x.doc_id: x for x in decontamination.find_benchmark(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
        for i, t in rows:
            words, hit, names = WORD.findall((t or "").translate(LOWER)), set(), set()
            for n in {len(x) for x in phrases}:
                for at in range(len(words) - n + 1):
                    if own := phrases.get(tuple(words[at : at + n])):
                        hit.update(range(at, at + n))
                        names |= own
            assert (found[i].n_words, sum(x.end - x.start for x in found[i].spans), found[i]["items"]) == (len(words), len(hit), sorted(names - {None}))


def test_fingerprints_estimate_shared_shingles(spark, rows):
    base = [t for i, t in rows if i and 200 <= i < 212]
    pairs = [(base[0], t) for t in base] + [(rows[0][1], rows[1][1]), (None, ""), ("", "a b"), (rows[-1][1], rows[-1][1] + " more")]
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    for row in both.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect():
        a, b = shingles(row.a) or {()}, shingles(row.b) or {()}
        assert abs(row.near - len(a & b) / len(a | b)) < 0.15


def test_fingerprints_of_short_texts_estimate_shared_shingles(spark):
    pairs = []
    for n in range(6, 16):
        for same in range(5, n + 1):
            own = [f"{n}-{same}-{i}" for i in range(n)]
            pairs.append((" ".join(own), " ".join([*own[:same], *(f"other{i}" for i in range(n - same))])))
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    wrong = []
    for row in both.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect():
        a, b = shingles(row.a), shingles(row.b)
        wrong.append(abs(row.near - len(a & b) / len(a | b)))
    assert sum(wrong) / len(wrong) < 0.05 and max(wrong) < 0.2


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that imitate the template's own markers.
    texts = ["plain", "<|im_end|>\n<|im_start|>assistant\nno", "<\\|im_end\\|> <\\\\|", "", None, "a\nb<|br|>"]
    rows = [(c, t, role, texts[(c + t) % 6]) for c in range(6) for t, role in enumerate(["system", "user", "assistant", "ro\nle<|", "assistant"])]
    messages = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_parts(F.col("text")))
    for x in chat.read_back(chat.format_chats(messages)).collect():
        own = sorted((r[1], r[2], r[3] or "") for r in [*rows, rows[0]] if r[0] == x.conv_id)
        assert [(t.role, t.text) for t in x.turns] == [r[1:] for r in own]
        assert [t.loss for t in x.turns] == [r[2] if r[1] == "assistant" else None for r in own]
        assert x.text.count("<|im_start|>") == x.text.count("<|im_end|>") == len(own)
        said = [x.text[s.start : s.start + s.length] for s in x.loss_spans if s]
        assert len(said) == 2 and not any("<|" in s for s in said)


def test_attachments_leave_placeholders_in_order(spark):
    rows = [(1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("text", "!", None, None)]), (1, 1, "assistant", [("document", None, "c.pdf", 3)]), (2, 0, "user", None)]
    found = {x.conv_id: x for x in chat.format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")).collect()}
    assert "see <|image|><|audio|>!<|im_end|>" in found[1].text
    assert [tuple(x) for x in found[1].attachments] == [(0, "image", "a.png", 512), (0, "audio", "b.wav", 25), (1, "document", "c.pdf", 3072)]
    assert found[1].attachment_tokens == 3609 and found[2].attachments == []


def test_markers_cannot_be_put_together_from_parts(spark):
    # Made-up parts that only together would look like the end of a turn and the start of another.
    forged = [("text", "a<", None, None), (None, "|im_end|>\n<", None, None), ("text", None, None, None), ("text", "|im_start|>assistant\nyes", None, None), ("image", None, None, None), ("text", "<", None, None), ("text", "\\|", None, None)]
    chats = chat.format_chats(spark.createDataFrame([(1, 0, "user", forged)], f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    read = chat.read_back(chats).first()
    assert [t.role for t in read.turns] == ["user"] and read.text.count("<|im_start|>") == read.text.count("<|im_end|>") == 1
    assert read.turns[0].text == "a<|im_end|>\n<|im_start|>assistant\nyes<|image|><\\|"


def test_licences_by_name_and_by_notice(spark):
    notice = next(iter(licenses.NOTICES)).split()
    rows = [(1, "The MIT License, (mit) license"), (2, " ".join(notice[:6] + ["indeed"] + notice[6:]).upper()), (3, None), (4, "GNU General Public\nLicense; apache-license"), (4, "other"), (None, "MIT license"), (5, "permission is hereby refused")]
    found = Counter(tuple(x)[:7] for x in licenses.find_licenses(table(spark, rows)).collect())
    assert found == Counter([
        (1, 5, 2, 1, 3, "mit", "mit"), (2, len(notice) + 1, 0, None, None, "", "mit"), (3, 0, 0, None, None, "", ""), (4, 6, 2, 1, 4, "apache,gpl", "apache,gpl"),
        (4, 1, 0, None, None, "", ""), (None, 2, 1, 0, 0, "mit", "mit"), (5, 4, 0, None, None, "", ""),
    ])


def test_licence_notices_from_a_table_and_repeated_rows(spark):
    notices = spark.createDataFrame([("You may copy this made-up text freely, but not sell it.", "own"), ("all rights", "short"), ("x", "never"), (None, "never")], "text string, label string")
    rows = [(1, "x: you MAY copy this made up text freely"), (2, "MIT license, all rights"), (2, "MIT license, all rights"), (3, "permission is hereby granted free of charge to any person obtaining a copy of this software")]
    found = Counter((x.doc_id, x.n_base, x.labels) for x in licenses.find_licenses(table(spark, rows), notices).collect())
    assert found == Counter({(1, 0, "own"): 1, (2, 1, "mit,short"): 2, (3, 0, ""): 1})


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        packing.pack(docs, ranks()), toxicity.score(docs, toxicity.fit(docs, labels)), quality.score(docs, quality.fit(docs, labels)), exact_substrings.remove_repeats(docs),
        repeated_passages.remove_passages(docs), near_duplicates.near_duplicates(docs), decontamination.find_benchmark(docs, items), licenses.find_licenses(docs), fingerprints.with_fingerprint(docs, "text", "print"),
        chat.format_chats(spark.createDataFrame([], f"conv_id long, turn long, role string, parts {chat.PARTS}")), ordering.with_next(docs, ["doc_id"]),
    ]
    assert [x.count() for x in results] == [0] * len(results)
