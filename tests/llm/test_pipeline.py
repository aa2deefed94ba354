"""What each stage of the corpus pipeline keeps, on small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import sentence

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def table(spark, texts):
    return spark.createDataFrame([(i, "web", None, len(t or ""), t) for i, t in texts], SCHEMA)


def kept(df) -> list:
    assert df.columns == ["doc_id", "source", "lang", "n_chars", "text"]
    return sorted(((x.doc_id, x.text) for x in df.collect()), key=repr)


def test_toxic_documents_go(spark, scratch):
    rng = random.Random(5)
    texts = [(i, sentence(rng, 40) + " you madeupslur" * (i % 3 == 0) + " " + sentence(rng, 20)) for i in range(900)] + [(1000, None), (1001, "")]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = kept(corpus_pipeline.drop_toxic(spark, table(spark, texts), scratch))
    assert left == sorted((x for x in texts if x[0] % 3 or x[0] >= 1000), key=repr)


def test_one_of_each_group_of_near_copies_stays(spark, scratch):
    rng = random.Random(6)
    base, alone = sentence(rng, 100), sentence(rng, 100)
    texts = [(7, base), (3, f"{base} more"), (9, base), (4, alone), (4, alone), (5, None), (6, ""), (8, " ".join(base.split()[:50]))]
    left = kept(corpus_pipeline.drop_near_copies(spark, table(spark, texts), scratch))
    assert left == sorted([(3, f"{base} more"), (4, alone), (5, None), (6, ""), (8, texts[-1][1])], key=repr)


def test_long_strings_that_repeat_are_cut(spark, scratch):
    passage = "é" + "".join(random.Random(7).choices("abcdefgh ", k=250)) + "ü"
    texts = [(1, f"one{passage}two"), (2, f"six{passage}four"), (3, passage[:150]), (4, None)]
    left = kept(corpus_pipeline.cut_repeats(spark, table(spark, texts), scratch))
    assert [(i, t or "") for i, t in left] == [(1, "onetwo"), (2, "sixfour"), (3, passage[:150]), (4, "")]


def test_contaminated_documents_go(spark, scratch):
    rng = random.Random(8)
    item = sentence(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    # Thirteen words of the item are a twentieth of 260 words, but not of 261.
    part, other = " ".join(item.split()[5:18]), [f"word{i}" for i in range(248)]
    texts = [(1, f"{part} {' '.join(other[:247])}"), (2, f"{part} {' '.join(other)}"), (3, " ".join(item.split()[:12])), (4, item.upper().replace("É", "é")), (5, None)]
    left = kept(corpus_pipeline.drop_contaminated(spark, table(spark, texts), scratch))
    assert [i for i, _ in left] == [2, 3, 5]


def test_every_document_is_packed_whole(spark, scratch):
    rng = random.Random(9)
    texts = [(i, sentence(rng, rng.randint(1, 900))) for i in range(30)] + [(40, None), (41, "")]
    encoder = Tokenizer.from_file(f"{corpus_pipeline.os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found = defaultdict(dict)
    for x in corpus_pipeline.pack(spark, table(spark, texts), scratch).collect():
        found[x.doc_id][x.start] = np.frombuffer(x.ids, "<u4").tolist()
    assert {i: [t for _, ids in sorted(p.items()) for t in ids] for i, p in found.items()} == {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}


def test_stages_run_in_their_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_strings", "decontamination", "packing"]
