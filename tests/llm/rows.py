"""Small made-up documents with the odd rows that real tables have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, score string, spans int, kept string, n_words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


def documents(seed: int = 0, count: int = 40) -> list[tuple[int | None, str | None]]:
    """Random texts, edited and exact copies, shared passages, periodic and long texts, repeated rows, nulls."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = [(i, sentence(rng, rng.randint(1, 90))) for i in range(count)]
    passage, base = sentence(rng, 60), sentence(rng, 120)
    rows += [(100 + i, f"{sentence(rng, 9)} {passage}\n{sentence(rng, 7)}") for i in range(6)]
    for i in range(12):
        words = base.split(" ")
        for at in rng.sample(range(120), i // 2):
            words[at] = "Edit"
        rows.append((200 + i, " ".join(words)))
    rows += [(300, "ab " * 400), (301, "x" * 700), (302, None), (303, ""), (304, " \n\t "), (305, "one"), (306, "ONE"), (307, sentence(rng, 5000))]
    return rows


def table(spark, rows):
    """The documents with further columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "own", 7, "own", "own") for i, t in rows], SCHEMA).repartition(3)
