"""Licence notices in documents, found by voting on diagonals.

Every pair of neighbouring words of a document is joined to the places where a notice has the
same pair, and confirmed on the words that follow there.  A notice that was copied matches at
many places with the same offset between document and notice, its diagonal.  Votes are counted
per diagonal, neighbouring diagonals (a word added or left out) are merged, and a span is a
finding if enough of the notice is covered.

All of it is Spark SQL functions.  The notices are a table; while it is small, every task gets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators.joins import small_side
from shelfmark.sources.tables import read_table

#: Names of licences; wherever one stands, it counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences that stand in licence notices, for use without a table of one's own; a part of one is enough.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution": "cc",
    "licensed under cc by nc 4 0": "cc",
}
GRAM_WORDS = 4
#: Words that may be added or left out between two matches of one notice.
DRIFT = 3
#: The share of a notice's grams that a finding needs.
COVERED = 0.5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: digits, letters and non-ASCII characters, A-Z as lower case; none if it is null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def grams(notices: DataFrame) -> DataFrame:
    """`gram`, its `size` in words, `notice` (null for names), `place` in it, `of` how many grams, and `label`,
    for names (as a whole) and notices (every four words, or all if there are fewer)."""
    names = notices.sparkSession.createDataFrame([(phrase, len(phrase.split()), label) for phrase, label in PHRASES.items()], "gram string, size int, label string")
    names = names.select("gram", "size", F.lit(None).cast("long").alias("notice"), F.lit(0).alias("place"), F.lit(1).alias("of"), "label")
    cut = notices.select(words_of(F.col("text")).alias("words"), "label").where(F.size("words") > 1)
    cut = cut.select("words", "label", F.xxhash64("words").alias("notice"), F.greatest(F.size("words") - GRAM_WORDS + 1, F.lit(1)).alias("of"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("of") - 1)).alias("place"))
    gram = F.slice("words", F.col("place") + 1, F.lit(GRAM_WORDS))
    return names.unionByName(cut.select(F.array_join(gram, " ").alias("gram"), F.size(gram).alias("size"), "notice", "place", "of", "label"))


def find_licenses(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`) with what licences it names.

    `n_words`; `n_base`, how many times the name of a licence stands there, with the first and last word
    at which one starts (null if none) and the `base_labels`; `labels` with those of notices too; and
    `score`, the largest share of a name or notice that was found.  Words are digits, letters and
    non-ASCII characters, and A-Z count as lower case.  A null text is empty.  Rows with the same
    id are told apart by their text; repeated rows get the same result each.  Other columns are ignored.

    `notices` (`text`, `label`) are licence texts or parts of them to look for, by default NOTICES.  One of
    fewer than two words, or null, is never found; equal texts with different labels give both.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.xxhash64("text").alias("content"), words_of(F.col("text")).alias("words"))

    n = F.size("words")
    rolling = F.arrays_zip(*(F.slice("words", i + 1, n).alias(f"w{i}") for i in range(GRAM_WORDS)))
    pairs = docs.where(n > 1).select("doc_id", "content", F.posexplode(rolling).alias("at", "w")).select("doc_id", "content", "at", "w.*")
    pairs = pairs.withColumn("pair", F.xxhash64("w0", "w1"))
    known = grams(spark.createDataFrame(list(NOTICES.items()), "text string, label string") if notices is None else notices)
    known = known.withColumn("pair", F.xxhash64(F.split("gram", " ")[0], F.split("gram", " ")[1]))
    same = F.concat_ws(" ", "w0", "w1", F.when(F.col("size") > 2, F.col("w2")), F.when(F.col("size") > 3, F.col("w3"))) == F.col("gram")
    key = ["doc_id", "content"]
    votes = pairs.join(small_side(known), "pair").where(same).select(*key, "notice", "label", "of", "place", "at", (F.col("at") - F.col("place")).alias("diagonal"))

    # A name is one gram, so all of its places fall on diagonals of their own: they are counted, not merged.
    names = votes.where("notice IS NULL").groupBy(*key, "label").agg(F.countDistinct("at").alias("n_base"), F.min("at").alias("first_word"), F.max("at").alias("last_word"))
    names = names.select(*key, "label", "n_base", "first_word", "last_word", F.lit(1.0).alias("score"))
    lines = votes.where("notice IS NOT NULL").groupBy(*key, "notice", "label", "of", "diagonal").agg(F.countDistinct("place").alias("found"))
    order = Window.partitionBy(*key, "notice").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT).cast("int")
    lines = lines.withColumn("apart", apart).withColumn("group", F.sum(F.coalesce("apart", F.lit(0))).over(order))
    spans = lines.groupBy(*key, "notice", "label", "of", "group").agg(F.least(F.lit(1.0), F.sum("found") / F.col("of")).alias("score")).where(F.col("score") >= COVERED)
    spans = spans.select(*key, "label", F.lit(0).cast("long").alias("n_base"), F.lit(None).cast("int").alias("first_word"), F.lit(None).cast("int").alias("last_word"), "score")

    labels = lambda x: F.array_join(F.array_sort(F.collect_set(x)), ",")
    found = names.unionByName(spans).groupBy(F.col("doc_id").alias("_id"), F.col("content").alias("_content")).agg(
        F.sum("n_base").alias("n_base"), F.min("first_word").cast("long").alias("first_word"), F.max("last_word").cast("long").alias("last_word"),
        labels(F.when(F.col("n_base") > 0, F.col("label"))).alias("base_labels"), labels("label").alias("labels"), F.max("score").alias("score"),
    )
    every = docs.select(*key, n.cast("long").alias("n_words"))
    return every.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names."""
    return find_licenses(read_table(spark, root, "documents", ["doc_id", "text"]))
