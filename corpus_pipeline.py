"""From raw documents to packed training sequences, in stages that are written one after the other.

    corpus_pipeline.run(spark, "s3a://bucket/corpus")

A stage takes the documents that the one before it left and returns a table with the same
columns; the last one returns packed sequences.  Each result is written as Parquet before the next stage
reads it, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import decontamination, exact_substrings, near_duplicates, packing, toxicity
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents whose toxicity reaches the threshold, by a model learned from the labelled ones."""
    model = toxicity.fit(docs, read_table(spark, root, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of equal rows."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    left = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return left.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 200 bytes and more that stand in the corpus more than once; every document stays."""
    cut = exact_substrings.remove_repeats(docs, whole_characters=True)
    return cut.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents of which a twentieth or more repeats benchmark items."""
    found = decontamination.find_benchmark(docs, read_table(spark, root, "benchmark"))
    return found.where(~decontamination.contaminated()).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of 1024, as pieces of documents with their ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_strings", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
