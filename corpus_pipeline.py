"""A training corpus from raw documents: filtered, de-duplicated, free of benchmark passages, and packed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.contamination import drop_contaminated
from rentflow.llm.packing import TOKENIZER_FILE, pack_documents
from rentflow.llm.quality import THRESHOLD, score_quality
from rentflow.llm.repeats import remove_repeats
from rentflow.llm.simhash import keep_one_per_group, near_duplicate_groups
from rentflow.llm.staging import staged
from rentflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Null and empty texts are scored like any other; repeated rows stay or go together."""
    scores = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scores.where(F.col("score") >= THRESHOLD).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows included.  All texts without words are one group."""
    return keep_one_per_group(docs, near_duplicate_groups(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those without such passages stay as they are.

    A document whose text changes gets the length of the new text.  Repeated rows do not shorten each other.
    """
    kept = remove_repeats(docs)
    cut, row = F.col("n_removed") > 0, F.col("row")
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return kept.select(*[(F.when(cut, changed[c]).otherwise(row[c]) if c in changed else row[c]).alias(c) for c in docs.columns])


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.  Null and empty texts hold none; repeated rows stay or go together."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in full training sequences.  A null text is packed like an empty one, repeated rows as often as they occur."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is written and read again for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
