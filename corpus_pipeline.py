"""Prepare the documents for training: from raw texts to packed sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents its
predecessor kept. The stages up to packing return the columns of the documents
table; packing returns the pieces of each training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import decontamination, jaccard_join, language_id, packing, queries, substring_dedup, token_counts
from gaugeflow.llm.words import put_back, saved, set_apart
from gaugeflow.sources.tables import read_named


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has letters; those of a language without labels count as the labelled one they are closest to."""
    prototypes = language_id.learn_prototypes(docs)
    found = language_id.identify_language(set_apart(docs, "text"), prototypes, "whole")
    return put_back(found.where(F.col("lang_pred") != language_id.UNKNOWN), docs.columns, "text")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class linked by a similarity of 0.8 over five-word shingles."""
    return jaccard_join.one_of_each_class(docs, n=5, percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that also stand elsewhere; documents with nothing else go."""
    return substring_dedup.remove_repeated_text(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages; documents with nothing else go."""
    return decontamination.remove_benchmark_text(docs, read_named(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of the remaining texts to a training sequence."""
    counted = token_counts.count_tokens(docs.select("doc_id", "text"), queries.tokenizer_file())
    return packing.pack_sequences(counted, "doc_id", "n_tokens", queries.SEQUENCE_COSTS)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark text", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = read_named(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
