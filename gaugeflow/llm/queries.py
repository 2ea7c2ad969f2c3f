"""Ready-made corpus jobs over a folder of stored tables, one function per job.

Tables read: ``documents`` (doc_id, text, lang, ...), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm import decontamination, fill_in_middle, html_text, jaccard_join, language_id, licences, packing, sharding, source_mix, substring_dedup, token_alignment, token_counts, vector_search
from gaugeflow.llm.words import saved
from gaugeflow.sources.tables import read_named

#: Permitted training sequence lengths with the cost of one sequence: attention makes a token of a longer one dearer.
SEQUENCE_COSTS = {1024: 1024 * 1.0, 2048: 2048 * 1.02, 4096: 4096 * 1.05, 8192: 8192 * 1.1}
CONTEXT_TOKENS = 4096


def tokenizer_file() -> str:
    """The tokenizer model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _bytes(text: str) -> F.Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document in passages of 35 words or more that stand elsewhere too, and a digest of the rest."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    spans = substring_dedup.repeated_spans(documents)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, gone, hashlib.sha256(kept).hexdigest()) for n, gone, kept in substring_dedup.kept_words(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return documents.join(spans, "doc_id", "left").mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: words it covers and the items it comes from."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(documents, read_named(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct("items"))
    # Spans of several passes over the texts may overlap.
    covered = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["end"] - 1)))))
    return found.select(
        "doc_id", "n_words", covered.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (covered > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside the held-out third."""
    documents = read_named(spark, folder, "documents")
    held_out = language_id.fold(F.col("doc_id")) == 1
    prototypes = language_id.learn_prototypes(documents.where(~held_out))
    found = language_id.identify_language(documents.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens assigned to training sequences of 1024 to 8192 tokens."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer_file())
    return packing.pack_sequences(counted, "doc_id", "n_tokens", SEQUENCE_COSTS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_named(spark, folder, "pages").select("page_id", "url", "html")
    found = html_text.extract_text(pages, html_text.learn_weights(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings of highest inner product for every hundredth embedding, over whole-number components."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vectors = read_named(spark, folder, "embeddings").select(
        "vec_id", F.expr(f"case when {finite} then transform(embedding, x -> floor(1024 * double(x))) end").alias("whole")
    )
    return vector_search.top_by_inner_product(vectors, F.col("vec_id") % 100 == 0, "vec_id", "whole", 10)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one context."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer_file())
    return counted.select("doc_id", _bytes("text").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over eight shards of equal row counts."""
    documents = read_named(spark, folder, "documents").select(
        "doc_id", (_bytes("text") + 1).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    placed = sharding.shuffle_into_shards(documents, "doc_id", shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices of every document, with the places of the names."""
    found = licences.scan_licences(read_named(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").cast("long").alias("first_word"), F.array_max("names.start").cast("long").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"), joined(F.concat("names.label", "notices.label")).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of 0.9 or more over three-word shingles."""
    return jaccard_join.similar_texts(read_named(spark, folder, "documents"), n=3, percent=90)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document: half as many again as there are, weighed 3, 1, 2, 3 and so on by source name."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    documents = saved(read_named(spark, folder, "documents").select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")), "sizes")
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = documents.select("source").distinct().select("source", F.element_at(F.array(F.lit(2), F.lit(3), F.lit(1)), by_name % 3 + 1).alias("weight"))
    mix = source_mix.mix_sources(documents, weights, "doc_id", "source", "size")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the new text and of the old one restored from it."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    pieces = fill_in_middle.rearrange(documents, "doc_id", F.concat(F.lit("1:"), F.col("doc_id").cast("string")))
    return fill_in_middle.text_digests(fill_in_middle.restore(pieces)).select(
        F.col("key").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.col("rearranged_sha256").alias("output_sha256"), F.col("sha256").alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document, and how usual its linked tokens are."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    byte_level = partial(token_alignment.byte_ranks, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    aligned = token_alignment.align_tokens(documents, byte_level, partial(token_alignment.sentence_pieces, tokenizer_file()))
    digest = F.coalesce(F.sha2(F.col("groups").cast("binary"), 256), F.lit(""))
    scored = token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    return scored.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
