"""The corpus operators applied to a folder of tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    benchmark_leaks,
    embedding_links,
    filter_audit,
    language_spans,
    line_templates,
    near_duplicates,
    quality_ranking,
    ranked_search,
    repeated_spans,
    sequence_packing,
    token_counts,
)

VOCABULARY = "byte_bpe_50k.json"
# Marks the end of a document in packed sequences.
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out() -> Column:
    """One document in four, by checksum of its id, is kept out of all learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def drop_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents")).select("doc_id", "n_dropped", "text")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, to size a training run."""
    return token_counts.token_counts(table(spark, folder, "documents"), vocabulary())


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones that aren't held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_ranking.fit_ranking(docs, labels.where(~held_out()))
    return quality_ranking.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that also start elsewhere."""
    found = repeated_spans.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from those with a known one that aren't held out."""
    docs = table(spark, folder, "documents")
    model = language_spans.learn(docs.where(~held_out()))
    found = language_spans.label_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, which would spoil an evaluation on them."""
    return benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's pieces in training sequences."""
    return sequence_packing.pack(sequence_packing.pieces(table(spark, folder, "documents"), vocabulary(), END_ID))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    outcomes = filter_audit.filter_outcomes(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.audit_orders(outcomes, "ABCDE")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    index = ranked_search.build_index(table(spark, folder, "documents"))
    return ranked_search.search(index, table(spark, folder, "benchmark"))


def link_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding; the one with the smallest id of a group is kept."""
    found = embedding_links.link_embeddings(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
