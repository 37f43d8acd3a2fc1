"""From raw documents to packed training sequences: filter, dedup, decontaminate, pack.

``run(spark, sf_dir)`` applies ``STAGES`` in order to the table ``documents`` of
a folder. Each stage's result is written and read again before the next, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.llm import benchmark_leaks, line_templates, near_duplicates, quality_ranking, queries, sequence_packing
from platewise.llm.common import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score, learned from the labelled ones, is under the threshold."""
    model = quality_ranking.fit_ranking(queries.table(spark, sf_dir, "documents"), queries.table(spark, sf_dir, "labels"))
    return quality_ranking.keep_good(docs, model)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents that consist of nothing else."""
    return line_templates.drop_recurring_lines(docs, drop_emptied=True).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return benchmark_leaks.drop_leaks(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return sequence_packing.pack(sequence_packing.pieces(docs, queries.vocabulary(), queries.END_ID))


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("leaks", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass the stages."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
