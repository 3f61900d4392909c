"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage except the last is a filter that returns a subset of
its input rows with all columns unchanged. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.llm import decontamination, jaccard, language, quality
from modelyard.llm.queries import MIN_QUALITY, packed_pieces
from modelyard.llm.tables import read_corpus_table, read_documents
from modelyard.workspace import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a corpus language.

    The language model is fitted on rows that have a ``lang`` and applied to all rows, labeled or not.
    Long texts are scored on all their n-grams, and duplicate rows get the same result.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that a classifier trained on ``labels`` rates as low quality.

    If the labels for these documents do not cover both classes, every document with words is kept.
    Long texts are scored without truncation, and duplicate rows get the same result.
    """
    return quality.drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), MIN_QUALITY
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Rows with no id or no words are never clustered with other rows, and long texts are compared on
    all their shingles. Ties on the smallest id are broken by text, then by the remaining columns.
    """
    return jaccard.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows get the same result.
    """
    benchmark = decontamination.Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; a null or empty text yields only the end-of-text token.

    Long texts are split across as many sequences as needed, and each duplicate row is packed separately.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        materialized_df = materialize(stage_df, name)
        release(docs, stage_df)
        docs = materialized_df
    return docs
