"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
)

from modelyard.llm import (
    decontamination,
    embeddings,
    extraction,
    jaccard,
    kneser_ney,
    language,
    lexical_search,
    licenses,
    mixing,
    packing,
    quality,
    sharding,
)
from modelyard.llm.periodic_runs import find_periodic_runs
from modelyard.llm.tables import read_corpus_table, read_documents, read_pages
from modelyard.llm.tokens import TextEncoder
from modelyard.workspace import materialize

N_SHARDS = 8
MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document as a comma-separated string."""
    matches = licenses.scan_licenses(
        read_documents(spark, data_dir), licenses.standard_templates(spark)
    )
    return matches.withColumn("licenses", array_join("licenses", ","))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = decontamination.Benchmark(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each piece."""
    return packed_pieces(read_documents(spark, data_dir)).drop("ids")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return each piece with its token ``ids`` and their checksum.

    The tokenizer is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoder = TextEncoder(folder, TOKENIZER_FILE, END_OF_DOCUMENT_ID, word_by_word=True)
    pieces = packing.pack_documents(docs, encoder)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extraction.extract_main_text(read_pages(spark, data_dir))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.9 and keep one of each."""
    return embeddings.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of nearly equal byte size."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shard_by_bytes(docs, N_SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one of five label folds from training."""
    statistics = materialize(
        quality.document_statistics(read_documents(spark, data_dir)), "statistics"
    )
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return quality.score_quality(
        statistics, quality.fit_quality_model(statistics, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out one of seven folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = kneser_ney.fit_kneser_ney(docs.filter(~held_out))
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return lexical_search.rank_documents(read_documents(spark, data_dir), items)


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more repetitions in each document and return its text without the repeats."""
    return find_periodic_runs(read_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling 5, 2, 1."""
    mixture = mixing.Mixture(lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))))
    mix = mixing.mix_sources(read_documents(spark, data_dir), mixture).withColumn(
        "share", get("shares", 0)
    )
    return mix.select(
        "doc_id", "size", "share.source_size", "share.target", "taken", "share.source"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` deterministic folds. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
