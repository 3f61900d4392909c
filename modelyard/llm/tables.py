"""Readers for the corpus tables in a data directory: documents, labels, benchmark, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema. The directory is accessed only through Spark."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _repartition_if_needed(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )


def _repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the table has so few row groups that most cores would be idle.

    Non-empty partitions are counted only for tables with few files, and the count reads no columns.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > n_cores:
        return df
    n_nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(n_cores, key) if 2 * n_nonempty_partitions <= n_cores else df
