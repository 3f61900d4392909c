"""Read tables from a data folder and write results.

Each table is stored at ``<data_dir>/<table_name>.parquet``. A table with one file per row may instead
be a plain folder of those files, ``<data_dir>/<table_name>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.filesystem import Folder
from modelyard.sources.csv_files import write_csv
from modelyard.sources.deliveries import read_delivery_folder
from modelyard.sources.exports import read_export_folders
from modelyard.sources.folder_trees import FILE_KEY, read_folder_tree
from modelyard.sources.schemas import TABLE_SCHEMAS
from modelyard.tasks import repartition_if_few_splits
from modelyard.workspace import qualify_path

_FOLDER_READERS = {
    "passenger_files": read_delivery_folder,
    "passenger_exports": read_export_folders,
    "image_files": read_folder_tree,
    "photo_files": read_folder_tree,
}


def is_plain_folder(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table is stored as a folder of raw files rather than as Parquet."""
    return table_name in _FOLDER_READERS and Folder(
        qualify_path(spark, data_dir)
    ).exists(table_name)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    if is_plain_folder(spark, data_dir, table_name):
        return _FOLDER_READERS[table_name](spark, f"{data_dir}/{table_name}")
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_image_file_table(
    spark: SparkSession, data_dir: str, table_name: str = "image_files"
) -> DataFrame:
    """Read a table of image files with at least one partition per core for decoding."""
    return repartition_if_few_splits(read_table(spark, data_dir, table_name), FILE_KEY)


def read_codebook(spark: SparkSession, data_dir: str, book: str) -> DataFrame:
    """Read the codebook entries for ``book`` as ``(code, entry_name, note)``."""
    return (
        read_table(spark, data_dir, "codebook").filter(col("book") == book).drop("book")
    )


def write_result(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "errorifexists"
) -> None:
    """Write a result as ``csv`` or any other Spark format, using the given save mode."""
    if file_format == "csv":
        write_csv(df, path, mode)
    else:
        df.write.mode(mode).format(file_format).save(path)
