"""Ingestion of delivered passenger files: validation, audit and upsert into the passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array_join,
    arrays_overlap,
    col,
    count_if,
    lit,
)

from modelyard.sources.deliveries import (
    ACCEPTED,
    REJECTED,
    accepted_lines,
    validate_lines,
    rejected_lines,
)
from modelyard.sources.keyed_table import KeyedTable
from modelyard.sources.schemas import PASSENGER_COLUMNS, TABLE_SCHEMAS
from modelyard.sources.tables import read_table
from modelyard.workspace import JobOutputs, new_scratch_path, store

# CSV headers required to compute a death rate.
RATE_REQUIRED_HEADERS = ["Survived", "Sex"]


def ingest_deliveries(
    files: DataFrame, quarantine_path: str, lines_path: str | None = None
) -> DataFrame:
    """Validate each line once, write rejects to ``quarantine_path`` and return the accepted lines.

    Validated lines are written to ``lines_path`` (a scratch path by default), partitioned by status.
    """
    lines_path = lines_path or new_scratch_path(files.sparkSession, "lines")
    validated = store(validate_lines(files), lines_path, partition_by=["status"])
    store(rejected_lines(validated), quarantine_path)
    return accepted_lines(validated)


def get_or_create_passenger_table(
    spark: SparkSession, path: str, stored: DataFrame
) -> KeyedTable:
    """Return the target table for deliveries, initializing it from ``stored`` if it does not exist."""
    table = KeyedTable(
        spark,
        path,
        f"{TABLE_SCHEMAS['passengers']}, source_file string, exported_at timestamp, line_no bigint",
        key=["passenger_id"],
        version=["exported_at", "source_file", "line_no"],
    )
    if not table.exists():
        table.replace(stored.withColumns(dict.fromkeys(table.version, lit(None))))
    return table


def merge_deliveries(table: KeyedTable, files: DataFrame, quarantine_path: str) -> None:
    table.merge(
        ingest_deliveries(files, quarantine_path).withColumnRenamed(
            "file_name", "source_file"
        )
    )


def read_current_passengers(table: KeyedTable) -> DataFrame:
    return table.read().select(*PASSENGER_COLUMNS, "source_file")


def passenger_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV files into a typed table and quarantine invalid lines.

    Each file is parsed using its own header. Writes the typed table ``lines/status=accepted`` and
    ``quarantine``. Returns the accepted lines with file name and line number, including duplicates.
    """
    out = JobOutputs(spark, out_dir, "passenger-csv-ingest")
    files = read_table(spark, data_dir, "passenger_files")
    return ingest_deliveries(files, out.path("quarantine"), out.path("lines")).drop(
        "exported_at"
    )


def passenger_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing columns and the accepted and rejected line counts per delivered file."""
    lines_by_file = validate_lines(
        read_table(spark, data_dir, "passenger_files")
    ).groupBy("file_name")
    missing_cols = any_value("missing_columns", ignoreNulls=True)
    return lines_by_file.agg(
        array_join(missing_cols, ",").alias("missing_columns"),
        (~arrays_overlap(missing_cols, lit(RATE_REQUIRED_HEADERS))).alias("rate_ready"),
        count_if(col("status") == ACCEPTED).alias("accepted_lines"),
        count_if(col("status") == REJECTED).alias("rejected_lines"),
    )


def passenger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected line with its text and rejection reason, to report to the data provider."""
    return rejected_lines(
        validate_lines(read_table(spark, data_dir, "passenger_files"))
    )


def passenger_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered files into the passenger table, keeping the latest record per passenger.

    Versions are ordered by export time, then file name, then line number; the highest replaces the
    whole row. Writes ``passengers`` and ``quarantine``, and returns the merged table with each row's
    ``source_file``.
    """
    out = JobOutputs(spark, out_dir, "passenger-upsert")
    existing_passengers = read_table(spark, data_dir, "passengers")
    table = get_or_create_passenger_table(
        spark, out.path("passengers"), existing_passengers
    )
    merge_deliveries(
        table, read_table(spark, data_dir, "passenger_files"), out.path("quarantine")
    )
    return read_current_passengers(table)
