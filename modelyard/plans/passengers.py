"""Jobs that profile, sort, split and export the passengers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.scalars import nan_to_null
from modelyard.operators import frequencies
from modelyard.operators.columns import describe_columns
from modelyard.operators.encoding import label_encode
from modelyard.operators.ranking import preview, sort_values
from modelyard.operators.splits import train_test_split
from modelyard.session import create_local_df
from modelyard.sources.csv_files import read_csv
from modelyard.sources.schemas import PASSENGER_HEADERS
from modelyard.sources.tables import read_codebook, read_table, write_result
from modelyard.workspace import JobOutputs

CATEGORICAL_COLUMNS = ("sex", "ticket", "cabin", "embarked")
TEST_FRACTION = 0.2
FREQUENT_TICKET_FRACTION = 0.002


def passenger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five passengers by id, with row numbers and the total row count."""
    return preview(read_table(spark, data_dir, "passengers"), "passenger_id")


def passenger_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each passenger column: data type, codebook note, and missing and distinct counts."""
    notes = read_codebook(spark, data_dir, "passenger_columns")
    return (
        describe_columns(read_table(spark, data_dir, "passengers"))
        .join(notes, col("column_no") == col("code"), "left")
        .select(
            "column_name",
            "column_no",
            "data_type",
            "note",
            "missing_count",
            "distinct_count",
        )
    )


def passengers_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank passengers by descending fare, with missing fares last and ties broken by id."""
    passengers = read_table(spark, data_dir, "passengers")
    fares = passengers.select("passenger_id", nan_to_null("fare").alias("fare"))
    return sort_values(fares, "fare", "passenger_id")


def passenger_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each categorical column, as used to impute its missing values."""
    modes = frequencies.column_mode(
        read_table(spark, data_dir, "passengers"), CATEGORICAL_COLUMNS
    )
    rows = [(name, *mode) for name, mode in modes.items()]
    return create_local_df(
        spark, rows, "column_name string, mode_value string, frequency bigint"
    )


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passengers per value of each categorical column, most frequent first."""
    return frequencies.value_counts(
        read_table(spark, data_dir, "passengers"), CATEGORICAL_COLUMNS
    )


def approx_frequent_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets held by at least 0.2% of passengers in one pass, with approximate counts."""
    passengers = read_table(spark, data_dir, "passengers")
    return frequencies.approx_frequent_values(
        passengers, "ticket", FREQUENT_TICKET_FRACTION
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, to size its code table before encoding."""
    passengers = read_table(spark, data_dir, "passengers")
    return frequencies.approx_distinct_counts(
        passengers, ("full_name", *CATEGORICAL_COLUMNS)
    )


def ticket_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the high-cardinality ticket as consecutive integers in lexicographic order."""
    passengers = read_table(spark, data_dir, "passengers")
    return label_encode(passengers.select("passenger_id", "ticket"), ["ticket"])


def passenger_holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the passengers deterministically into a training set and a test set of exactly 20%.

    Writes all columns to ``passengers/split=train`` and ``passengers/split=test``.
    """
    out = JobOutputs(spark, out_dir, "passenger-holdout-split")
    passengers = read_table(spark, data_dir, "passengers")
    split_df = train_test_split(passengers, ["passenger_id"], TEST_FRACTION)
    return out.save("passengers", split_df, ["split"]).select("passenger_id", "split")


def passenger_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the passengers to CSV files that round-trip losslessly, and return the rows read back.

    Writes ``passengers_csv``. Only empty fields are read as null, so the name ``NA`` is preserved.
    """
    path = JobOutputs(spark, out_dir, "passenger-csv-export").path("passengers_csv")
    passengers = read_table(spark, data_dir, "passengers")
    write_result(passengers.toDF(*PASSENGER_HEADERS), path, "csv", mode="overwrite")
    return read_csv(spark, path, passengers.schema, missing=[""], multiline=True)
