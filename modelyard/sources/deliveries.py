"""Read passenger deliveries (CSV files with per-file headers) and validate them line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from modelyard.functions.arrays import array_literal
from modelyard.functions.scalars import is_finite
from modelyard.sources.csv_lines import (
    field_text,
    malformed_line_reason,
    explode_numbered_lines,
    read_csv_folder,
    split_fields,
)
from modelyard.sources.schemas import (
    PASSENGER_COLUMNS,
    PASSENGER_FIELDS,
    PASSENGER_HEADERS,
)

LINE_KEY = ("file_name", "line_no")
HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def read_delivery_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the delivery files under ``root``, using their modification time as ``exported_at``."""
    return (
        read_csv_folder(spark, root)
        .drop("folder")
        .withColumnRenamed("modified_at", "exported_at")
    )


def validate_lines(files_df: DataFrame) -> DataFrame:
    """Validate each file, returning one row for its header and one per non-empty data line.

    ``status`` is ``header``, ``accepted`` or ``rejected``. A header row lists the
    ``missing_columns`` of its file, a rejected row has its ``line_text`` and a ``reason``, and an
    accepted row has the typed passenger columns. All rows have ``file_name``, ``line_no`` and
    ``exported_at``.
    """
    is_header = col("line_no") == 1
    field_values = transform(
        "positions", lambda position: field_text(get("fields", position))
    )
    validation_result = struct(
        "texts", when(~is_header, _rejection_reason()).alias("reason")
    )
    validated_df = (
        _lines_with_header_layout(files_df)
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("texts", field_values)
        # The generator blocks predicate pushdown, which would re-split the line for every reference.
        .select(
            *LINE_KEY,
            "exported_at",
            "line_text",
            "absent",
            inline(array(validation_result)),
        )
    )
    status = (
        when(is_header, HEADER).when(isnull("reason"), ACCEPTED).otherwise(REJECTED)
    )
    typed_cols = [
        expr(f"try_cast(texts[{index}] AS {field.data_type}) AS {field.name}")
        for index, field in enumerate(PASSENGER_FIELDS)
    ]
    return validated_df.select(
        *LINE_KEY,
        "exported_at",
        status.alias("status"),
        when(is_header, col("absent")).alias("missing_columns"),
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
        "reason",
        *typed_cols,
    )


def accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the typed passenger records that passed validation."""
    accepted_df = validated_df.filter(col("status") == ACCEPTED)
    return accepted_df.select(*LINE_KEY, "exported_at", *PASSENGER_COLUMNS)


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    return validated_df.filter(col("status") == REJECTED).select(
        *LINE_KEY, "line_text", "reason"
    )


def _lines_with_header_layout(files_df: DataFrame) -> DataFrame:
    """Explode files into lines with their header's column positions, missing columns and field count."""
    expected_headers = array_literal(PASSENGER_HEADERS, "string")
    return explode_numbered_lines(
        files_df,
        positions=transform(
            expected_headers,
            lambda name: (array_position("names", name) - 1).cast("int"),
        ),
        absent=array_except(expected_headers, "names"),
        field_limit=size("names"),
    )


def _matches_type(text: Column, data_type: Column) -> Column:
    is_integer = text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
    is_decimal = text.rlike(_DECIMAL_PATTERN) & is_finite(text.try_cast("double"))
    return (
        when(text.isNull(), True)
        .when(data_type == "bigint", is_integer)
        .when(data_type == "double", is_decimal)
        .otherwise(True)
    )


def _rejection_reason() -> Column:
    types = array_literal([field.data_type for field in PASSENGER_FIELDS], "string")
    error_messages = [
        f"{field.header} is not a {field.data_type}" for field in PASSENGER_FIELDS
    ]
    first_invalid_index = (
        array_position(zip_with("texts", types, _matches_type), False).cast("int") - 1
    )
    return coalesce(
        malformed_line_reason(col("line_text"), col("fields"), col("field_limit")),
        get(array_literal(error_messages, "string"), first_invalid_index),
        when(get("texts", 0).isNull(), "no PassengerId"),
    )
