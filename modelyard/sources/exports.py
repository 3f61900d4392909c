"""Read CSV exports and infer their schemas. Each export is a folder of files forming one table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    transform,
    when,
)

from modelyard.functions.scalars import is_finite
from modelyard.sources.csv_lines import (
    field_text,
    malformed_line_reason,
    explode_numbered_lines,
    read_csv_folder,
    split_fields,
)

# Limit on the total columns across all exports, since their schemas are held in driver memory.
MAX_COLUMNS = 1_000_000

_TYPES_BY_WIDTH = ("bigint", "double", "string")
_EMPTY_COLUMN_TYPE = "double"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


class ExportColumn(NamedTuple):
    """A column's header name, inferred type and name in the stored table.

    ``stored_as`` differs from ``name`` only if the name is empty or would be ambiguous in Spark.
    """

    name: str
    data_type: str
    stored_as: str


def read_export_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root``, using each file's folder as its ``export_name``."""
    return (
        read_csv_folder(spark, root)
        .drop("modified_at")
        .withColumnRenamed("folder", "export_name")
    )


def export_lines(files_df: DataFrame) -> DataFrame:
    """Parse each file's header and records into column names (``names``) and values (``texts``).

    A line with invalid quoting or extra fields has a ``reason`` and ``line_text`` instead of ``texts``.
    Files with an empty or invalidly quoted header are skipped.
    """
    header = col("header")
    has_valid_header = (header != "") & (concat_ws(",", split_fields(header)) == header)
    is_record = col("line_no") > 1
    reason = when(
        is_record, malformed_line_reason(col("line_text"), col("fields"), size("names"))
    )
    return (
        explode_numbered_lines(files_df, usable=has_valid_header)
        .filter("usable")
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("reason", reason)
        .select(
            "export_name",
            "file_name",
            "line_no",
            "names",
            when(is_record & isnull("reason"), transform("fields", field_text)).alias(
                "texts"
            ),
            when(isnotnull("reason"), col("line_text")).alias("line_text"),
            "reason",
        )
    )


def infer_column_types(lines_df: DataFrame) -> dict[str, list[ExportColumn]]:
    """Infer each export's schema, using the narrowest type (bigint, double or string) per column.

    Missing values are ignored, and all-null columns default to double. If a header has duplicate
    names, the first occurrence is used.
    """
    fields_df = lines_df.select(
        "export_name", "names", "texts", posexplode("names").alias("at", "name")
    )
    is_first_occurrence = array_position("names", col("name")) == col("at") + 1
    type_index = _narrowest_type_index(when(is_first_occurrence, get("texts", "at")))
    columns_df = fields_df.groupBy("export_name", "name").agg(
        F.min("at").alias("at"), F.max(type_index)
    )
    column_rows = (
        columns_df.orderBy("export_name", "at", "name").limit(MAX_COLUMNS + 1).collect()
    )
    if len(column_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The exports have more than {MAX_COLUMNS} columns; do they lack headers?"
        )
    schemas, used_names = {}, set()
    for export_name, name, _, max_type_index in column_rows:
        stored_as = name or "_"
        while (export_name, stored_as.lower()) in used_names:
            stored_as += "_"
        used_names.add((export_name, stored_as.lower()))
        data_type = (
            _EMPTY_COLUMN_TYPE
            if max_type_index is None
            else _TYPES_BY_WIDTH[max_type_index]
        )
        schemas.setdefault(export_name, []).append(
            ExportColumn(name, data_type, stored_as)
        )
    return schemas


def parse_typed_records(
    lines_df: DataFrame, export_name: str, columns: list[ExportColumn]
) -> DataFrame:
    """Parse one export's accepted lines into typed columns. Columns missing from a file are null."""

    def parse_column(column: ExportColumn) -> Column:
        raw_value = get("texts", (array_position("names", column.name) - 1).cast("int"))
        return raw_value.try_cast(column.data_type).alias(column.stored_as)

    accepted_df = lines_df.filter(
        (col("export_name") == export_name) & isnotnull("texts")
    )
    return accepted_df.select(*map(parse_column, columns))


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the first type in ``_TYPES_BY_WIDTH`` that fits ``text``; null for null input."""
    return (
        when(text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), 0)
        .when(text.rlike(_DECIMAL_PATTERN) & is_finite(text.try_cast("double")), 1)
        .when(text.isNotNull(), 2)
    )
