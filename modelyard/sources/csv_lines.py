"""Parse CSV files with per-file headers into numbered lines and fields.

Spark's CSV source applies one column order to all files and does not expose line numbers, so lines
are split here with built-in string functions. Each record is one line, terminated by LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
)

from modelyard.sources.csv_files import MISSING_MARKERS
from modelyard.sources.text_blocks import LINES_PER_BLOCK, read_text_blocks

# Matches a comma and the next field, quoted or unquoted. Stops at the first field with invalid quoting.
_NEXT_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"(?=,|\z)|(?!")[^,]*+)'


def read_csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read UTF-8 files of any size under ``root`` as blocks of complete lines.

    Each row has ``folder``, ``file_name`` (relative to ``root``), ``modified_at``, the file's
    ``header``, and the block's ``csv_text``, ``line_count`` and ``lines_before`` (its line offset).
    """
    blocks_df = read_text_blocks(spark, root).withColumnsRenamed(
        {"first_line": "header", "text": "csv_text"}
    )
    return blocks_df.withColumn("header", regexp_replace("header", r"\r?\n\z", ""))


def explode_numbered_lines(files_df: DataFrame, **header_cols: Column) -> DataFrame:
    """Explode ``csv_text`` into ``line_no`` and ``line_text``, keeping the header and non-empty lines.

    Each row also has its file's ``header``, the column ``names`` in it, and the ``header_cols``
    derived from those. Lines are repartitioned in blocks so that large files are processed in
    parallel. Input with a ``line_count`` column is already in blocks and is not repartitioned.
    """
    if "header" not in files_df.columns:
        files_df = files_df.withColumns(
            {"header": lit(None), "lines_before": lit(None)}
        )
    lines = split(replace("csv_text", lit("\r\n"), lit("\n")), "\n")
    header = regexp_replace(coalesce("header", get("lines", 0)), r"\A\x{FEFF}", "")
    block_start = explode(sequence(lit(1), size("lines"), lit(LINES_PER_BLOCK)))
    blocks_df = (
        files_df.withColumn("lines", lines)
        .withColumn("header", header)
        .withColumn("first", block_start)
        .withColumn("block", F.slice("lines", col("first"), LINES_PER_BLOCK))
        .withColumn(
            "first", coalesce("lines_before", lit(0)).cast("bigint") + col("first")
        )
        .drop("csv_text", "lines", "line_count", "lines_before")
    )
    partitioned_df = (
        blocks_df
        if "line_count" in files_df.columns
        else blocks_df.repartition("file_name", "first")
    )
    return (
        partitioned_df.withColumn(
            "names", transform(split_fields(col("header")), _unquote)
        )
        .withColumns(header_cols)
        .select("*", posexplode("block").alias("offset", "line_text"))
        .withColumn("line_no", col("first") + col("offset"))
        .filter((col("line_no") == 1) | (col("line_text") != ""))
        .drop("block", "first", "offset")
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first invalidly quoted field."""
    return regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD_PATTERN), 1)


def field_text(field: Column) -> Column:
    """Return the unquoted field value, or null if it is a missing-value marker."""
    quoted_markers = [f'"{marker}"' for marker in MISSING_MARKERS]
    return when(~field.isin(*MISSING_MARKERS, *quoted_markers), _unquote(field))


def malformed_line_reason(line: Column, fields: Column, max_fields: Column) -> Column:
    """Return the reason a line is malformed, given its ``split_fields`` output, or null if valid."""
    return when(concat_ws(",", fields) != line, "bad quoting").when(
        size(fields) > max_fields, "more fields than the header"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
