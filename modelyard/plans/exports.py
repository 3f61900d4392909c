"""Schema inference and column profiling for directories of schemaless CSV files."""

from __future__ import annotations

from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from modelyard.functions.scalars import finite_or_null
from modelyard.session import run_concurrently, create_local_df
from modelyard.sources.exports import (
    ExportColumn,
    export_lines,
    infer_column_types,
    parse_typed_records,
)
from modelyard.sources.tables import read_table
from modelyard.workspace import JobOutputs, materialize, release

_COLUMN_KEY = ["export_name", "column_name"]
_CELL_SCHEMA = "export_name string, column_name string, bigint bigint, double double, string string"
_SUM_SCALE = 2.0**64


def passenger_csv_inferred_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load directories of CSV files into tables with inferred schemas, and profile every column.

    Types are inferred from all lines of an export, ignoring missing values. Writes each export to
    ``tables/export=<name>`` and the rejected lines to ``quarantine``. Returns the type, counts and
    numeric min, max and mean of each column in the written tables.
    """
    out = JobOutputs(spark, out_dir, "passenger-csv-inferred-types")
    lines = export_lines(read_table(spark, data_dir, "passenger_exports"))
    lines = materialize(lines.sortWithinPartitions("export_name"), "export-lines")
    schemas = infer_column_types(lines)

    def write_export(export: str) -> DataFrame:
        records = parse_typed_records(lines, export, schemas[export])
        return _unpivot_to_cells(
            out.save(f"tables/export={quote(export, ' ')}", records),
            export,
            schemas[export],
        )

    rejected = lines.filter(isnotnull("reason")).drop("names", "texts")
    write_tasks = [partial(write_export, export) for export in schemas]
    _, *cell_dfs = run_concurrently(
        spark, partial(out.save, "quarantine", rejected), *write_tasks
    )
    release(lines)

    type_rows = [
        (export, *column[:2])
        for export, columns in schemas.items()
        for column in columns
    ]
    column_types = create_local_df(
        spark, type_rows, "export_name string, column_name string, data_type string"
    )
    column_stats = _compute_column_stats(
        reduce(DataFrame.union, cell_dfs, create_local_df(spark, [], _CELL_SCHEMA))
    )
    count_cols = ["value_count", "missing_count", "distinct_count"]
    return column_types.join(column_stats, _COLUMN_KEY, "left").fillna(0, count_cols)


def _unpivot_to_cells(
    df: DataFrame, export: str, columns: list[ExportColumn]
) -> DataFrame:
    """Unpivot to one row per cell, with the value in the column named after its data type."""

    def build_cell(index: int, column: ExportColumn) -> Column:
        values = (
            (
                col(f"_{index}") if dtype == column.data_type else lit(None).cast(dtype)
            ).alias(dtype)
            for dtype in ("bigint", "double", "string")
        )
        return struct(lit(column.name).alias("column_name"), *values)

    renamed = df.toDF(*(f"_{index}" for index in range(len(columns))))
    return renamed.select(
        lit(export), inline(array(*map(build_cell, range(len(columns)), columns)))
    )


def _compute_column_stats(cells: DataFrame) -> DataFrame:
    number = coalesce("bigint", "double")
    frequency = col("count")
    has_value = number.isNotNull() | isnotnull("string")
    value_count = F.sum(when(has_value, frequency))
    # If the plain sum overflows, scale the values down by a power of two, which avoids rounding.
    scaled_mean = F.sum(number / _SUM_SCALE * frequency) / value_count * _SUM_SCALE
    mean = coalesce(
        finite_or_null(F.sum(number * frequency) / value_count), scaled_mean
    )
    return (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy(*_COLUMN_KEY)
        .agg(
            value_count.alias("value_count"),
            F.sum(when(~has_value, frequency)).alias("missing_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            greatest(F.min(number), least(mean, F.max(number))).alias("mean_number"),
        )
    )
