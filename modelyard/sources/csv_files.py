"""Read and write CSV files that share one header, using RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

# Field values that are read as null.
MISSING_MARKERS = ("", "NA", "N/A", "null", "NaN")

# Multiline CSV files are not splittable, so limit their size on write.
ROWS_PER_FILE = 2_000_000

# By default Spark escapes quotes with a backslash and trims whitespace on write; both would lose data.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing: Sequence[str] = MISSING_MARKERS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header into typed columns.

    ``schema`` is applied by position, and a value that cannot be cast fails the job. If omitted,
    an extra pass infers the narrowest type (bigint, double or string) for each column. ``missing``
    markers are read as null and ignored during inference. Set ``multiline`` if quoted fields may
    contain line breaks.
    """
    raw_df = spark.read.options(
        **_DIALECT_OPTIONS, multiLine=multiline, enforceSchema=False
    ).csv(path)
    string_df = raw_df.toDF(
        *(f"field_{position}" for position in range(len(raw_df.columns)))
    )
    value_cols = [
        when(~string_df[name].isin(*missing), string_df[name])
        for name in string_df.columns
    ]
    if schema is None:
        names, types = raw_df.columns, _infer_narrowest_types(string_df, value_cols)
    else:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        names, types = struct_type.names, [field.dataType for field in struct_type]
    typed_cols = [
        col.cast(data_type) for col, data_type in zip(value_cols, types, strict=True)
    ]
    return string_df.select(*typed_cols).toDF(*names)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of UTF-8 CSV files. Nulls, NaNs and empty strings become empty fields."""
    writer = df.replace(float("nan"), None).write.mode(mode)
    writer.options(
        **_DIALECT_OPTIONS, emptyValue="", lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path)


def _infer_narrowest_types(df: DataFrame, value_cols: Sequence[Column]) -> list[str]:
    types = ("bigint", "double", "string")
    type_indices = [
        when(col.isNull() | col.try_cast("bigint").isNotNull(), 0)
        .when(col.try_cast("double").isNotNull() & ~col.rlike(r"[\d.][dDfF]\s*\z"), 1)
        .otherwise(2)
        for col in value_cols
    ]
    return [
        types[max_type_index or 0]
        for max_type_index in df.agg(*map(F.max, type_indices)).first()
    ]
