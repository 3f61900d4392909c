"""Column selection, validation, profiling and row filters. Null and NaN both count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from modelyard.functions.arrays import feature_at
from modelyard.functions.scalars import nan_to_null
from modelyard.session import create_local_df


def present_value(df: DataFrame, col: str) -> Column:
    """Return the column, with NaN replaced by null for floating-point types."""
    is_float = isinstance(df.schema[col].dataType, DoubleType | FloatType)
    return nan_to_null(col) if is_float else F.col(col)


def check_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``(column_name, present)`` for each required column (case-sensitive)."""
    rows = [(name, name in df.columns) for name in required]
    return create_local_df(df.sparkSession, rows, "column_name string, present boolean")


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``ValueError`` listing all required columns missing from ``df`` (case-sensitive)."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns {missing}; the table has {df.columns}")


def select_features(
    df: DataFrame, key: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Select the key, target and feature columns, in that order."""
    require_columns(df, [*key, target, *features])
    return df.select(*key, target, *features)


def load_dataset(
    df: DataFrame,
    key: str,
    array_col: str,
    positions: Mapping[str, int | None],
    target: str,
) -> DataFrame:
    """Expand a feature array into one named column per feature, replacing NaN with null.

    ``positions`` maps each feature name to its array index; None yields an all-null column.
    """
    features = [
        nan_to_null(feature_at(array_col, lit(position).try_cast("int"))).alias(name)
        for name, position in positions.items()
    ]
    return df.select(key, *features, present_value(df, target).alias(target))


def filter_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into matching and non-matching rows. A null condition counts as non-matching."""
    matches = coalesce(condition, lit(False))
    return df.filter(condition), df.filter(~matches)


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the ``subset`` columns."""
    require_columns(df, subset)
    for name in subset:
        df = df.filter(isnotnull(name) & present_value(df, name).isNotNull())
    return df


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: ``column_no``, ``data_type``, ``missing_count``, exact ``distinct_count``.

    Values are unpivoted into narrow rows with one field per data type, so all columns are counted
    in one scan and one pre-aggregated shuffle.
    """
    names, types = zip(*df.dtypes, strict=True)
    field_by_type = {
        data_type: f"value_{i}" for i, data_type in enumerate(sorted(set(types)))
    }

    def to_struct(index: int) -> Column:
        value = present_value(df, names[index])
        values = [
            (value if data_type == types[index] else lit(None).cast(data_type)).alias(
                field
            )
            for data_type, field in field_by_type.items()
        ]
        return struct(
            lit(index).alias("column_no"), value.isNull().alias("missing"), *values
        )

    long_df = df.select(inline(array(*map(to_struct, range(len(names))))))
    counts = (
        long_df.groupBy(*long_df.columns)
        .count()
        .select("column_no", "missing", "count")
    )
    zero_counts = df.sparkSession.range(0, len(names), 1, 1).select(
        F.col("id").cast("int"), lit(True), lit(0)
    )
    return (
        counts.union(zero_counts)
        .groupBy("column_no")
        .agg(
            F.sum(when(F.col("missing"), F.col("count"))).alias("missing_count"),
            count_if(~F.col("missing")).alias("distinct_count"),
        )
        .select(
            get(lit(list(names)), "column_no").alias("column_name"),
            "column_no",
            get(lit(list(types)), "column_no").alias("data_type"),
            "missing_count",
            "distinct_count",
        )
    )
