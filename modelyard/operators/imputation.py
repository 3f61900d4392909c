"""Missing value imputation, fitted on the input or on a separate DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, sequence, transform, when

from modelyard.functions.arrays import array_literal, feature_at, is_complete
from modelyard.functions.scalars import finite_or_null
from modelyard.operators.columns import present_value
from modelyard.operators.frequencies import column_mode
from modelyard.operators.medians import column_median


def fill_numeric_columns(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Replace null, NaN and infinities. Columns are cast to double, as a median can be fractional."""
    return df.withColumns(
        {
            name: coalesce(finite_or_null(col(name).cast("double")), lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_categorical_columns(
    df: DataFrame, fill_values: Mapping[str, Any]
) -> DataFrame:
    return df.withColumns(
        {
            name: coalesce(present_value(df, name), lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_arrays(
    df: DataFrame, features: str, fill_values: Sequence[float | None]
) -> DataFrame:
    """Pad or truncate arrays to ``len(fill_values)``, imputing absent, null or non-finite elements.

    ``filled_positions`` lists the zero-based indices imputed in each row.
    """
    positions = sequence(lit(0), lit(len(fill_values) - 1))
    missing = F.filter(
        positions, lambda i: finite_or_null(feature_at(features, i)).isNull()
    )
    filled = transform(
        array_literal(fill_values, "double"),
        lambda fill_value, i: coalesce(
            finite_or_null(feature_at(features, i)), fill_value
        ),
    )
    complete = is_complete(features, len(fill_values))
    flagged_df = df.withColumn(
        "filled_positions", when(complete, array()).otherwise(missing)
    )
    return flagged_df.withColumn(
        features, when(complete, col(features)).otherwise(filled)
    )


def impute_median(
    df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute missing numeric values with the exact median of ``fit_on`` (default: ``df``)."""
    return fill_numeric_columns(
        df, column_median(df if fit_on is None else fit_on, cols)
    )


def impute_mode(
    df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute missing values with the mode of ``fit_on`` (default: ``df``)."""
    modes = column_mode(df if fit_on is None else fit_on, cols)
    return fill_categorical_columns(
        df, {name: mode.value for name, mode in modes.items()}
    )
