"""Column expressions for numeric scalars."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_number,
    isnan,
    least,
    lit,
    translate,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    return when(~isnan(value), as_column(value))


def log1p(value: ColumnOrName) -> Column:
    """Compute ``ln(1 + value)`` to compress large values; return null for NaN and values <= -1."""
    return F.log1p(nan_to_null(value))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_percent(value: ColumnOrName) -> Column:
    """Format a percentage with two decimals, such as ``7.50%``, using half-even rounding."""
    return concat(translate(format_number(value, 2), ",", ""), lit("%"))


def bin_index(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based bin of ``value`` among ``num_bins`` equal-width bins from ``low`` to ``high``.

    The last bin includes ``high``. If the range has zero width, every value maps to bin 0.
    """
    raw_index = floor(ratio_or_zero(value - low, high - low) * num_bins)
    return least(raw_index, lit(num_bins - 1)).cast("int")
