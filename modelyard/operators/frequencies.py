"""Value frequencies: exact counts and modes, and single-pass sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from modelyard.operators.columns import drop_missing, present_value
from modelyard.operators.ranking import with_group_row_number

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
SKETCH_PRECISION_BITS = 14


class Mode(NamedTuple):
    value: Any
    frequency: int


def count_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``(column_name, column_value, frequency)`` for non-missing values in same-type columns."""
    values = [present_value(df, name).alias(name) for name in cols]
    long_df = df.unpivot([], values, "column_name", "column_value")
    non_null_df = long_df.filter(isnotnull("column_value"))
    return non_null_df.groupBy(*long_df.columns).agg(count("*").alias("frequency"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``count_values`` with a per-column ``sort_no``: most frequent first, ties by value."""
    order = [desc("frequency"), "column_value"]
    ranked_df = with_group_row_number(
        count_values(df, cols), ["column_name"], order, "sort_no"
    )
    return ranked_df.drop("group_size")


def column_mode(df: DataFrame, cols: Sequence[str]) -> dict[str, Mode]:
    """Return each column's mode (the smallest on ties), or ``(None, 0)`` if it has no values.

    Counting first keeps this distributed, whereas Spark's ``mode`` holds all values in one buffer.
    """
    most_frequent = F.min(struct((-F.col("frequency")).alias("rarity"), "column_value"))
    rows = count_values(df, cols).groupBy("column_name").agg(most_frequent).collect()
    modes = {name: Mode(value, -neg_frequency) for name, (neg_frequency, value) in rows}
    return {name: modes.get(name, Mode(None, 0)) for name in cols}


def approx_frequent_values(df: DataFrame, col: str, support: float) -> DataFrame:
    """Return all values in at least ``support`` of the non-missing rows, and none below half that.

    The error in ``approx_count`` is less than ``support / 4`` of those rows. Only one fixed-size
    sketch per task is shuffled.
    """
    sketch = expr(
        f"approx_top_k(`{col}`, {math.ceil(2 / support)}, {math.ceil(16 / support)})"
    )
    summary = drop_missing(df, [col]).agg(
        count("*").alias("total"), sketch.alias("top")
    )
    return (
        summary.select("total", inline("top"))
        .filter(F.col("count") >= F.col("total") * (0.75 * support))
        .select(F.col("item").alias(col), F.col("count").alias("approx_count"))
    )


def approx_distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value_count, approx_distinct)`` in one pass, without shuffling values."""
    summaries = []
    for name in cols:
        value = present_value(df, name)
        # Hash first, because the sketch ignores empty strings and supports only some types.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION_BITS
        )
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("value_count"),
                hll_sketch_estimate(sketch).alias("approx_distinct"),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
