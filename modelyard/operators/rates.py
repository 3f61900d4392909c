"""Rates and ratios per group."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from modelyard.operators.columns import drop_missing


def event_rate(
    df: DataFrame,
    group_cols: Sequence[str],
    outcome: str,
    event: Any,
    fill_zero: bool = False,
) -> DataFrame:
    """Compute ``total`` rows, ``events`` (rows whose outcome is ``event``) and ``rate_pct`` per group.

    Rows with a missing group or outcome are dropped. A group without events has a null rate, or 0
    with ``fill_zero``. Uses a single aggregation, so it also supports streaming DataFrames.
    """
    counts = (
        drop_missing(df, [*group_cols, outcome])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("total"), count_if(F.col(outcome) == event).alias("events")
        )
    )
    rate = F.col("events") / F.col("total") * 100
    return counts.withColumn(
        "rate_pct", rate if fill_zero else when(F.col("events") > 0, rate)
    )


def join_with_ratio(
    left: DataFrame, right: DataFrame, key: str, numerator: str, denominator: str
) -> DataFrame:
    """Full outer join two tables with unique keys and add ``ratio``, null for unmatched keys."""
    return left.join(right, key, "full").withColumn(
        "ratio", try_divide(numerator, denominator)
    )


def find_missing_groups(
    df: DataFrame, col: str, required: Sequence[Any], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``required`` values missing from ``col``, per ``by`` group or overall."""
    seen_values = collect_set(when(F.col(col).isin(*required), F.col(col)))
    missing_values = array_except(lit(list(required)), "_seen")
    return (
        df.groupBy(*by)
        .agg(seen_values.alias("_seen"))
        .select(*by, explode(missing_values).alias(col))
    )
