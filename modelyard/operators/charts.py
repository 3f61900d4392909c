"""Aggregations that reduce chart data to a size suitable for plotting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
)

from modelyard.functions.arrays import feature_at
from modelyard.functions.scalars import bin_index, finite_or_null, is_finite
from modelyard.operators.joins import with_group_stats
from modelyard.operators.splits import TRAINING, VALIDATION

GRID_BINS = 50


def predicted_vs_actual(
    df: DataFrame,
    key: str,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    bins: int = GRID_BINS,
) -> DataFrame:
    """Return ``(actual_bin, predicted_bin, item_count)``, binned separately per ``by`` group.

    Duplicate rows with the same ``key`` are counted once.
    """
    points = df.select(
        *by, key, col(label).alias("actual"), col(prediction).alias("predicted")
    )
    return (
        _with_bins(points, ("actual", "predicted"), by, bins)
        .groupBy(*by, "actual_bin", "predicted_bin")
        .agg(count_distinct(key).alias("item_count"))
    )


def scatter_by_group(
    df: DataFrame,
    features: str,
    group: str,
    x: int = 0,
    y: int = 1,
    bins: int = GRID_BINS,
) -> DataFrame:
    """Bin the features at indices ``x`` and ``y``; return the count and means per group and cell.

    All groups share one grid so that they can be overlaid.
    """
    points = df.withColumns(
        {"x": feature_at(features, x), "y": feature_at(features, y)}
    )
    return (
        _with_bins(points.filter(isnotnull(group)), ("x", "y"), (), bins)
        .groupBy(group, "x_bin", "y_bin")
        .agg(
            count("*").alias("sample_count"),
            avg("x").alias("x_mean"),
            avg("y").alias("y_mean"),
        )
    )


def learning_curves(
    history: DataFrame, metrics: Sequence[str] = ("loss", "accuracy")
) -> DataFrame:
    """Unpivot to one row per run, epoch, ``metric`` and ``subset``, with non-finite values as null."""
    points = [
        struct(
            lit(metric).alias("metric"),
            lit(subset).alias("subset"),
            finite_or_null(column).alias("metric_value"),
        )
        for metric in metrics
        for subset, column in ((TRAINING, metric), (VALIDATION, f"val_{metric}"))
    ]
    return history.select("run_id", "epoch", inline(array(*points)))


def _with_bins(
    points: DataFrame, axes: Sequence[str], by: Sequence[str], bins: int
) -> DataFrame:
    """Drop non-finite points and add ``<axis>_bin``, binned over each group's min-max range."""
    bounds, bin_cols = {}, {}
    for axis in axes:
        points = points.filter(is_finite(axis))
        low, high = f"{axis}_low", f"{axis}_high"
        bounds |= {low: F.min(axis), high: F.max(axis)}
        bin_cols[f"{axis}_bin"] = bin_index(col(axis), col(low), col(high), bins)
    return with_group_stats(points, by, **bounds).withColumns(bin_cols)
