"""Exact and approximate medians of many features at once. Non-finite values are ignored.

Spark's ``median`` holds all distinct values of a feature in one buffer. Here, each pass builds a
histogram and keeps the bucket containing the median, which reduces the candidates by a factor of
about 1,000. Only bucket statistics are shuffled and collected.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    get,
    inline,
    lit,
    log2,
    percentile_approx,
    posexplode,
    signum,
    struct,
)

from modelyard.functions.arrays import array_literal, feature_at
from modelyard.functions.scalars import (
    ColumnOrName,
    bin_index,
    finite_or_null,
    is_finite,
)

BUCKETS_PER_DOUBLING = 32
BUCKETS_PER_PASS = 2_048


class Median(NamedTuple):
    value_count: int
    value: float | None


class _Bucket(NamedTuple):
    low: float
    high: float
    count: int


def array_medians(df: DataFrame, features: ColumnOrName, width: int) -> list[Median]:
    """Compute the exact median at each of the first ``width`` array positions.

    The median is the mean of the two middle values for an even count, and None for no values.
    """
    values_df = df.select(posexplode(features).alias("position", "value"))
    values_df = values_df.filter(is_finite("value") & (col("position") < width))
    histograms = _collect_histograms(values_df, _log_scale_bucket(col("value")))
    totals = [
        sum(bucket.count for bucket in histograms.get(pos, ())) for pos in range(width)
    ]
    medians = [None] * width
    rank_offsets = [0] * width
    while histograms:
        unresolved = {}
        for pos, buckets in histograms.items():
            lower_rank, upper_rank = (totals[pos] + 1) // 2, totals[pos] // 2 + 1
            cum_counts = list(
                accumulate(
                    (bucket.count for bucket in buckets), initial=rank_offsets[pos]
                )
            )
            lower, upper = (
                _value_at_rank(rank, buckets, cum_counts)
                for rank in (lower_rank, upper_rank)
            )
            if lower is None or upper is None:
                median_index = bisect_left(cum_counts, lower_rank) - 1
                unresolved[pos], rank_offsets[pos] = (
                    buckets[median_index],
                    cum_counts[median_index],
                )
            else:
                medians[pos] = lower if lower == upper else lower / 2 + upper / 2
        histograms = (
            _refine_histograms(values_df, unresolved, width) if unresolved else {}
        )
    return list(map(Median, totals, medians))


def column_median(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each numeric column."""
    medians = array_medians(df, array(*cols).cast("array<double>"), len(cols))
    return {name: median.value for name, median in zip(cols, medians, strict=True)}


def approx_array_medians(
    df: DataFrame, features: str, width: int, rank_error: float = 0.0005
) -> DataFrame:
    """Return ``(feature_no, value_count, median_value)`` in one pass, within ``rank_error * n`` ranks."""
    summaries = []
    for position in range(width):
        value = finite_or_null(feature_at(features, position))
        median = percentile_approx(value, 0.5, int(1 / rank_error))
        summaries.append(
            struct(
                lit(position).alias("feature_no"),
                F.count(value).alias("value_count"),
                median.alias("median_value"),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _log_scale_bucket(value: Column) -> Column:
    """Assign ordered log-scale buckets, which need no known range and are robust to outliers."""
    log_magnitude = log2(F.abs(value)) + 1_075  # Positive even for the smallest double.
    return coalesce(floor(signum(value) * log_magnitude * BUCKETS_PER_DOUBLING), lit(0))


def _collect_histograms(
    values_df: DataFrame, bucket: Column
) -> dict[int, list[_Bucket]]:
    bucketed = values_df.groupBy("position", bucket.alias("bucket"))
    bucketed = bucketed.agg(F.min("value"), F.max("value"), F.count("*")).drop("bucket")
    columns = [column.to_pylist() for column in bucketed.toArrow().columns]
    histograms = defaultdict(list)
    for position, *bucket_stats in sorted(zip(*columns, strict=True)):
        histograms[position].append(_Bucket(*bucket_stats))
    return histograms


def _refine_histograms(
    values_df: DataFrame, kept: dict[int, _Bucket], width: int
) -> dict[int, list[_Bucket]]:
    lows = [kept[pos].low if pos in kept else None for pos in range(width)]
    highs = [kept[pos].high if pos in kept else None for pos in range(width)]
    low, high = (
        get(array_literal(bounds, "double"), "position") for bounds in (lows, highs)
    )
    candidates = values_df.filter(col("value").between(low, high))
    return _collect_histograms(
        candidates, bin_index(col("value"), low, high, BUCKETS_PER_PASS)
    )


def _value_at_rank(
    rank: int, buckets: list[_Bucket], cum_counts: list[int]
) -> float | None:
    """Return the value at a 1-based rank, or None if its bucket's bounds do not determine it."""
    index = bisect_left(cum_counts, rank) - 1
    bucket = buckets[index]
    if rank == cum_counts[index] + 1 or bucket.low == bucket.high:
        return bucket.low
    return bucket.high if rank == cum_counts[index + 1] else None
