"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lead,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)

BROADCAST_ROWS = 5_000
BROADCAST_BYTES = 16 * 2**20


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per ``key`` and its frequency in ``count_col``.

    The most frequent keys, up to the broadcast limits, use a broadcast join. Any remaining keys
    use a shuffle join, and none of them is frequent enough to cause skew.
    Rows with a null key also bypass the shuffle.
    """
    hot_rows, has_all_keys = _collect_hot_keys(lookup_df, count_col)
    hot_df = broadcast(
        df.sparkSession.createDataFrame(hot_rows, lookup_df.drop(count_col).schema)
    )
    if has_all_keys:
        joined_df = df.join(hot_df, key, "left")
    else:
        is_hot = col("_hot").isNotNull() | col(key).isNull()
        flagged_df = df.join(hot_df.withColumn("_hot", lit(True)), key, "left")
        cold_df = (
            flagged_df.filter(~is_hot)
            .select(*df.columns)
            .join(lookup_df.drop(count_col), key, "left")
        )
        joined_df = flagged_df.filter(is_hot).drop("_hot").unionByName(cold_df)
    return joined_df.select(
        *df.columns, *(name for name in hot_df.columns if name != key)
    )


def with_group_stats(df: DataFrame, by: Sequence[str], **stats: Column) -> DataFrame:
    """Add per-group aggregates like a window function, without sending a whole group to one task."""
    aggregates = [stat.alias(name) for name, stat in stats.items()]
    if not by:
        global_stats_df = df.agg(*aggregates)
        values = zip(global_stats_df.schema, global_stats_df.first(), strict=True)
        return df.withColumns(
            {f.name: lit(value).cast(f.dataType) for f, value in values}
        )
    keyed_df = df.withColumn("_group", struct(*by))
    stats_df = df.groupBy(*by).agg(count("*").alias("_rows"), *aggregates)
    stats_df = stats_df.select(struct(*by).alias("_group"), "_rows", *stats)
    return skew_aware_left_join(keyed_df, stats_df, "_group", "_rows").drop("_group")


def _collect_hot_keys(lookup_df: DataFrame, count_col: str) -> tuple[pa.Table, bool]:
    """Collect only the hottest rows within the broadcast limits, and report whether all rows fit."""
    output_cols = lookup_df.drop(count_col).columns
    top_df = lookup_df.orderBy(desc(count_col)).limit(BROADCAST_ROWS)
    # The limit has already moved these rows into a single partition.
    window = Window.partitionBy("_partition").orderBy(desc(count_col))
    row_bytes = octet_length(to_json(struct(*output_cols)))
    sized_df = top_df.withColumn("_partition", spark_partition_id()).select(
        *output_cols,
        F.sum(row_bytes)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_bytes"),
        lead("_partition").over(window).isNull().alias("_is_last"),
    )
    rows = sized_df.filter(col("_bytes") <= BROADCAST_BYTES).toArrow()
    fits_byte_limit = (
        any(rows["_is_last"].to_pylist()) if len(rows) else lookup_df.isEmpty()
    )
    return rows.select(output_cols), fits_byte_limit and len(rows) < BROADCAST_ROWS
