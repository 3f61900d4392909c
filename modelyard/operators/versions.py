"""Deduplicate and merge records, keeping the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def get_latest_records(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` per key, treating a null version as the oldest.

    Uses an aggregation, so each task shuffles only one row per key, however many duplicates it has.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*version)).alias("_row")
    )
    return latest.select(*key, "_row.*").select(*df.columns)


def merge_latest_records(
    base: DataFrame, changes: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``base``, which must have unique keys, keeping the latest versions.

    Conflicts are resolved using only keys and versions, so the other base columns are read once.
    If the changed keys are small enough for Spark to broadcast, the base is not shuffled at all.
    """

    def select_versions(df: DataFrame) -> DataFrame:
        return df.select(struct(*key).alias("_key"), struct(*version).alias("_version"))

    changes = get_latest_records(changes, key, version)
    keys_match = [col(name) == col("_key")[name] for name in key]
    left_version = struct(*version)
    right_version = col("_version")
    base_versions = select_versions(
        base.join(changes.select(*key), list(key), "left_semi")
    )
    unchanged = base.join(
        select_versions(changes),
        [*keys_match, left_version < right_version],
        "left_anti",
    )
    return unchanged.unionByName(
        changes.join(
            base_versions, [*keys_match, left_version <= right_version], "left_anti"
        )
    )
