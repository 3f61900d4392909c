"""Reproducible splits and batches of an exact size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from modelyard.functions.draws import DEFAULT_SEED, random_bits
from modelyard.operators.joins import skew_aware_left_join
from modelyard.operators.ranking import with_group_row_number

TRAIN, TEST = "train", "test"
TRAINING, VALIDATION = "training", "validation"
BATCH_SIZE = 32

# The radix selection that finds the test cutoff extends the prefix of the random draws by
# BITS_PER_PASS bits per pass, until at most SORTED_ROWS candidates are left to sort.
BITS_PER_PASS = 10
SORTED_ROWS = 20_000


def train_test_split(
    df: DataFrame, key: Sequence[str], test_size: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(test_size * n)`` random rows, else ``train``.

    The test rows are those with the smallest random draws, so the split depends only on the seed
    and the set of keys, which must be unique. The cutoff is found by radix selection over the
    keys' draws; the full rows are neither sorted nor shuffled.
    """
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    sort_cols = [random_bits(seed, *key).alias("_draw"), *key]
    draws = df.select(*sort_cols)
    prefix_counts = _count_by_prefix(draws, BITS_PER_PASS)
    test_count = math.ceil(Fraction(str(test_size)) * sum(prefix_counts.values()))
    if not test_count:
        return df.withColumn("split", lit(TRAIN))
    is_test = struct(*sort_cols) <= _row_at_rank(draws, prefix_counts, test_count)
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows that ``train_test_split`` assigned to ``split``."""
    return df.filter(col("split") == split)


def split_per_class(
    df: DataFrame, label: str, key: str, fraction: float = 0.2
) -> DataFrame:
    """Add ``subset``: per class, the first ``floor(fraction * n)`` rows by key are validation.

    Only the keys are sorted, to find each class's cutoff key. The full rows are not sorted.
    """
    exact_fraction = Fraction(str(fraction))
    numbered = with_group_row_number(df.select(label, key), [label], [key], "place")
    cutoff_rank = expr(
        f"group_size * {exact_fraction.numerator}BD div {exact_fraction.denominator}"
    )
    cutoff_keys = numbered.filter(col("place") == cutoff_rank).select(
        label, "group_size", col(key).alias("_last")
    )
    subset = when(col(key) <= col("_last"), VALIDATION).otherwise(TRAINING)
    return (
        skew_aware_left_join(df, cutoff_keys, label, "group_size")
        .withColumn("subset", subset)
        .drop("_last")
    )


def assign_batches(
    df: DataFrame, key: str, batch_size: int = BATCH_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly order the rows of each ``epoch`` and add 0-based ``batch_no`` and ``slot_no``.

    Only an epoch's last batch may be partial. The order depends on the seed, epoch and keys.
    """
    order_by = [random_bits(seed, "epoch", key), key]
    row_index = col("_place") - 1
    return with_group_row_number(df, ["epoch"], order_by, "_place").select(
        *df.columns,
        floor(row_index / batch_size).alias("batch_no"),
        (row_index % batch_size).cast("int").alias("slot_no"),
    )


def repeat_per_epoch(df: DataFrame, epochs: int) -> DataFrame:
    """Repeat every row once per epoch, adding a 1-based ``epoch`` column."""
    return df.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))


def _draw_prefix(bits: int) -> Column:
    return shiftright("_draw", 64 - bits)


def _count_by_prefix(draws: DataFrame, bits: int) -> dict[int, int]:
    return dict(sorted(draws.groupBy(_draw_prefix(bits)).count().collect()))


def _row_at_rank(draws: DataFrame, prefix_counts: dict[int, int], rank: int) -> Column:
    """Return the draw and key at the given 1-based rank as a struct literal."""
    bits = BITS_PER_PASS
    while True:
        for prefix, count in prefix_counts.items():
            if rank <= count:
                break
            rank -= count
        draws = draws.filter(_draw_prefix(bits) == prefix)
        bits += BITS_PER_PASS
        if count <= SORTED_ROWS or bits > 64:
            break
        prefix_counts = _count_by_prefix(draws, bits)
    row = draws.orderBy(*draws.columns).offset(rank - 1).first()
    values = zip(row, draws.schema, strict=True)
    return struct(*(lit(value).cast(f.dataType).alias(f.name) for value, f in values))
