"""Split a corpus into shards of nearly equal byte size using histogram sort.

Every row has a 64-bit sort key. Each histogram round computes the exact byte and row counts below
candidate key boundaries, refining the histogram wherever a splitter is still too far from its target.
These rounds read only keys and sizes; the full rows are shuffled once, at the end.

Identical texts share a key, so a splitter never separates them. A large group of duplicates would keep
a splitter far from its target, so these few groups are assigned to the least-loaded shards first and
the targets are adjusted to compensate.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    when,
)

from modelyard.functions.arrays import array_literal
from modelyard.functions.draws import DEFAULT_SEED, random_bits
from modelyard.llm.batches import offsets_from_sizes, concat_ranges
from modelyard.workspace import materialize, release

# Each round splits every unresolved cell into up to 2 ** PROBE_BITS cells. The fan-out is reduced,
# to a minimum of four, if the round would otherwise collect more than CELLS_PER_ROUND cells.
PROBE_BITS = 8
CELLS_PER_ROUND = 2**17
# A group of identical texts counts as large above this fraction of the target shard size.
LARGE_GROUP_FRACTION = 1 / 64

_LOW_32_BITS_MASK = 2**32 - 1


class _HistogramCell(NamedTuple):
    """The min key, max key, row count and byte size of the rows between two probe keys."""

    low: int
    high: int
    rows: int
    size: int


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    ``size`` is the text's UTF-8 byte length plus one, so 1 for a null or empty text. Rows are in a
    seeded random order in which identical texts are adjacent and share a shard. Only a group larger
    than the target shard size is spread across shards, by id. If ``key`` is given, shards are ranges of
    that key instead; it must be a deterministic bigint column, and nulls are treated as 0. ``slot`` is
    the row's zero-based position within its shard in this order, with ties broken by id.

    Each splitter is within ``tolerance`` times the target shard size of its target, or as close as
    possible without splitting a key. A very long text is therefore never split, and duplicate rows are
    all retained and kept together. Ids may be null, and an empty input gives an empty result.

    Each shard is sorted by several tasks, about ``spark.sql.shuffle.partitions`` in total across all
    shards. The output partitions are these key ranges in order, so ``partitionBy("shard")`` writes
    them without another shuffle.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    text_hash = shiftrightunsigned(random_bits(seed, text_col), 1)
    payload = docs.drop("size", "shard", "slot")
    keyed_df = docs.select(
        (text_hash if key is None else coalesce(key.cast("bigint"), lit(0))).alias(
            "key"
        ),
        shiftrightunsigned(random_bits(seed, id_col), 1).alias("draw"),
        (coalesce(octet_length(text_col), lit(0)).cast("bigint") + 1).alias("size"),
        col(id_col).alias("id"),
        struct(payload["*"]).alias("row"),
    )
    keys = materialize(keyed_df.select("key", "draw", "size"), "shard-keys")
    total_size = keys.agg(F.sum("size")).first()[0] or 0
    shard_size = total_size / n_shards
    group_sizes = (
        _find_large_groups(keys, LARGE_GROUP_FRACTION * shard_size)
        if key is None
        else {}
    )
    key_map, segment_sizes = _assign_large_groups(group_sizes, total_size, n_shards)

    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    targets, tolerances, segment_ids = _compute_range_boundaries(
        segment_sizes, total_size / n_tasks, tolerance * shard_size
    )
    cells, splits = _find_splitters(_remap_keys(keys, key_map), targets, tolerances)
    release(keys)

    nonempty = np.flatnonzero(np.diff(splits))
    shards = segment_ids[nonempty] % n_shards
    row_counts = np.diff(offsets_from_sizes([c.rows for c in cells])[splits])[nonempty]
    shard_order = np.argsort(shards, kind="stable")
    partition_ids = np.argsort(shard_order)
    row_offsets = offsets_from_sizes(row_counts[shard_order])
    shards = shards[shard_order]
    first_slots = row_offsets[:-1] - row_offsets[np.searchsorted(shards, shards)]
    ranged_df = _with_range(
        _remap_keys(keyed_df, key_map), [cells[split].low for split in splits[nonempty]]
    )
    ranged_df = ranged_df.withColumn(
        "range", _lookup_by_range(partition_ids.tolist(), "int")
    )
    row_index = row_number().over(Window.partitionBy("range").orderBy("key", "id")) - 1
    return ranged_df.repartitionById(max(1, len(nonempty)), "range").select(
        "row.*",
        "size",
        _lookup_by_range(shards.tolist(), "int").alias("shard"),
        (_lookup_by_range(first_slots.tolist(), "bigint") + row_index).alias("slot"),
    )


def _find_large_groups(keys: DataFrame, size_threshold: float) -> dict[int, int]:
    """Return the total size of each duplicated key whose rows together exceed ``size_threshold``."""
    groups = keys.groupBy("key").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    return dict(
        groups.filter((col("size") > size_threshold) & (col("rows") > 1))
        .drop("rows")
        .collect()
    )


def _assign_large_groups(
    group_sizes: dict[int, int], total_size: int, n_shards: int
) -> tuple[dict[int, int], np.ndarray]:
    """Greedily assign large groups to the least-loaded shards.

    Returns the old-to-new key mapping and the byte sizes of the segments to split the key space into.
    There is one segment per shard for its large groups, whose new keys are negative, followed by one
    per shard for its remaining capacity. A group too large for any shard is mapped to key 0.
    """
    shards = [(0, shard, []) for shard in range(n_shards)]
    for size, key in sorted(
        ((size, key) for key, size in group_sizes.items()), reverse=True
    ):
        if size * n_shards <= total_size:
            load, shard, shard_keys = shards[0]
            heapq.heapreplace(shards, (load + size, shard, [*shard_keys, key]))
    shards.sort(key=lambda entry: entry[1])
    ordered_keys = [key for *_, shard_keys in shards for key in shard_keys]
    key_map = dict.fromkeys(group_sizes, 0) | {
        key: i << 32 for i, key in enumerate(ordered_keys, -len(ordered_keys))
    }
    loads = np.array([load for load, *_ in shards])
    target_load = (
        (total_size - loads.sum() + np.sort(loads).cumsum())
        / np.arange(1, n_shards + 1)
    ).min()
    return key_map, np.concatenate([loads, np.maximum(target_load - loads, 0)])


def _remap_keys(df: DataFrame, key_map: dict[int, int]) -> DataFrame:
    """Remap and salt the keys of large groups so that several tasks can sort each group."""
    if not key_map:
        return df
    old_keys, new_keys = map(list, zip(*sorted(key_map.items()), strict=True))
    base_key = _lookup_by_range(new_keys, "bigint")
    salt = col("draw")
    salted_key = when(
        base_key < 0, base_key + salt.bitwiseAND(_LOW_32_BITS_MASK)
    ).otherwise(salt)
    key = when(
        col("key") == _lookup_by_range(old_keys, "bigint"), salted_key
    ).otherwise(col("key"))
    return _with_range(df, old_keys).withColumn("key", key)


def _compute_range_boundaries(
    segment_sizes: np.ndarray, range_size: float, tolerance_bytes: float
) -> tuple[np.ndarray, ...]:
    """Return the target byte offset and tolerance of each range boundary, and each range's segment id."""
    range_counts = np.ceil(segment_sizes / (range_size or 1)).astype(np.int64)
    segment_ids = np.repeat(np.arange(len(segment_sizes)), range_counts)
    index_in_segment = concat_ranges(0, range_counts)
    sizes = segment_sizes[segment_ids] / range_counts[segment_ids]
    targets = (
        np.append(0, segment_sizes.cumsum())[segment_ids] + index_in_segment * sizes
    )
    # Boundaries within a segment only parallelize the sort, so they can be approximate.
    is_group_boundary = targets <= segment_sizes[: len(segment_sizes) // 2].sum()
    tolerances = np.where(
        index_in_segment > 0, sizes / 4, np.where(is_group_boundary, 0, tolerance_bytes)
    )
    return (
        np.append(targets, round(segment_sizes.sum())),
        np.append(tolerances, 0),
        segment_ids,
    )


def _find_splitters(
    keys: DataFrame, targets: np.ndarray, tolerances: np.ndarray
) -> tuple[list[_HistogramCell], np.ndarray]:
    """Return the histogram cells in key order and the number of cells below each boundary."""
    cells = _refine_histogram(keys, [_HistogramCell(-(2**63), 2**63 - 1, 0, 0)])
    while cells:
        offsets = offsets_from_sizes([cell.size for cell in cells])
        cell_idx = np.searchsorted(offsets[1:-1], targets, side="right")
        splits = cell_idx + (
            offsets[cell_idx + 1] - targets < targets - offsets[cell_idx]
        )
        out_of_tolerance = {
            cells[i] for i in cell_idx[np.abs(offsets[splits] - targets) > tolerances]
        }
        to_refine = {cell for cell in out_of_tolerance if cell.low < cell.high}
        if not to_refine:
            return cells, splits
        cells = sorted(
            [*(set(cells) - to_refine), *_refine_histogram(keys, sorted(to_refine))]
        )
    return [], np.zeros(len(targets), int)


def _refine_histogram(
    keys: DataFrame, cells: list[_HistogramCell]
) -> list[_HistogramCell]:
    """Split ``cells`` at evenly spaced probe keys and aggregate the rows in each new cell."""
    span_bits = [((cell.low ^ cell.high) % 2**64).bit_length() for cell in cells]
    probe_bits = min(
        PROBE_BITS, max(2, (CELLS_PER_ROUND // len(cells)).bit_length() - 1)
    )
    shift = _lookup_by_range([max(0, bits - probe_bits) for bits in span_bits], "int")
    lows = [cell.low for cell in cells]
    highs = [cell.high for cell in cells]
    in_cell = col("key").between(
        _lookup_by_range(lows, "bigint"), _lookup_by_range(highs, "bigint")
    )
    # Group rows outside the cells under null: a filter would be pushed down into each binary search step.
    probe = when(in_cell, call_function("shiftright", col("key"), shift)).alias("probe")
    histogram = (
        _with_range(keys, lows)
        .groupBy("range", probe)
        .agg(F.min("key"), F.max("key"), count("*"), F.sum("size"))
    )
    return sorted(
        _HistogramCell(*row[2:]) for row in histogram.collect() if row.probe is not None
    )


def _with_range(df: DataFrame, lower_bounds: list[int]) -> DataFrame:
    """Add ``range``, the index of the last lower bound <= ``key`` (0 if none), using binary search."""
    bounds_array = array_literal(lower_bounds, "bigint")
    df = df.withColumn("range", lit(0))
    for power in reversed(range(len(lower_bounds).bit_length())):
        candidate = col("range") + 2**power
        should_advance = get(bounds_array, candidate) <= col("key")
        df = df.withColumn(
            "range", when(should_advance, candidate).otherwise(col("range"))
        )
    return df


def _lookup_by_range(values: list[int], data_type: str) -> Column:
    return get(array_literal(values, data_type), col("range"))
