"""A cheap bitmap filter that prunes candidate set pairs before token comparison, with no false negatives.

Each token toggles one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower
bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
Bitmaps use two to four bits per token. A pair is compared at the bitmap width of the smaller set's
*tier*, a size bucket that starts at ``2 ** tier``.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, bit_count, zip_with

from modelyard.tasks import Batches, map_batches

_BITMAPS_SCHEMA = "node bigint, size bigint, tier bigint, is_own_tier boolean, unshared bigint, bits array<bigint>"


def build_set_bitmaps(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one bitmap row per ``(node, size, tokens)`` set for each tier in which it could have a match.

    ``unshared`` counts the tokens omitted from ``tokens`` because they occur in no other set.
    """
    return map_batches(
        sets_df.select("node", "size", "tokens"),
        partial(_compute_bitmaps, threshold),
        _BITMAPS_SCHEMA,
    )


def passes_bitmap_filter(left: Column, right: Column, threshold: Fraction) -> Column:
    """Return false if two same-tier :func:`build_set_bitmaps` rows cannot reach the Jaccard ``threshold``."""
    xor_counts = zip_with(
        left.bits, right.bits, lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    min_distance = aggregate(
        xor_counts, left.unshared + right.unshared, lambda acc, count: acc + count
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    return min_distance * (denominator + numerator) <= (
        left["size"] + right["size"]
    ) * (denominator - numerator)


def _compute_bitmaps(threshold: Fraction, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        rows = []
        for node, size, tokens in zip(
            batch["node"].to_pylist(), batch["size"].to_pylist(), batch["tokens"]
        ):
            own_tier = size.bit_length() - 1
            for tier in range(
                math.ceil(threshold * size).bit_length() - 1, own_tier + 1
            ):
                width = max(64, 4 << tier)
                toggle_counts = np.bincount(
                    tokens.values.to_numpy() % width, minlength=width
                )
                bits = np.packbits(toggle_counts % 2).view(np.int64)
                rows.append(
                    (node, size, tier, tier == own_tier, size - len(tokens), bits)
                )
        column_names = [column.split()[0] for column in _BITMAPS_SCHEMA.split(", ")]
        yield pa.record_batch(list(zip(*rows, strict=True)), column_names)
