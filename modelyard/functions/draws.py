"""Deterministic pseudorandom values generated by hashing a row's key.

Unlike ``rand``, the results do not depend on partitioning, row order or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from modelyard.functions.scalars import ColumnOrName

DEFAULT_SEED = 42
DOUBLE_BITS = 53


def random_bits(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits that depend only on ``seed`` and ``key_cols``."""
    return xxhash64(lit(seed), *key_cols)


def uniform(low: float, high: float, seed: int, *key_cols: ColumnOrName) -> Column:
    """Sample from the uniform distribution over ``[low, high)``."""
    unit_sample = shiftrightunsigned(
        random_bits(seed, *key_cols), 64 - DOUBLE_BITS
    ) / float(2**DOUBLE_BITS)
    return unit_sample * (high - low) + low
