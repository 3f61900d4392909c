"""Column expressions for feature and probability arrays."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_insert,
    array_max,
    array_position,
    array_repeat,
    from_json,
    get,
    lit,
    size,
)

from modelyard.functions.scalars import ColumnOrName, as_column


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def feature_at(features: ColumnOrName, index: Column | int) -> Column:
    """Return the element at the zero-based ``index``, or null if the array is null or too short."""
    return get(features, index)


def all_finite(values: ColumnOrName) -> Column:
    """Return true if the array has no null, NaN or infinite elements, and false otherwise.

    Null elements are detected because they make ``array_contains`` return null. It is used instead
    of ``forall`` because it supports whole-stage code generation.
    """
    has_non_finite = (
        array_contains(values, math.nan)
        | array_contains(values, math.inf)
        | array_contains(values, -math.inf)
    )
    return has_non_finite.eqNullSafe(False)


def is_complete(features: ColumnOrName, width: int) -> Column:
    """Return true if the array has exactly ``width`` elements, all finite, and false otherwise."""
    return all_finite(features) & (size(features) == width)


def dot(features: ColumnOrName, weights: Sequence[float]) -> Column:
    terms = (
        feature_at(features, index) * weight for index, weight in enumerate(weights)
    )
    return sum(terms, lit(0.0))


def top_class(probabilities: ColumnOrName) -> Column:
    """Return the zero-based argmax of ``probabilities``, using the first index on ties."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def confidence_pct(probabilities: ColumnOrName) -> Column:
    return array_max(probabilities) * 100


def one_hot(class_index: ColumnOrName, num_classes: int) -> Column:
    """One-hot encode the zero-based ``class_index`` as an array of length ``num_classes``."""
    class_index = as_column(class_index).cast("int")
    return array_insert(array_repeat(lit(0), num_classes - 1), class_index + 1, lit(1))
