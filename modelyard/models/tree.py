"""Entropy-based decision tree classifier, trained level by level from aggregated class counts.

MLlib's tree has no minimum sample count for splitting a node, and merges sibling leaves that
predict the same class. Both change the reported nodes and feature importances, so it is not used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    get,
    lead,
    least,
    lit,
    log2,
    posexplode,
    size,
    struct,
    when,
)

from modelyard.functions.arrays import all_finite, array_literal
from modelyard.models.base import Model
from modelyard.session import create_local_df
from modelyard.workspace import materialize, release

# Each feature is partitioned into value ranges of about this many distinct rows, with cumulative
# sums computed per range. This only controls parallelism and has no effect on the fitted tree.
ROWS_PER_RANGE = 500_000


class Node(NamedTuple):
    """Node ``k`` sends rows with ``feature <= threshold`` to node ``2k``, others to ``2k + 1``."""

    node_no: int
    class_counts: list[int]
    feature: int | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        return self.node_no.bit_length() - 1

    @property
    def samples(self) -> int:
        return sum(self.class_counts)

    @property
    def majority(self) -> int:
        """The most frequent class. Ties go to the lowest class code."""
        return self.class_counts.index(max(self.class_counts))

    @property
    def entropy(self) -> float:
        probabilities = [count / self.samples for count in self.class_counts if count]
        return sum(p * math.log2(1 / p) for p in probabilities)


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted tree, root (node 1) first. If fitted on no rows, it is empty and predicts null."""

    features: list[str]
    nodes: list[Node]

    def __post_init__(self) -> None:
        self.nodes[:] = map(Node._make, self.nodes)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: the leaf's majority class, or null if a feature is missing."""
        node_classes = array_literal([node.majority for node in self.nodes], "bigint")
        return (
            self.locate(df)
            .withColumn("prediction", get(node_classes, "leaf"))
            .drop("leaf")
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``leaf`` that each row reaches, as an index into ``nodes``.

        Traversal uses lookups in array literals. With nested conditions, a tree of this size
        would generate a method too large for the JVM to compile.
        """
        node_index = {node.node_no: i for i, node in enumerate(self.nodes)}
        feature = array_literal([node.feature for node in self.nodes], "int")
        threshold = array_literal([node.threshold for node in self.nodes], "double")
        left, right = (
            array_literal(
                [node_index.get(2 * no + side, i) for no, i in node_index.items()],
                "int",
            )
            for side in (0, 1)
        )

        def descend(index: Column, _: Column) -> Column:
            goes_left = get("_values", get(feature, index)) <= get(threshold, index)
            return when(goes_left, get(left, index)).otherwise(get(right, index))

        levels = array_repeat(
            lit(0), max((node.depth for node in self.nodes), default=0)
        )
        leaf = when(all_finite("_values"), aggregate(levels, lit(0), descend))
        assembled_df = df.withColumn(
            "_values", array(*self.features).cast("array<double>")
        )
        return assembled_df.withColumn("leaf", leaf).drop("_values")

    def prediction_at(self, depth: Column, leaf: Column) -> Column:
        """Return the prediction for rows in ``leaf`` if the tree were truncated at ``depth``."""
        majority = {node.node_no: node.majority for node in self.nodes}
        path_predictions = [
            [
                majority[node.node_no >> levels_up]
                for levels_up in range(node.depth, -1, -1)
            ]
            for node in self.nodes
        ]
        path = get(array_literal(path_predictions, "array<bigint>"), leaf)
        return get(path, least(depth, size(path) - 1))


def fit_tree(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    max_depth: int = 8,
    min_samples_split: int = 5,
) -> TreeModel:
    """Fit a tree on zero-based class codes and numeric features with no missing values.

    Each node evaluates every midpoint between consecutive feature values, regardless of
    cardinality. Rows with identical features are pre-aggregated into class counts for training.
    """
    max_class = df.agg(F.max(target)).first()[0]
    if max_class is None:
        return TreeModel(list(features), [])
    class_cols = [f"_class_{code}" for code in range(max(int(max_class), 1) + 1)]
    counts = [
        count_if(col(target) == code).alias(name)
        for code, name in enumerate(class_cols)
    ]
    feature_cols = [col(name).cast("double").alias(name) for name in features]
    counts_df = materialize(df.groupBy(*feature_cols).agg(*counts), "tree-counts")
    distinct_rows, *class_counts = counts_df.agg(
        F.count("*"), *map(F.sum, class_cols)
    ).first()
    range_count = math.ceil(distinct_rows / ROWS_PER_RANGE)
    bucketed_df = _with_range_ids(counts_df, features, range_count)

    find_best_splits = _make_split_finder(features, class_cols, range_count)
    nodes = [Node(1, class_counts)]
    for depth in range(max_depth):
        splittable = [
            node.depth == depth
            and node.samples >= min_samples_split
            and node.entropy > 0
            for node in nodes
        ]
        if not any(splittable):
            break
        leaf_df = TreeModel(list(features), nodes).locate(bucketed_df)
        for i, (feature, threshold, left, right) in find_best_splits(
            leaf_df, splittable
        ).items():
            nodes[i] = nodes[i]._replace(feature=feature, threshold=threshold)
            nodes += [
                Node(2 * nodes[i].node_no, left),
                Node(2 * nodes[i].node_no + 1, right),
            ]
    release(counts_df)
    return TreeModel(list(features), nodes)


def tree_nodes(
    spark: SparkSession,
    model: TreeModel,
    class_names: Sequence[str],
    max_depth: int = 4,
) -> DataFrame:
    """Return each node up to ``max_depth`` with its split, counts, entropy in bits and class."""
    rows = [
        (
            node.node_no,
            node.depth,
            None if node.feature is None else model.features[node.feature],
            node.threshold,
            node.samples,
            node.class_counts,
            node.entropy,
            class_names[node.majority],
        )
        for node in model.nodes
        if node.depth <= max_depth
    ]
    schema = (
        "node_no bigint, depth int, feature_name string, threshold double, samples bigint, "
        "class_counts array<bigint>, entropy double, class_name string"
    )
    return create_local_df(spark, rows, schema)


def feature_importances(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return normalized, sample-weighted information gain per feature, ranked highest first."""
    impurity = {node.node_no: node.entropy * node.samples for node in model.nodes}
    gains = dict.fromkeys(model.features, 0.0)
    for node_no, _, feature, _ in model.nodes:
        if feature is not None:
            child_impurity = impurity[2 * node_no] + impurity[2 * node_no + 1]
            if not math.isclose(child_impurity, impurity[node_no], rel_tol=1e-12):
                gains[model.features[feature]] += impurity[node_no] - child_impurity
    total = sum(gains.values()) or 1.0
    ranked = sorted(gains, key=lambda name: (-gains[name], name))
    rows = [(name, gains[name] / total, rank) for rank, name in enumerate(ranked, 1)]
    return create_local_df(
        spark, rows, "feature_name string, importance double, sort_no int"
    )


def _with_range_ids(
    df: DataFrame, features: Sequence[str], range_count: int
) -> DataFrame:
    """Add ``_ranges``, an array with the row's approximate quantile bucket for each feature."""
    if range_count == 1:
        return df.withColumn("_ranges", array_literal([0] * len(features), "double"))
    probabilities = [i / range_count for i in range(1, range_count)]
    quantiles = df.approxQuantile(list(features), probabilities, 0.1 / range_count)
    splits = [[-math.inf, *sorted(set(edges)), math.inf] for edges in quantiles]
    range_cols = [f"_range_{i}" for i in range(len(features))]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=range_cols
    )
    return bucketizer.transform(df).withColumn("_ranges", array(*range_cols))


def _make_split_finder(
    features: Sequence[str], class_cols: Sequence[str], range_count: int
) -> Callable[[DataFrame, list[bool]], dict]:
    """Build a function that finds the best split of each splittable ``leaf`` from class counts.

    A split is a tuple of feature index, threshold, left class counts and right class counts.
    Ties go to the first feature and the lowest threshold.
    """
    range_keys = ["leaf", "feature", "range"]
    split_cols = _split_count_columns(
        class_cols, Window.partitionBy(*range_keys).orderBy("value")
    )
    left, right = (
        [col(f"{name}_{side}") for name in class_cols] for side in ("left", "right")
    )
    value = col("value")
    next_value = col("next_value")
    midpoint = value / 2 + next_value / 2
    split = struct(
        (_weighted_entropy(left) + _weighted_entropy(right)).alias("disorder"),
        "feature",
        when(midpoint == next_value, value).otherwise(midpoint).alias("threshold"),
        array(*left).alias("left"),
        array(*right).alias("right"),
    )
    class_sums = [F.sum(name).alias(name) for name in class_cols]
    offset_cols = _range_offset_columns(class_cols)
    default_offsets = dict.fromkeys(offset_cols, lit(0)) | {"value_after": lit(None)}

    def find_best_splits(
        leaf_df: DataFrame, splittable: list[bool]
    ) -> dict[int, tuple]:
        # A filter on the leaf would be pushed down and traverse the tree a second time per row.
        values = when(
            get(array_literal(splittable, "boolean"), "leaf"), array(*features)
        )
        exploded = posexplode(values).alias("feature", "value")
        counts = (
            leaf_df.select("leaf", "_ranges", *class_cols, exploded)
            .groupBy(
                "leaf", "feature", get("_ranges", "feature").alias("range"), "value"
            )
            .agg(*class_sums)
        )
        if range_count > 1:
            totals = counts.groupBy(*range_keys).agg(
                *class_sums, F.min("value").alias("value")
            )
            offsets = totals.withColumns(offset_cols).select(*range_keys, *offset_cols)
            counts = counts.join(offsets, range_keys)
        else:
            counts = counts.withColumns(default_offsets)
        split_points = counts.withColumns(split_cols).filter(next_value.isNotNull())
        candidates = split_points.select(*range_keys, split.alias("split"))
        # With one range, collect one candidate per leaf and feature: few rows, and no final shuffle.
        best_df = candidates.groupBy(
            *(["leaf"] if range_count > 1 else range_keys)
        ).agg(F.min("split"))
        best_splits = {}
        for leaf, candidate in sorted(best_df.drop("feature", "range").collect()):
            best_splits.setdefault(leaf, candidate[1:])
        return best_splits

    return find_best_splits


def _split_count_columns(
    class_cols: Sequence[str], value_window: WindowSpec
) -> dict[str, Column]:
    """Build columns for the next value and the left/right class counts of a split after each value.

    They are added as named columns because Spark recomputes a window expression at each use.
    """
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {"next_value": coalesce(lead("value").over(value_window), "value_after")}
    for name in class_cols:
        cumsum = F.sum(name).over(running_window)
        columns[f"{name}_left"] = col(f"{name}_before") + cumsum
        columns[f"{name}_right"] = (
            col(f"{name}_after") + F.sum(name).over(full_window) - cumsum
        )
    return columns


def _range_offset_columns(class_cols: Sequence[str]) -> dict[str, Column]:
    """Build columns for the class counts before and after each range, and the next range's minimum."""
    full_window = Window.partitionBy("leaf", "feature")
    running_window = full_window.orderBy("range")
    columns = {"value_after": lead("value").over(running_window)}
    for name in class_cols:
        columns[f"{name}_before"] = F.sum(name).over(running_window) - col(name)
        columns[f"{name}_after"] = F.sum(name).over(full_window) - F.sum(name).over(
            running_window
        )
    return columns


def _weighted_entropy(counts: Sequence[Column]) -> Column:
    """Return the entropy of the class counts, weighted by their total."""
    total = sum(counts)
    return sum(
        when(count > 0, count * log2(total / count)).otherwise(0) for count in counts
    )
