"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from modelyard.tasks import Batches, map_batches
from modelyard.workspace import materialize, release


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-root node; the root is the component's smallest node id.

    ``input_edges_df`` must have two non-null bigint columns. Each batch is first contracted locally.
    Each iteration then hooks nodes to their minimum neighbour and shortcuts paths (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). No step collects a
    component or an adjacency list, and all join inputs are materialized, so adaptive query execution
    can split the skewed partitions of high-degree nodes across tasks.
    """
    contracted_df = map_batches(
        input_edges_df, _contract_edges, "node bigint, parent bigint"
    )
    edges_df = materialize(contracted_df, "edges")
    while True:
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")), "parents"
        )
        next_edges_df = materialize(
            _hook_and_shortcut(edges_df, min_parents_df), "edges"
        )
        release(edges_df, min_parents_df)
        edges_df = next_edges_df
        if not edges_df.agg(F.max("moved")).first()[0]:
            return edges_df.select("node", col("parent").alias("component"))


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each index pair, updating ``roots`` in place to the smallest index in each component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(batches: Batches) -> Batches:
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *np.split(node_indices, 2))
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def _hook_and_shortcut(edges_df: DataFrame, min_parents_df: DataFrame) -> DataFrame:
    """Shortcut each node's minimum edge to its grandparent and move its other edges to its minimum parent."""
    grandparents_df = min_parents_df.toDF("parent", "grandparent")
    joined_df = (
        edges_df.select("node", "parent")
        .join(min_parents_df, "node")
        .join(grandparents_df, "parent", "left")
    )
    is_min_parent = col("parent") == col("least")
    source = when(is_min_parent, col("node")).otherwise(col("least"))
    target = coalesce("grandparent", "parent")
    return (
        joined_df.filter(source != target)
        .groupBy(
            greatest(source, target).alias("node"),
            least(source, target).alias("parent"),
        )
        .agg(F.max(~is_min_parent | col("grandparent").isNotNull()).alias("moved"))
    )
