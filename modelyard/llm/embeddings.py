"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Each pair of trees that ``vector_index`` could not prune is traversed by a task. The task reports whole
nodes, which are ranges of a tree's points, so a dense cluster of near duplicates costs a few rows per
pair of trees rather than a row per link.

Pruning depends on the data. For vectors spread uniformly over many dimensions the covering radii prune
almost nothing, and the running time is quadratic in the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from modelyard.llm.batches import (
    offsets_from_sizes,
    group_indices_by_value,
    concat_ranges,
)
from modelyard.llm.components import connected_components, union_pairs
from modelyard.llm.cover_tree import find_linked_node_pairs
from modelyard.llm.vector_index import CosineSettings, StoredTree, build_index
from modelyard.tasks import Batches, map_batches
from modelyard.workspace import materialize, release

# Difference arrays by point index (``place``): ``links`` is the change in linked rows, ``bonds`` the change
# in accepted nodes that contain both a point and the next. The point's ``node`` is connected to ``root``.
_DELTAS_SCHEMA = (
    "tree string, place bigint, links bigint, bonds bigint, node bigint, root bigint"
)
_COUNTS_SCHEMA = "digest binary, n_links bigint, node bigint, bonded_to bigint"


def near_duplicate_vectors(
    vectors: DataFrame,
    settings: CosineSettings = CosineSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per input row with its integer id, ``n_links``, ``component_id`` and ``kept``.

    Cosines are computed in double precision. ``n_links`` counts the other directly linked rows, including
    exact duplicates and repeated rows. ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for that id. A vector that is null, empty or zero, or has a null or non-finite
    element, has no links, and vectors of different lengths never link. A row with a null id has no links
    and is kept, with a null component. Rows that share an id share their component. Other columns
    are ignored, and an empty input gives an empty result.
    """
    index = build_index(vectors, settings, id_col, vector_col)
    compute_deltas = partial(_compute_link_deltas, index.folder, settings.min_cosine)
    deltas = materialize(
        map_batches(index.tree_pairs, compute_deltas, _DELTAS_SCHEMA), "accepted-nodes"
    )
    counts = materialize(_aggregate_link_counts(deltas, index.folder), "link-counts")
    rows = materialize(
        index.rows.select("id", "digest").join(counts, "digest", "left"), "vectors"
    )

    edges = deltas.select("node", "root").union(counts.select("node", "bonded_to"))
    components = connected_components(edges.union(rows.select("id", "node").dropna()))
    release(index.rows, deltas, counts)
    return rows.join(components.toDF("id", "component"), "id", "left").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def similar_pairs(
    vectors: DataFrame,
    settings: CosineSettings = CosineSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each linked pair of distinct unit vectors as ``(id_a, id_b, cosine)``, ``id_a <= id_b``.

    Rows that normalise to the same unit vector are represented by their smallest id. Invalid rows are
    handled as in :func:`near_duplicate_vectors`; prefer that function when clusters may be large.
    """
    index = build_index(vectors, settings, id_col, vector_col)
    release(index.rows)
    list_links = partial(_list_links, index.folder, settings.min_cosine)
    return map_batches(
        index.tree_pairs, list_links, "id_a bigint, id_b bigint, cosine double"
    )


def _read_tree_pairs(
    folder: str, batches: Batches
) -> Iterator[tuple[StoredTree, StoredTree]]:
    """Load each named pair of trees. A tree paired with itself is yielded as the same object twice."""
    for batch in batches:
        for pair in batch.to_pylist():
            left = StoredTree.read(folder, pair["a"])
            yield left, (
                left if pair["a"] == pair["b"] else StoredTree.read(folder, pair["b"])
            )


def _compute_link_deltas(folder: str, min_cosine: float, batches: Batches) -> Batches:
    for left, right in _read_tree_pairs(folder, batches):
        sides = [left] if left is right else [left, right]
        deltas = [np.zeros((2, len(side.node) + 1), np.int64) for side in sides]
        row_offsets = offsets_from_sizes(left.copies), offsets_from_sizes(right.copies)
        nodes = np.concatenate([side.node for side in sides])
        roots = np.arange(len(nodes))
        for a, b in find_linked_node_pairs(left.tree, right.tree, min_cosine):
            starts = left.tree.start[a], right.tree.start[b]
            ends = starts[0] + left.tree.size[a], starts[1] + right.tree.size[b]
            union_pairs(roots, starts[0], starts[1] + len(nodes) - len(right.node))
            for (link_deltas, bond_deltas), this, other in zip(
                deltas, (0, 1), (1, 0), strict=False
            ):
                n_linked_rows = (
                    row_offsets[other][ends[other]] - row_offsets[other][starts[other]]
                )
                _add_to_ranges(link_deltas, starts[this], ends[this], n_linked_rows)
                _add_to_ranges(bond_deltas, starts[this], ends[this] - 1, 1)
        root_ids = np.split(nodes[roots], [len(left.node)])
        for side, (link_deltas, bond_deltas), root in zip(
            sides, deltas, root_ids, strict=False
        ):
            indices = np.flatnonzero(
                (link_deltas[:-1] != 0) | (bond_deltas[:-1] != 0) | (root != side.node)
            )
            value_cols = {
                "links": link_deltas,
                "bonds": bond_deltas,
                "node": side.node,
                "root": root,
            }
            key_cols = {"tree": pa.repeat(side.name, len(indices)), "place": indices}
            yield pa.record_batch(
                key_cols
                | {name: values[indices] for name, values in value_cols.items()}
            )


def _aggregate_link_counts(deltas: DataFrame, folder: str) -> DataFrame:
    """Return each linked unit vector's ``n_links`` and its successor in an accepted node (or itself)."""

    def accumulate_deltas(totals: pa.Table) -> pa.Table:
        stored_tree = StoredTree.read(folder, totals["tree"][0].as_py())
        dense_deltas = np.zeros((2, len(stored_tree.node)), np.int64)
        dense_deltas[:, totals["place"].to_numpy()] = (
            totals["links"].to_numpy(),
            totals["bonds"].to_numpy(),
        )
        links, bonds = dense_deltas.cumsum(axis=1)
        linked = np.flatnonzero(links > 1)
        return pa.table(
            {
                "digest": pa.array(map(bytes, stored_tree.digest[linked]), pa.binary()),
                "n_links": links[linked] - 1,
                "node": stored_tree.node[linked],
                "bonded_to": stored_tree.node[linked + (bonds[linked] > 0)],
            }
        )

    totals = deltas.groupBy("tree", "place").agg(
        *(F.sum(name).alias(name) for name in ("links", "bonds"))
    )
    return totals.groupBy("tree").applyInArrow(accumulate_deltas, _COUNTS_SCHEMA)


def _add_to_ranges(
    deltas: np.ndarray, starts: np.ndarray, ends: np.ndarray, amounts: np.ndarray | int
) -> None:
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, ends, amounts)


def _list_links(folder: str, min_cosine: float, batches: Batches) -> Batches:
    for left, right in _read_tree_pairs(folder, batches):
        for a, b in find_linked_node_pairs(left.tree, right.tree, min_cosine):
            for node, indices in group_indices_by_value(a):
                right_points = concat_ranges(
                    right.tree.start[b[indices]], right.tree.size[b[indices]]
                )
                for point in left.tree.start[node] + np.arange(left.tree.size[node]):
                    neighbours = (
                        right_points[right_points > point]
                        if left is right
                        else right_points
                    )
                    ids = left.node[point], right.node[neighbours]
                    cosines = right.tree.points[neighbours] @ left.tree.points[point]
                    if len(neighbours):
                        columns = [np.minimum(*ids), np.maximum(*ids), cosines]
                        yield pa.record_batch(columns, ["id_a", "id_b", "cosine"])
