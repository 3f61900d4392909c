"""Cover trees over unit vectors under angular distance, with dual-tree traversal.

A node covers the points within its level's radius of its centre. Its children form a net of those
points at half that radius, and one child shares the parent's centre, so the levels are nested. Levels
at which a node would have a single child are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import (
    offsets_from_sizes,
    group_indices_by_value,
    concat_ranges,
)

_TILE_SIZE = 512
# Well above the rounding error of an angle. Bounds are widened by this much, so borderline cases are
# decided only by the cosine of two individual points. Points closer than this get no further levels.
_TOLERANCE = 1e-5


class CoverTree(NamedTuple):
    """Points in tree order, plus arrays indexed by node. Node 0 is the root.

    A node holds ``size`` consecutive points beginning at ``start``; the first is its centre. ``radius``
    is the angle from the centre to the farthest of them. ``order`` is each point's index in the input.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes``. A leaf is its own child."""
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])


def cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def may_link(cosines: np.ndarray, radii: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return whether ball pairs with these centre cosines and summed radii can contain a linked pair."""
    max_angle = cosines_to_angles(min_cosine) + radii + _TOLERANCE
    return cosines >= np.where(max_angle < math.pi, np.cos(max_angle), -math.inf)


def build_tree(points: np.ndarray, min_cosine: float) -> CoverTree:
    """Build a cover tree whose level radii are the angle of ``min_cosine`` times powers of two."""
    base_radius = max(float(cosines_to_angles(min_cosine)), _TOLERANCE)
    order = np.arange(len(points))
    max_nodes = 2 * len(points)
    start, size = np.zeros((2, max_nodes), np.int64)
    first_child = np.arange(max_nodes)
    n_children = np.ones(max_nodes, np.int64)
    radius = np.zeros(max_nodes)
    size[0], radius[0] = len(points), cosines_to_angles(points @ points[0]).max()
    n_nodes, stack = 1, [0] if len(points) > 1 else []
    while stack:
        node = stack.pop()
        point_indices = order[start[node] : start[node] + size[node]]
        permutation, sizes, radii = _split(
            points[point_indices], radius[node], base_radius
        )
        point_indices[:] = point_indices[permutation]
        # Number siblings by radius, so that one large-radius node loosens the bounds of few others.
        children = n_nodes + np.argsort(np.argsort(radii, kind="stable"))
        start[children] = start[node] + offsets_from_sizes(sizes)[:-1]
        size[children], radius[children] = sizes, radii
        first_child[node], n_children[node] = n_nodes, len(sizes)
        n_nodes += len(sizes)
        stack += children[sizes > 1].tolist()
    node_arrays = (
        array[:n_nodes] for array in (start, size, radius, first_child, n_children)
    )
    return CoverTree(points[order], order, *node_arrays)


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fully linked node pairs. Each linked point pair is in exactly one node pair.

    A node pair is pruned if its centres are too far apart given the covering radii, accepted whole if
    even its farthest points meet the threshold, and otherwise expanded into pairs of its children.
    When a tree is paired with itself, each pair is visited in one order and reported in both.
    """
    root = np.zeros(1, np.int64)
    stack = [(root, root if left is right else root.copy())]
    while stack:
        for rows, columns in _tile_pairs(*stack.pop()):
            centres = left.points[left.start[rows]]
            cosines = (
                centres
                @ (centres if rows is columns else right.points[right.start[columns]]).T
            )
            is_candidate = may_link(
                cosines,
                left.radius[rows, None] + right.radius[columns].max(),
                min_cosine,
            )
            indices = np.flatnonzero(
                np.triu(is_candidate) if rows is columns else is_candidate
            )
            a, b, cosines = (
                rows[indices // len(columns)],
                columns[indices % len(columns)],
                cosines.take(indices),
            )
            radii = left.radius[a] + right.radius[b]
            is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
            all_in_range = cosines_to_angles(
                cosines
            ) + radii + _TOLERANCE <= cosines_to_angles(min_cosine)
            is_self_pair = (a == b) & (left is right)
            linked = np.where(
                is_leaf_pair, (cosines >= min_cosine) | is_self_pair, all_in_range
            )
            if linked.any():
                yield a[linked], b[linked]
            if left is right and (mirrored := linked & ~is_self_pair).any():
                yield b[mirrored], a[mirrored]
            undecided = ~is_leaf_pair & ~linked & may_link(cosines, radii, min_cosine)
            stack += _expand_node_pairs(
                left, right, a[undecided & ~is_self_pair], b[undecided & ~is_self_pair]
            )
            stack += [
                (left.below(node),) * 2 for node in a[undecided & is_self_pair, None]
            ]


def _tile_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair row tiles with column tiles. If ``rows is columns``, skip pairs below the diagonal."""
    if rows is columns:
        return combinations_with_replacement(_split_into_tiles(rows), 2)
    return product(_split_into_tiles(rows), _split_into_tiles(columns))


def _split_into_tiles(nodes: np.ndarray) -> list[np.ndarray]:
    return [
        nodes[start : start + _TILE_SIZE] for start in range(0, len(nodes), _TILE_SIZE)
    ]


def _expand_node_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs' children, grouped by internal node so that each group is one matrix product."""
    is_internal = left.size[a] > 1
    for node, indices in group_indices_by_value(a[is_internal]):
        yield left.below(np.array([node])), right.below(b[is_internal][indices])
    for node, indices in group_indices_by_value(b[~is_internal]):
        yield a[~is_internal][indices], right.below(np.array([node]))


def _split(
    points: np.ndarray, radius: float, base_radius: float
) -> tuple[np.ndarray, ...]:
    """Return a permutation grouping points by child (centre first), and the child sizes and radii."""
    if radius <= _TOLERANCE:
        return (
            np.arange(len(points)),
            np.ones(len(points), np.int64),
            np.zeros(len(points)),
        )
    level = math.floor(math.log2(0.999 * radius / base_radius))
    is_centre = _greedy_net_mask(points, math.cos(base_radius * 2.0**level))
    cosines = points[~is_centre] @ points[is_centre].T
    child_ids = np.cumsum(is_centre) - 1
    child_ids[~is_centre] = cosines.argmax(axis=1)
    radii = np.zeros(np.count_nonzero(is_centre))
    np.maximum.at(radii, child_ids[~is_centre], cosines_to_angles(cosines.max(axis=1)))
    return np.lexsort((~is_centre, child_ids)), np.bincount(child_ids), radii


def _greedy_net_mask(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return a mask of centres, greedily selecting each point that no earlier centre covers."""
    is_centre = np.zeros(len(points), bool)
    for batch in _split_into_tiles(np.arange(len(points))):
        batch = batch[~(points[batch] @ points[is_centre].T >= min_cosine).any(axis=1)]
        covered_by = np.tril(points[batch] @ points[batch].T >= min_cosine, -1)
        selected = np.ones(len(batch), bool)
        for row in np.flatnonzero(covered_by.any(axis=1)):
            selected[row] = not (covered_by[row] & selected).any()
        is_centre[batch[selected]] = True
    return is_centre
