"""Exact top-k inner product search over sparse vectors, using dual-tree traversal.

A node holds the element-wise maximum of the vectors in its subtree, so the product of an item node and
a document node is an upper bound on every score between them (after Ram and Gray, "Maximum Inner-Product
Search Using Cone Trees", 2012). A pair is pruned if its bound is below the lowest k-th score of its items.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import offsets_from_sizes, concat_ranges, run_offsets

FAN_OUT = 4
# Merging items into a node accumulates their terms, which loosens a bound far more than merging
# documents does, so the traversal reaches item leaves this many levels before document leaves.
ITEM_LEVEL_OFFSET = 2


class SparseVectors(NamedTuple):
    """Non-negative sparse vectors in CSR format. Vector ``i`` has ``terms[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, vector_ids: np.ndarray, terms: np.ndarray, n_vectors: int
    ) -> SparseVectors:
        """Build term-frequency vectors from parallel arrays of vector ids and terms."""
        keys = np.sort(vector_ids.astype(np.int64) << 32 | terms)
        offsets = run_offsets(keys)
        return cls._of_keys(keys[offsets[:-1]], np.diff(offsets), n_vectors)

    @classmethod
    def _of_keys(
        cls, keys: np.ndarray, values: np.ndarray, n_vectors: int
    ) -> SparseVectors:
        return cls(
            np.searchsorted(keys, np.arange(n_vectors + 1) << 32),
            keys.astype(np.int32),
            values,
        )

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the vector index of each stored entry."""
        return np.repeat(np.arange(self.size), np.diff(self.bounds))

    def take(self, indices: np.ndarray) -> SparseVectors:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        positions = concat_ranges(self.bounds[indices], sizes)
        return SparseVectors(
            offsets_from_sizes(sizes), self.terms[positions], self.values[positions]
        )

    def parents(self) -> SparseVectors:
        """Return the element-wise maximum of each group of ``FAN_OUT`` consecutive vectors."""
        keys = self.owners() // FAN_OUT << 32 | self.terms
        order = np.argsort(keys, kind="stable")
        run_starts = run_offsets(keys[order])[:-1]
        maxima = np.maximum.reduceat(self.values[order], run_starts)
        return self._of_keys(keys[order[run_starts]], maxima, -(-self.size // FAN_OUT))


def build_levels(leaves: SparseVectors) -> list[SparseVectors]:
    """Build a tree as a list of levels, from the leaves up to a single root above them."""
    levels = [leaves, leaves.parents()]
    while levels[-1].size > 1:
        levels.append(levels[-1].parents())
    return levels


class TopKSearch:
    """Tracks the top ``k`` documents for each item, by descending score and then ascending id.

    Item vectors must not be empty. A score of 0 marks an unfilled slot.
    """

    def __init__(self, items: SparseVectors, n_terms: int, k: int):
        self.item_levels = build_levels(items)
        self.scores, self.ids = np.zeros((2, items.size, k), np.int64)
        self.pairs_scored = 0
        self._siblings = np.zeros((n_terms, FAN_OUT), np.int64)

    def add(self, docs: SparseVectors, ids: np.ndarray) -> None:
        """Search another batch of documents. Pruning works best when adjacent documents are similar."""
        levels = build_levels(docs)
        root = np.zeros(1, np.int64)
        stack = [
            (len(levels) - 1, 0, len(self.item_levels) - 1, root, np.array([np.inf]))
        ]
        while stack:
            level, node, item_level, items, upper_bounds = stack.pop()
            items = items[upper_bounds >= self._weakest(item_level, items)]
            if not len(items):
                continue
            while item_level > max(0, level - 1 - ITEM_LEVEL_OFFSET):
                item_level -= 1
                items = _children(items, self.item_levels[item_level])
            children = range(
                node * FAN_OUT, min((node + 1) * FAN_OUT, levels[level - 1].size)
            )
            products = self._products(
                self.item_levels[item_level].take(items), levels[level - 1], children
            )
            if level == 1:
                self._offer(items, products, ids[children.start : children.stop])
            else:
                ascending_by_bound = np.argsort(
                    products.sum(axis=0, dtype=float)
                ).tolist()
                for index in ascending_by_bound:
                    stack.append(
                        (
                            level - 1,
                            children[index],
                            item_level,
                            items,
                            products[:, index],
                        )
                    )

    def _weakest(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return, for each node, the minimum score that could enter the top k of one of its items."""
        kth_scores = self.scores[:, -1]
        if level:
            kth_scores = np.minimum.reduceat(
                kth_scores, np.arange(0, len(kth_scores), FAN_OUT**level)
            )
        return np.maximum(kth_scores[nodes], 1)

    def _products(
        self, items: SparseVectors, docs: SparseVectors, siblings: range
    ) -> np.ndarray:
        """Return the inner products of ``items`` (rows) with the ``siblings`` in ``docs`` (columns)."""
        bounds = docs.bounds[siblings.start : siblings.stop + 1]
        entries = slice(bounds[0], bounds[-1])
        dense_indices = docs.terms[entries], np.repeat(
            np.arange(len(siblings)), bounds[1:] - bounds[:-1]
        )
        self._siblings[dense_indices] = docs.values[entries]
        term_products = self._siblings.take(items.terms, axis=0) * items.values[:, None]
        self._siblings[dense_indices] = 0
        return np.add.reduceat(term_products, items.bounds[:-1])[:, : len(siblings)]

    def _offer(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.pairs_scored += scores.size
        has_candidate = scores.max(axis=1) >= self._weakest(0, items)
        if has_candidate.any():
            items = items[has_candidate]
            scores = np.hstack([self.scores[items], scores[has_candidate]])
            ids = np.hstack(
                [self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))]
            )
            top_k = (
                np.arange(len(items))[:, None],
                np.lexsort((ids, -scores))[:, : self.ids.shape[1]],
            )
            self.scores[items], self.ids[items] = scores[top_k], ids[top_k]


def _children(nodes: np.ndarray, child_level: SparseVectors) -> np.ndarray:
    children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    return children[children < child_level.size]
