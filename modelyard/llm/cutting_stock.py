"""Plan how to pack pieces into sequences, using only the histogram of their lengths.

This is the cutting-stock problem. Its linear program has a variable for every *pattern*, a multiset
of lengths that fit one sequence, and is solved by column generation (Gilmore and Gomory, 1961): the
simplex method maintains a basis of patterns, and a knapsack over its dual prices generates better ones.
The running time depends on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from modelyard.llm.batches import offsets_from_sizes

# Lengths are rounded up into classes, which are the rows of the linear program. The maximum class width
# is capacity / LENGTH_CLASSES. Short lengths use narrower classes, down to exact lengths, so rounding
# inflates a piece, and therefore a pattern of any number of pieces, by a fraction below MAX_ROUNDING.
LENGTH_CLASSES = 256
MAX_ROUNDING = 1 / 64
# Column generation stops once it is provably within this gap of the optimum, or at the round limit.
# Every intermediate basis is feasible, so stopping early can only add padding.
OPTIMALITY_GAP = 5e-4
MAX_PRICING_ROUNDS = 500

_PIVOTS_PER_ROUND = 32
_EPSILON = 1e-7

Patterns = Counter[tuple[int, ...]]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """The position of each piece, encoded as runs of equal-length pieces with a constant stride.

    Pieces are ranked by length, starting at 0. A position is ``sequence * capacity + offset``.
    """

    first_ranks: np.ndarray
    first_positions: np.ndarray
    steps: np.ndarray

    def positions(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        return (
            self.first_positions[run]
            + (ranks - self.first_ranks[run]) * self.steps[run]
        )


def plan_layout(histogram: np.ndarray, max_padding: float) -> Layout:
    """Lay out ``histogram[length]`` pieces of each length in sequences of ``len(histogram) - 1``.

    If a pattern's padding fraction would exceed ``max_padding``, its pieces are instead concatenated
    after all the others and may cross sequence boundaries.
    """
    capacity = len(histogram) - 1
    runs, unpacked_counts, position = [], Counter(), 0
    for lengths, count in sorted(solve_integer_patterns(histogram).items()):
        if capacity - sum(lengths) <= max_padding * capacity:
            for length, offset in zip(
                lengths, offsets_from_sizes(lengths), strict=False
            ):
                runs.append((length, position + offset, capacity, count))
            position += count * capacity
        else:
            for length in lengths:
                unpacked_counts[length] += count
    for length, count in sorted(unpacked_counts.items(), reverse=True):
        runs.append((length, position, length, count))
        position += count * length
    _, positions, steps, counts = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Layout(offsets_from_sizes(counts)[:-1], positions, steps)


def solve_integer_patterns(histogram: np.ndarray) -> Patterns:
    """Return patterns of exact lengths, with usage counts, that cover every piece exactly once.

    The solution of the LP relaxation is rounded down. That leaves less than one use of each basic
    pattern, and the few remaining pieces are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    max_widths = 2 ** np.log2(np.maximum(lengths * MAX_ROUNDING, 1)).astype(np.int64)
    widths = np.minimum(max_widths, math.ceil(capacity / LENGTH_CLASSES))
    length_class = np.minimum(-(-lengths // widths) * widths, capacity)
    demand = np.bincount(length_class, histogram)
    sizes = np.flatnonzero(demand)
    remaining = histogram.astype(np.int64)
    patterns = Counter()
    if len(sizes):
        columns, amounts = solve_relaxation(sizes, demand[sizes], capacity)
        for column, amount in zip(columns, amounts, strict=True):
            max_uses = (
                np.bincount(length_class, remaining)[sizes][column > 0]
                // column[column > 0]
            )
            if count := int(min(amount + _EPSILON, max_uses.min())):
                slots = [
                    _take_longest(remaining, length_class == size, count)
                    for size in np.repeat(sizes, column)
                ]
                patterns.update(dict(_expand_class_pattern(slots[::-1])))
    patterns.update(
        _best_fit(
            np.repeat(np.arange(capacity + 1), remaining)[::-1].tolist(), capacity
        )
    )
    return patterns


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (rows of counts per size) and fractional amounts that meet ``demand`` exactly."""
    basis, inverse, amounts = _greedy_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        columns = solve_pricing_problem(sizes, prices, capacity).astype(float)
        lower_bound = max(lower_bound, amounts.sum() / (columns @ prices).max())
        if amounts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in range(_PIVOTS_PER_ROUND):
            values = columns @ inverse.sum(axis=0)
            if values.max() <= 1 + _EPSILON:
                break
            entering = columns[values.argmax()]
            basis[_pivot(inverse, amounts, inverse @ entering)] = entering
    else:
        gap_percent = 100 * (amounts.sum() / lower_bound - 1)
        logger.warning(
            "Pricing ran out of rounds, at most %.2f%% above the fewest sequences",
            gap_percent,
        )
    return basis, amounts


def solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-priced pattern containing each size. ``sizes`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    best_pattern = np.zeros((capacity + 1, len(sizes)), np.int64)
    for space, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        candidates = best_value[space - sizes[:n_fitting]] + prices[:n_fitting]
        if n_fitting and candidates[best := candidates.argmax()] > 0:
            best_value[space], best_pattern[space] = (
                candidates[best],
                best_pattern[space - sizes[best]],
            )
            best_pattern[space, best] += 1
    return best_pattern[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return an initial feasible basis, its inverse and its amounts.

    Each pattern is filled longest first, used until a size is exhausted, and replaces that size's row.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))
    amounts = demand.astype(float)
    available = list(range(len(sizes)))
    while available:
        pattern = np.zeros(len(sizes))
        free_space = capacity
        for index in reversed(available):
            pattern[index], free_space = divmod(free_space, sizes[index])
        leaving = _pivot(inverse, amounts, pattern)
        basis[leaving] = pattern
        available.remove(leaving)
    return basis, inverse, amounts


def _pivot(inverse: np.ndarray, amounts: np.ndarray, direction: np.ndarray) -> int:
    """Update the basis inverse and amounts in place for an entering column; return the leaving index."""
    candidates = np.flatnonzero(direction > _EPSILON)
    leaving = candidates[
        ((amounts[candidates] + _EPSILON**2) / direction[candidates]).argmin()
    ]
    pivot_row = inverse[leaving] / direction[leaving]
    amount = amounts[leaving] / direction[leaving]
    changed = np.flatnonzero(direction)
    inverse[changed] -= np.outer(direction[changed], pivot_row)
    np.maximum(amounts - direction * amount, 0, out=amounts)
    inverse[leaving], amounts[leaving] = pivot_row, amount
    return leaving


def _take_longest(
    remaining: np.ndarray, in_class: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Remove a class's ``count`` longest pieces; return their lengths and cumulative counts."""
    lengths = np.flatnonzero(in_class & (remaining > 0))[::-1]
    cum_counts = np.minimum(np.cumsum(remaining[lengths]), count)
    remaining[lengths] -= np.diff(cum_counts, prepend=0)
    return lengths, cum_counts


def _expand_class_pattern(
    slots: list[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[tuple, int]]:
    """Expand a class pattern into exact-length patterns, splitting wherever a slot changes length."""
    ends = np.unique(np.concatenate([counts for _, counts in slots]))
    lengths = np.column_stack(
        [slot_lengths[np.searchsorted(counts, ends)] for slot_lengths, counts in slots]
    )
    return zip(
        map(tuple, lengths.tolist()), np.diff(ends, prepend=0).tolist(), strict=True
    )


def _best_fit(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    bins: list[tuple[int, tuple[int, ...]]] = []
    for length in lengths:
        index = bisect_left(bins, (length,))
        free_space, pattern = bins.pop(index) if index < len(bins) else (capacity, ())
        insort(bins, (free_space - length, (*pattern, length)))
    return [pattern for _, pattern in bins]
