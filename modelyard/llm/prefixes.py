"""Extended prefix filtering for set similarity joins: any two similar sets share a signature.

Tokens are globally ordered by ascending frequency, and a token of class ``k`` is only indexed in
combinations of ``k`` tokens (Wang et al., "Local Similarity Search for Unstructured Text", 2016).
To limit the number of combinations, each class is hash-partitioned into groups, with more groups for
larger sets, and only tokens in the same group are combined.

When scanning a set in order, a candidate that shares no full combination so far can match at most
``k - 1`` of the tokens seen in each group. The prefix is extended until these guaranteed mismatches
rule out every candidate, and the mismatches before a signature bound the size of its candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from modelyard.llm.batches import concat_ranges, run_offsets


def prefix_signatures(
    set_size: int,
    tokens: np.ndarray,
    token_classes: np.ndarray,
    threshold: Fraction,
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's distinct signatures and the maximum candidate set size for each.

    ``tokens`` is a suffix of the set's ``set_size`` tokens; the omitted ones are unique to this set.
    """
    min_candidate_size = math.ceil(threshold * set_size)
    set_tier = set_size.bit_length() - 1
    signatures = [np.zeros(0, np.int64)]
    max_sizes = [np.zeros(0, np.int64)]
    # Both sets of a pair use the grouping of the smaller set's tier, which covers sizes from 2 ** tier.
    for tier in range(min_candidate_size.bit_length() - 1, set_tier + 1):
        n_groups = _groups_per_class(tier, threshold, n_classes)
        mismatch_range = range(
            set_size - len(tokens), set_size - min_candidate_size + 1
        )
        for sums, mismatches in _combinations(
            tokens, token_classes.astype(np.int64), n_groups, mismatch_range
        ):
            max_overlap = set_size - mismatches
            max_size = (
                max_overlap * threshold.denominator // threshold.numerator
                + max_overlap
                - set_size
            )
            max_size = (
                max_size
                if tier == set_tier
                else np.minimum(max_size, 2 ** (tier + 1) - 1)
            )
            is_feasible = max_size >= max(min_candidate_size, 2**tier)
            signatures.append(sums[is_feasible])
            max_sizes.append(max_size[is_feasible])
    signatures = np.concatenate(signatures)
    max_sizes = np.concatenate(max_sizes)
    order = np.lexsort((-max_sizes, signatures))
    unique_indices = order[run_offsets(signatures[order])[:-1]]
    return signatures[unique_indices], max_sizes[unique_indices]


def _groups_per_class(tier: int, threshold: Fraction, n_classes: int) -> int:
    """Return the largest group count that guarantees similar sets share a full combination in some group."""
    max_undetected_overlap = sum(range(n_classes))
    return (math.ceil(threshold * 2**tier) - 1) // max(1, max_undetected_overlap)


def _combinations(
    tokens: np.ndarray, token_classes: np.ndarray, n_groups: int, mismatch_range: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each prefix combination's wraparound sum and the guaranteed mismatches before its last token."""
    if not n_groups:
        token_classes = np.ones_like(token_classes)
        n_groups = 1
    group_ids = token_classes * n_groups + tokens % n_groups
    group_order = np.argsort(group_ids, kind="stable")
    group_offsets = run_offsets(group_ids[group_order])
    rank_in_group = np.arange(len(tokens)) - np.repeat(
        group_offsets[:-1], np.diff(group_offsets)
    )
    positions = np.argsort(group_order)
    ends_combination = rank_in_group[positions] >= token_classes - 1
    mismatches = mismatch_range.start + np.cumsum(ends_combination) - ends_combination

    end_indices = np.flatnonzero(ends_combination & (mismatches < mismatch_range.stop))
    sums = tokens[end_indices]
    mismatches = mismatches[end_indices]
    positions = positions[end_indices]
    n_remaining = token_classes[end_indices] - 1
    while len(sums):
        yield sums[n_remaining == 0], mismatches[n_remaining == 0]
        n_choices = np.where(
            n_remaining > 0, rank_in_group[positions] - n_remaining + 1, 0
        )
        positions = concat_ranges(positions - n_choices, n_choices)
        sums = np.repeat(sums, n_choices) + tokens[group_order[positions]]
        mismatches = np.repeat(mismatches, n_choices)
        n_remaining = np.repeat(n_remaining, n_choices) - 1
