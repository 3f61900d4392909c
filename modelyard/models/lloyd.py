"""Lloyd's k-means algorithm on weighted, in-memory points."""

from __future__ import annotations

import numpy as np

# A fit has converged when no centre moves by more than this fraction of the mean point-to-centre distance.
TOLERANCE = 0.002
NUM_LEADING_SUMS = 3

_MAX_DISTANCES_PER_CHUNK = 2**18


def member_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and its weighted sums of distance, squared distance and offset."""
    labels, offsets = nearest(points, centres)
    squared_distances = squared_norms(offsets)
    stats = np.column_stack(
        [np.ones(len(points)), np.sqrt(squared_distances), squared_distances, offsets]
    )
    width = stats.shape[1]
    flat_indices = labels[:, None] * width + np.arange(width)
    sums = np.bincount(
        flat_indices.ravel(), (stats * weights[:, None]).ravel(), len(centres) * width
    )
    return sums.reshape(-1, width)


def compute_cost(sums: np.ndarray) -> float:
    """Return the sum of squared distances, rounded so that summation order does not break ties."""
    return float(f"{sums[:, 2].sum():.9e}")


def move(centres: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the cluster means computed from ``member_sums``, and whether the centres have converged."""
    weights, distances, _, offsets = np.hsplit(sums, [1, 2, NUM_LEADING_SUMS])
    shifts = offsets / np.where(weights, weights, 1)
    max_shift = np.sqrt(squared_norms(shifts).max())
    return centres + shifts, max_shift <= TOLERANCE * distances.sum() / weights.sum()


def find_distinct_optima(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    num_starts: int,
    max_iter: int,
    seed: int,
) -> list[np.ndarray]:
    """Run k-means from several k-means++ initializations and return the fits, deduplicated by cost."""
    centres_by_cost = {}
    for start in range(num_starts):
        centres = _kmeans_plus_plus_init(
            points, weights, k, np.random.default_rng([seed, start])
        )
        for _ in range(max_iter):
            sums = member_sums(points, weights, centres)
            centres, converged = move(centres, sums)
            if converged:
                break
        centres_by_cost.setdefault(compute_cost(sums), centres)
    return list(centres_by_cost.values())


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the point's offset from that centre."""
    # Shift the origin to the median of the centres, so the products below keep precision for data far from zero.
    origin = np.sort(centres, axis=0)[(len(centres) - 1) // 2]
    shifted = centres - origin
    centre_sq_norms = squared_norms(shifted)
    doubled_centres = 2 * shifted.T
    chunks = np.array_split(
        points - origin, 1 + len(points) * len(centres) // _MAX_DISTANCES_PER_CHUNK
    )
    labels = np.concatenate(
        [(centre_sq_norms - chunk @ doubled_centres).argmin(axis=1) for chunk in chunks]
    )
    return labels, points - centres[labels]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _kmeans_plus_plus_init(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres weighted by squared distance to the nearest chosen one (Arthur and Vassilvitskii, 2007)."""
    centres = []
    sampling_weights = weights
    min_squared_distances = np.inf
    while len(centres) < k and sampling_weights.any():
        centres.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
        min_squared_distances = np.minimum(
            min_squared_distances, squared_norms(points - centres[-1])
        )
        sampling_weights = weights * min_squared_distances
    return np.array(centres)
