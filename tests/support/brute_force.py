"""Single-machine reference implementations of the models and image operations."""

import math
from dataclasses import dataclass

import numpy as np


def complete_rows(records, width):
    def is_complete(features):
        return (
            len(features or ()) == width
            and np.isfinite(np.array(features, float)).all()
        )

    return [record for record in records if is_complete(record["features"])]


def feature_matrix(records):
    return np.array([record["features"] for record in records])


def add_intercept(x):
    return np.column_stack([x, np.ones(len(x))])


def least_squares(x, y):
    return np.linalg.lstsq(add_intercept(x), y)[0]


def logistic_objective(coefs, x, y):
    log_odds = add_intercept(x) @ coefs
    return (
        coefs[:-1] @ coefs[:-1] / 2 + (np.logaddexp(0, log_odds) - y * log_odds).sum()
    )


def predict_probability(coefs, x):
    return np.exp(-np.logaddexp(0, -add_intercept(x) @ coefs))


def fit_logistic_regression(x, y):
    design = add_intercept(x)
    coefs = np.zeros(x.shape[1] + 1)
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(300):
        p = predict_probability(coefs, x)
        gradient = design.T @ (p - y) + penalty @ coefs
        coefs -= 0.2 * np.linalg.solve(
            (design.T * (p * (1 - p))) @ design + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return coefs


def disorder(positives, total):
    """Return the binary entropy in bits, multiplied by the row count."""
    return sum(
        count * np.log2(total / np.maximum(count, 1))
        for count in (positives, total - positives)
    )


def best_split(x, y):
    """Return the best ``(gain, feature, threshold)`` over all features and thresholds."""
    best = (0.0, None, None)
    for feature, column in enumerate(x.T):
        values, inverse = np.unique(column, return_inverse=True)
        left_counts = np.bincount(inverse).cumsum()[:-1]
        left_positives = np.bincount(inverse, y).cumsum()[:-1]
        child_entropy = disorder(left_positives, left_counts) + disorder(
            y.sum() - left_positives, len(y) - left_counts
        )
        gains = disorder(y.sum(), len(y)) - child_entropy
        if len(gains) and gains.max() > best[0] + 1e-9:
            best = (gains.max(), feature, values[gains.argmax() :][:2].mean())
    return best


@dataclass
class GreedyTree:
    majority: int
    gains: np.ndarray
    split: tuple | None = None

    @classmethod
    def grow(cls, x, y, max_depth=8):
        tree = cls(int(2 * y.sum() > len(y)), np.zeros(x.shape[1]))
        gain, feature, threshold = best_split(x, y)
        if max_depth and len(y) >= 5 and feature is not None:
            left_mask = x[:, feature] <= threshold
            children = [
                cls.grow(x[mask], y[mask], max_depth - 1)
                for mask in (left_mask, ~left_mask)
            ]
            tree.split = (feature, threshold, *children)
            tree.gains += children[0].gains + children[1].gains
            tree.gains[feature] += gain
        return tree

    def predict(self, x):
        if not self.split:
            return np.full(len(x), self.majority)
        feature, threshold, left, right = self.split
        return np.where(x[:, feature] <= threshold, left.predict(x), right.predict(x))


def squared_distances(x, centroids):
    return np.stack(
        [((x - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def best_kmeans_cost(x, k, starts):
    """Run k-means++ to convergence ``starts`` times and return the lowest cost."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = [rng.choice(x)]
        while len(centroids) < k:
            min_distances = squared_distances(x, centroids).min(axis=1)
            centroids.append(rng.choice(x, p=min_distances / min_distances.sum()))
        cost = math.inf
        while (distances := squared_distances(x, centroids)).min(axis=1).sum() < cost:
            cost, assignments = distances.min(axis=1).sum(), distances.argmin(axis=1)
            centroids = [
                x[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        costs.append(cost)
    return min(costs)


def valid_pictures(records):
    return {
        r["image_id"]: np.frombuffer(r["pixels"], np.uint8).reshape(
            r["height"], r["width"], 3
        )
        for r in records
        if min(r["height"] or 0, r["width"] or 0) > 0
        and len(r["pixels"] or b"") == r["height"] * r["width"] * 3
    }


def nearest_100(picture):
    rows, columns = (
        [(2 * i + 1) * size // 200 for i in range(100)] for size in picture.shape[:2]
    )
    return picture[np.ix_(rows, columns)]


def sample(picture, rows, columns):
    """Sample the image with bilinear interpolation, clamping coordinates to its bounds."""
    height, width = picture.shape[:2]
    rows = np.clip(rows, 0, height - 1)
    columns = np.clip(columns, 0, width - 1)
    values = 0
    for y in (np.floor(rows), np.floor(rows) + 1):
        for x in (np.floor(columns), np.floor(columns) + 1):
            weight = (1 - abs(rows - y)) * (1 - abs(columns - x))
            values += (
                weight[..., None]
                * picture[y.astype(int) % height, x.astype(int) % width]
            )
    return values


def remap(picture, source_offsets):
    """Sample each output pixel at ``source_offsets(y, x)``, with offsets relative to the image centre."""
    centre_y = (picture.shape[0] - 1) / 2
    centre_x = (picture.shape[1] - 1) / 2
    y, x = np.indices(picture.shape[:2])
    rows, columns = source_offsets(y - centre_y, x - centre_x)
    return sample(picture, rows + centre_y, columns + centre_x)


def rotate_offsets(y, x, degrees):
    sin = math.sin(math.radians(degrees))
    cos = math.cos(math.radians(degrees))
    return y * cos - x * sin, y * sin + x * cos


def checksum(values):
    return float((values.ravel() * np.arange(1, values.size + 1)).sum())


def weight_matrices(records):
    layers = {}
    for unit in sorted(records, key=lambda record: record["unit_no"]):
        layers.setdefault(unit["layer_name"], []).append(unit["weights"])
    return {name: np.array(units) for name, units in layers.items()}


def block_features(picture, weights):
    x = nearest_100(picture) / 255
    for block in "123":
        filters = weights[f"conv{block}"]
        kernels, out_size = filters[:, :-1].reshape(len(filters), 3, 3, -1), len(x) - 2
        conv = sum(
            x[i : i + out_size, j : j + out_size] @ kernels[:, i, j].T
            for i, j in np.ndindex(3, 3)
        )
        gamma, beta, mean, variance = weights[f"norm{block}"].T
        x = (
            gamma
            * (np.maximum(conv + filters[:, -1], 0) - mean)
            / np.sqrt(variance + 0.001)
            + beta
        )
        pooled_size = out_size // 2
        x = (
            x[: 2 * pooled_size, : 2 * pooled_size]
            .reshape(pooled_size, 2, pooled_size, 2, -1)
            .max(axis=(1, 3))
        )
    return x.ravel()


def class_probabilities(picture, weights):
    hidden = np.maximum(
        weights["dense1"] @ np.append(block_features(picture, weights), 1), 0
    )
    logits = weights["dense2"] @ np.append(hidden, 1)
    return np.exp(logits - np.logaddexp.reduce(logits))
