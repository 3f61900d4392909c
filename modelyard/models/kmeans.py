"""Multi-start k-means clustering with stable cluster numbering.

A single start often converges to a poor local optimum. MLlib's KMeans runs one start per fit, at dozens
of passes each, and does not accept initial centres. Here all starts share the same shuffle-free passes:

1. Rounds of distance-weighted oversampling select candidates from all rows (Bahmani et al., 2012).
2. Each row is assigned to its nearest candidate, and each start clusters the resulting weighted means.
3. The starts are compared by their cost on the full dataset, where the best is run to convergence.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, log1p, sqrt

from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.models import lloyd
from modelyard.models.aggregation import feature_matrix, sum_over_partitions
from modelyard.models.base import Model
from modelyard.tasks import Batches, map_batches, ship_package
from modelyard.workspace import cached

# Each oversampling round samples two rows per centre, plus this many extra rows.
EXTRA_DRAWS = 200
MAX_CLUSTERS = 10_000
MAX_BROADCAST_BYTES = 512 * 2**20


@dataclass(frozen=True)
class ClusterModel(Model):
    """A fitted k-means model. Centres are sorted, so cluster numbers do not depend on initialization."""

    features: str
    centres: list[list[float]]

    def nearest(self, spark: SparkSession) -> Column:
        """Return ``(squared_distance, cluster_no)`` for each row's nearest centre. Ties go to the lower number."""
        centres_bc = _broadcast(spark, [np.array(self.centres)])

        def find_nearest_centre(features: pa.Array) -> pa.Array:
            points = feature_matrix(features)
            min_distances = np.full(len(points), math.inf)
            labels = np.zeros(len(points), np.int32)
            for label, centre in enumerate(centres_bc.value[0]):
                distances = lloyd.squared_norms(points - centre)
                labels[distances < min_distances] = label
                min_distances = np.minimum(min_distances, distances)
            return pa.StructArray.from_arrays(
                [min_distances, labels], ["squared_distance", "cluster_no"]
            )

        return arrow_udf(
            find_nearest_centre, "squared_distance double, cluster_no int"
        )(self.features)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster_no`` and its Euclidean ``distance`` to that centre."""
        distance = sqrt("_nearest.squared_distance").alias("distance")
        assigned_df = df.withColumn("_nearest", self.nearest(df.sparkSession))
        return assigned_df.select(*df.columns, "_nearest.cluster_no", distance)


def fit_kmeans(
    df: DataFrame, key: str, features: str, k: int, **options: int
) -> ClusterModel:
    """Fit ``k`` centres, or one per distinct point if there are fewer; see ``fit_kmeans_sweep``."""
    return fit_kmeans_sweep(df, key, features, [k], **options)[k]


def assign_clusters(
    df: DataFrame, key: str, features: str, k: int, **options: int
) -> DataFrame:
    """Cluster the rows of ``df`` and add their ``cluster_no`` and ``distance``."""
    return fit_kmeans(df, key, features, k, **options).predict(df)


def fit_kmeans_sweep(
    df: DataFrame,
    key: str,
    features: str,
    cluster_counts: Sequence[int],
    starts: int = 16,
    max_iter: int = 300,
    seed: int = DEFAULT_SEED,
) -> dict[int, ClusterModel]:
    """Fit one model per cluster count in shared passes. Feature arrays must be finite and of equal length.

    Sampling is based on the unique ``key``, so the result does not depend on row order.
    """
    if max(cluster_counts) > MAX_CLUSTERS:
        raise ValueError(f"{max(cluster_counts)} clusters are more than {MAX_CLUSTERS}")
    point = col(features).cast("array<double>").alias("point")
    with cached(df.select(col(key).alias("key"), point)) as points_df:
        candidates = _oversample_candidates(points_df, max(cluster_counts), seed)
        if candidates is None:
            return {k: ClusterModel(features, []) for k in cluster_counts}
        runner = _PassRunner(points_df.drop("key"))
        (sums,) = runner.member_sums([candidates])
        non_empty = sums[:, 0] > 0
        means = lloyd.move(candidates, sums)[0][non_empty]
        weights = sums[non_empty, 0]
        initial_fits = {
            k: lloyd.find_distinct_optima(means, weights, k, starts, max_iter, seed)
            for k in cluster_counts
        }
        refined = _refine_centres(runner, initial_fits, max_iter)
    return {
        k: ClusterModel(features, sorted(refined[k].tolist())) for k in cluster_counts
    }


class _PassRunner:
    """Runs passes over cached points, evaluating any number of sets of centres in each pass."""

    def __init__(self, points_df: DataFrame):
        self.points = points_df
        self.partitions = points_df.rdd.getNumPartitions()

    def member_sums(self, fits: list[np.ndarray]) -> list[np.ndarray]:
        fits_bc = _broadcast(self.points.sparkSession, fits)
        shape = (sum(map(len, fits)), lloyd.NUM_LEADING_SUMS + fits[0].shape[1])

        def sum_partition(batches: Batches) -> np.ndarray:
            sums = np.zeros(shape)
            for batch in batches:
                points, weights = feature_matrix(batch["point"]), np.ones(
                    batch.num_rows
                )
                sums += np.vstack(
                    [lloyd.member_sums(points, weights, fit) for fit in fits_bc.value]
                )
            return sums

        sums = sum_over_partitions(
            self.points, self.partitions, sum_partition, np.empty(shape)
        )
        fits_bc.destroy()
        return np.split(sums, np.cumsum([len(fit) for fit in fits])[:-1])


def _broadcast(spark: SparkSession, matrices: list[np.ndarray]) -> Broadcast:
    if sum(matrix.nbytes for matrix in matrices) > MAX_BROADCAST_BYTES:
        raise ValueError(
            "The centres are too large to broadcast; use fewer clusters or starts"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(matrices)


def _oversample_candidates(rows: DataFrame, k: int, seed: int) -> np.ndarray | None:
    """Sample distinct candidate centres so that every row is near one. Return None for empty input.

    A distant cluster can take all the samples of a round, but the next round then sees a much lower
    cost. Sampling therefore continues until the cost stops halving, which covers every distance scale.
    """
    candidates, prev_max_wait = None, 0.0
    for round_no in itertools.count():
        draws_df = rows.select(
            "point", uniform(0, 1, seed, "key", lit(round_no)).alias("draw")
        )
        sample = _sample_by_squared_distance(draws_df, candidates, 2 * k + EXTRA_DRAWS)
        if not sample.num_rows:
            return candidates
        points = feature_matrix(sample["point"].combine_chunks())
        if candidates is None:
            candidates = np.unique(points, axis=0)
            continue
        # The waiting time for a fixed number of arrivals is inversely proportional to the cost.
        max_wait = max(sample["wait"].to_pylist())
        prev_count = len(candidates)
        candidates = np.unique(np.vstack([candidates, points]), axis=0)
        if len(candidates) == prev_count or (
            max_wait < 2 * prev_max_wait and len(candidates) >= k
        ):
            return candidates
        prev_max_wait = max_wait


def _sample_by_squared_distance(
    draws_df: DataFrame, candidates: np.ndarray | None, sample_size: int
) -> pa.Table:
    """Sample rows without replacement, weighted by squared distance to the nearest candidate.

    Rows are ranked by an exponential waiting time with that rate (Efraimidis and Spirakis, 2006).
    """
    waits_df = draws_df.select("point", (-log1p(-col("draw"))).alias("wait"))
    if candidates is not None:
        candidates_bc = _broadcast(draws_df.sparkSession, [candidates])

        def sample_batches(batches: Batches) -> Batches:
            for batch in batches:
                offsets = lloyd.nearest(
                    feature_matrix(batch["point"]), candidates_bc.value[0]
                )[1]
                rates = lloyd.squared_norms(offsets)
                nonzero = np.flatnonzero(rates)
                waits = batch["wait"].to_numpy()[nonzero] / rates[nonzero]
                selected = np.argsort(waits)[:sample_size]
                yield pa.record_batch(
                    {
                        "point": batch["point"].take(nonzero[selected]),
                        "wait": waits[selected],
                    }
                )

        waits_df = map_batches(
            waits_df, sample_batches, "point array<double>, wait double"
        )
    return waits_df.orderBy("wait").limit(sample_size).toArrow()


def _refine_centres(
    runner: _PassRunner, initial_fits: dict[int, list[np.ndarray]], max_iter: int
) -> dict[int, np.ndarray]:
    """Run Lloyd iterations on the full dataset until the lowest-cost fit for each ``k`` converges.

    After each pass, the higher-cost half of the remaining fits is discarded (successive halving).
    """
    active_fits, best_centres = dict(initial_fits), {}
    for _ in range(max_iter):
        sums = iter(
            runner.member_sums([fit for fits in active_fits.values() for fit in fits])
        )
        for k, fits in list(active_fits.items()):
            ranked = sorted(
                zip(fits, sums, strict=False),
                key=lambda pair: lloyd.compute_cost(pair[1]),
            )
            updates = [lloyd.move(*pair) for pair in ranked[: math.ceil(len(fits) / 2)]]
            active_fits[k] = [centres for centres, _ in updates]
            best_centres[k], converged = updates[0]
            if converged:
                del active_fits[k]
        if not active_fits:
            break
    return best_centres
