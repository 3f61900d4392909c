"""Text quality scoring with regularised quadratic discriminant analysis.

Good and bad texts are each modelled as a Gaussian over ``text_statistics``. Each class covariance is
shrunk towards the pooled covariance and then towards a diagonal matrix (Friedman, "Regularized
Discriminant Analysis", 1989). The score is the posterior probability of the good class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    expr,
    posexplode_outer,
    struct,
)

from modelyard.llm.batches import apply_text_udf
from modelyard.llm.text_statistics import STATISTICS, text_statistics
from modelyard.tasks import ship_package
from modelyard.workspace import create_scratch_table, store

_N_FEATURES = len(STATISTICS)
# Keeps the covariances invertible when a feature is constant in the training data.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A prior-weighted Gaussian. ``whitening`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((statistics - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_scale - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for bad and good texts, or only the fraction of good texts if a class is missing."""

    good_share: float
    densities: tuple[ClassDensity, ...] = ()

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from per-class moment matrices.

        ``moments[label]`` is the sum of ``outer(v, v)`` over the rows ``v = (1, *statistics)``.
        """
        counts = moments[:, 0, 0]
        good_share = (counts[1] + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(good_share)
        priors = counts / counts.sum()
        means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
        pooled_cov = np.average(covariances, axis=0, weights=priors)
        diagonal_cov = np.diag(_mean_and_covariance(moments.sum(axis=0))[1].diagonal())
        densities = []
        for prior, mean, class_cov in zip(priors, means, covariances, strict=True):
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            densities.append(
                ClassDensity.of(
                    prior, mean, shrunk_cov + _VARIANCE_FLOOR * np.eye(_N_FEATURES)
                )
            )
        return cls(good_share, tuple(densities))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row, or 0 for a text with no words."""
        has_words = statistics[:, STATISTICS.index("words")] > 0
        if not self.densities:
            return has_words * self.good_share
        log_bad, log_good = (
            density.log_density(statistics) for density in self.densities
        )
        return has_words * np.exp(-np.logaddexp(0, log_bad - log_good))


def document_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the ``statistics`` of its full text. Null text is treated as empty."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * _N_FEATURES
        return pa.ListArray.from_arrays(offsets, text_statistics(texts).ravel())

    statistics = apply_text_udf(
        docs.sparkSession, compute_statistics, "array<double>", text_col
    )
    return docs.select(id_col, statistics.alias("statistics"))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.05,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on all :func:`document_statistics` rows labelled 0 (bad) or 1 (good) in ``labels``.

    Other labels and null ids are ignored. Labels are deduplicated, but documents are not. If a class
    is missing, every text with words is scored as the smoothed fraction of good rows.
    Only the statistics are shuffled, and only their sums are collected to the driver.
    """
    id_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    training_df = statistics.select(col(id_col).alias("id"), "statistics").join(
        id_labels.filter(col("label").isin(0, 1)).distinct(), "id"
    )
    # Use an outer explode: Spark infers a filter from a plain one, which would recompute the statistics.
    term_pairs = (
        training_df.select("label", array_prepend("statistics", 1.0).alias("terms"))
        .select("*", posexplode_outer("terms").alias("i", "x"))
        .select("*", posexplode_outer("terms").alias("j", "y"))
    )
    moments = np.zeros((2, _N_FEATURES + 1, _N_FEATURES + 1))
    for *index, total in (
        term_pairs.groupBy("label", "i", "j").agg(expr("sum(x * y)")).collect()
    ):
        moments[*index] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    statistics: DataFrame, model: QualityModel, id_col: str = "doc_id"
) -> DataFrame:
    """Return the id and a ``score`` from 0 to 1 for each row of :func:`document_statistics`.

    Null and empty texts score 0, and identical texts get the same score. Ids may be null or duplicated.
    """
    ship_package(statistics.sparkSession)
    return statistics.select(id_col, _score_column(model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns and without a shuffle."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return docs.filter(
        apply_text_udf(docs.sparkSession, score, "double", text_col) >= min_score
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_score: float,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fit a model on ``labels`` and keep the rows that score at least ``min_score``.

    Statistics are computed once and materialized with the rows, so no text is shuffled. Releasing the
    result frees that storage. If the labels for these documents do not cover both classes, only texts
    with no words are dropped.
    """

    def store_and_filter(folder: str) -> DataFrame:
        rows = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        rows_with_stats = store(document_statistics(rows, "row"), folder)
        statistics = rows_with_stats.select(
            col("row")[id_col].alias(id_col), "statistics"
        )
        model = fit_quality_model(statistics, labels, id_col=id_col)
        threshold = min_score if model.densities else model.good_share
        return rows_with_stats.filter(_score_column(model) >= threshold).select("row.*")

    return create_scratch_table(docs.sparkSession, "measured-texts", store_and_filter)


def _score_column(model: QualityModel) -> Column:
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(statistics)))

    return arrow_udf(score, "double")("statistics")


def _matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _N_FEATURES)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
