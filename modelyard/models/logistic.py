"""Binary logistic regression with L2 regularization on the weights of unscaled features.

On correlated features with very different scales, MLlib's L-BFGS has still not converged after
a thousand passes over the data. Newton's method is scale-invariant and needs about eight. In
each pass, the tasks sum the gradient and Hessian over their partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp

from modelyard.models.aggregation import feature_matrix, sum_over_partitions
from modelyard.models.linear import LinearModel
from modelyard.tasks import Batches
from modelyard.workspace import cached

# Stop when another step would reduce the objective by less than this fraction.
TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticModel(LinearModel):
    objective: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 and a ``prediction``, which is 1 if the probability exceeds 0.5."""
        scored_df = df.withColumn("probability", 1 / (1 + exp(-self.score())))
        return scored_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("bigint")
        )


def fit_logistic(
    df: DataFrame,
    features: str,
    width: int,
    target: str,
    c: float = 1.0,
    max_iter: int = 1_000,
) -> LogisticModel:
    """Minimize half the squared L2 norm of the weights plus ``c`` times the total log loss.

    ``target`` must be 0 or 1, and the intercept is not regularized. Single-class input yields a model
    that predicts that class with probability 1.
    """
    with cached(
        df.select(col(features).alias("x"), col(target).alias("y"))
    ) as train_df:
        row_count, positive_rate = train_df.agg(count("*"), avg("y")).first()
        trivial_intercepts = {None: None, 0: -math.inf, 1: math.inf}
        if positive_rate in trivial_intercepts:
            return LogisticModel(
                features,
                [0.0] * width,
                trivial_intercepts[positive_rate],
                row_count,
                0.0,
            )

        evaluate = partial(
            _evaluate_objective, train_df, train_df.rdd.getNumPartitions(), c
        )
        terms = np.append(
            np.zeros(width), math.log(positive_rate / (1 - positive_rate))
        )
        objective, gradient, step = evaluate(terms)
        for _ in range(max_iter):
            if gradient @ step / 2 <= TOLERANCE * objective:
                break
            trial = evaluate(terms - step)
            if trial[0] < objective:
                terms, (objective, gradient, step) = terms - step, trial
            else:
                step = step / 2
    return LogisticModel(
        features, terms[:-1].tolist(), float(terms[-1]), row_count, objective
    )


def _evaluate_objective(
    rows: DataFrame, partitions: int, c: float, terms: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the objective at ``terms``, its gradient and the Newton step to subtract, in one pass."""
    result_template = np.empty((terms.size + 2, terms.size))
    sums = c * sum_over_partitions(
        rows, partitions, partial(_loss_and_derivatives, terms), result_template
    )
    penalty_mask = np.append(np.ones(terms.size - 1), 0.0)
    objective = float(sums[0, 0] + penalty_mask @ terms**2 / 2)
    gradient = sums[1] + penalty_mask * terms
    hessian = sums[2:] + np.diag(penalty_mask)
    scale = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
    step = (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0] / scale
    )
    return objective, gradient, step


def _loss_and_derivatives(terms: np.ndarray, batches: Batches) -> np.ndarray:
    """Return a matrix with the log loss at ``[0, 0]``, its gradient in row 1 and its Hessian in the remaining rows."""
    sums = np.zeros((terms.size + 2, terms.size))
    for batch in batches:
        x = np.column_stack([feature_matrix(batch["x"]), np.ones(batch.num_rows)])
        y, log_odds = batch["y"].to_numpy(), x @ terms
        loss_if_0 = np.logaddexp(0, log_odds)
        loss_if_1 = np.logaddexp(0, -log_odds)
        sums[0, 0] += np.where(y, loss_if_1, loss_if_0).sum()
        sums[1] += (np.exp(-loss_if_1) - y) @ x
        sums[2:] += (x.T * np.exp(-loss_if_0 - loss_if_1)) @ x
    return sums
