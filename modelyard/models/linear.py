"""Least-squares regression on a feature array."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, when

from modelyard.functions.arrays import dot, feature_at
from modelyard.models.base import Model
from modelyard.operators.encoding import decode_labels
from modelyard.session import create_local_df

INTERCEPT_TERM = -1


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model fitted on ``row_count`` rows. With no rows, it has no intercept and predicts null."""

    features: str
    weights: list[float]
    intercept: float | None
    row_count: int

    @property
    def is_fitted(self) -> bool:
        return self.intercept is not None and math.isfinite(self.intercept)

    def score(self) -> Column:
        return dot(self.features, self.weights) + lit(self.intercept)

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.score())

    def terms(self, names: DataFrame) -> DataFrame:
        """Return ``(term_no, term_name, coefficient)`` rows, looking up names in a ``(code, entry_name)`` table."""
        rows = (
            enumerate([self.intercept, *self.weights], INTERCEPT_TERM)
            if self.is_fitted
            else []
        )
        coefficients_df = create_local_df(
            names.sparkSession, rows, "term_no int, coefficient double"
        )
        decoded_df = decode_labels(coefficients_df, "term_no", names, "name")
        term_name = when(F.col("term_no") == INTERCEPT_TERM, "intercept").otherwise(
            F.col("name")
        )
        return decoded_df.select("term_no", term_name.alias("term_name"), "coefficient")


def fit_linear(df: DataFrame, features: str, width: int, target: str) -> LinearModel:
    """Regress ``target`` on ``width`` finite features, with an intercept.

    MLlib solves the normal equations in one pass. It sums raw squares, which loses precision for
    columns far from zero, so a preliminary pass computes the means used to centre the columns and
    detects constant columns, which get weight 0.
    """
    columns = [
        *(feature_at(features, i) for i in range(width)),
        F.col(target).cast("double"),
    ]
    row_count, means, has_variance = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(F.min(col) < F.max(col) for col in columns)),
    ).first()
    weights = np.zeros(width)
    if not row_count:
        return LinearModel(features, weights.tolist(), None, 0)
    active_indices = [i for i in range(width) if has_variance[i]]
    if active_indices and has_variance[-1]:
        centred_df = df.select(
            array_to_vector(
                array(*(columns[i] - means[i] for i in active_indices))
            ).alias("features"),
            (columns[-1] - means[-1]).alias("label"),
        )
        # maxIter and tol only matter for collinear features, and add no passes over the data.
        model = LinearRegression(solver="normal", maxIter=10_000, tol=1e-15).fit(
            centred_df
        )
        weights[active_indices] = model.coefficients.toArray()
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(features, weights.tolist(), intercept, row_count)
