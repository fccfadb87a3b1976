"""Ordinary least squares computed from the moments of the training data.

A single pass over the table yields a scatter matrix, from which any subset of predictors or folds
can be fitted without rescanning the data. Unlike a general solver, this also has an explicit rule
for collinearity: a predictor that is linearly dependent on earlier ones gets a coefficient of 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelscope.models.dataset import LABEL, PREDICTORS, Dataset
from reelscope.operators.moments import Moments, compute_moments
from reelscope.operators.small import create_small_frame
from reelscope.sources.formats import publish, read_parquet

INTERCEPT = "intercept"

# Floating-point error tolerance for each correlation.
_COLLINEARITY_TOLERANCE = 1e-13

_MODEL_SCHEMA = (
    "predictors array<string>, intercept double, coefficients array<double>, "
    "standardized array<double>, train_rows bigint, periods array<string>"
)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear regression model and the period encoding that its inputs must use."""

    predictors: list[str]
    intercept: float
    coefficients: list[float]
    standardized: list[float | None]
    train_rows: int
    periods: list[str] | None = None

    def prediction(self) -> Column:
        """Return a column expression for predicted views, without clipping or rounding."""
        terms = (
            col(name) * weight
            for name, weight in zip(self.predictors, self.coefficients)
        )
        return sum(terms, lit(self.intercept))

    def r2(self, moments: Moments | None) -> float | None:
        """Compute R-squared from ``moments``. Return ``None`` for empty data or a constant label."""
        if (
            moments is None
            or moments.spread[label_index := moments.names.index(LABEL)] == 0
        ):
            return None
        indices = [label_index, *map(moments.names.index, self.predictors)]
        weights = np.array([1.0, *np.negative(self.coefficients)])
        bias = weights @ moments.mean[indices] - self.intercept
        ss_residual = (
            weights @ moments.scatter[np.ix_(indices, indices)] @ weights
            + moments.n * bias**2
        )
        return float(
            1 - max(ss_residual, 0.0) / moments.scatter[label_index, label_index]
        )


def find_independent_columns(moments: Moments, names: Sequence[str]) -> list[int]:
    """Return the indices of columns linearly independent of the intercept and earlier columns."""
    correlation = moments.correlation
    independent: list[int] = []
    for i in map(moments.names.index, names):
        coefficients = np.linalg.solve(
            correlation[np.ix_(independent, independent)], correlation[independent, i]
        )
        residual_variance = (
            correlation[i, i] - correlation[independent, i] @ coefficients
        )
        if (
            len(independent) < moments.n - 1
            and residual_variance
            > _COLLINEARITY_TOLERANCE * (1 + np.abs(coefficients).sum()) ** 2
        ):
            independent.append(i)
    return independent


def least_squares(
    moments: Moments, predictors: Sequence[str] = PREDICTORS
) -> LinearModel:
    """Regress views on the predictors, with an intercept and no regularization."""
    label_index = moments.names.index(LABEL)
    spread = moments.spread
    correlation = moments.correlation
    independent = find_independent_columns(moments, predictors)
    standardized, coefficients = np.zeros((2, len(moments.names)))
    standardized[independent] = np.linalg.solve(
        correlation[np.ix_(independent, independent)],
        correlation[independent, label_index],
    )
    coefficients[independent] = (
        standardized[independent] * spread[label_index] / spread[independent]
    )
    indices = [moments.names.index(name) for name in predictors]
    return LinearModel(
        predictors=list(predictors),
        intercept=float(moments.mean[label_index] - coefficients @ moments.mean),
        coefficients=coefficients[indices].tolist(),
        standardized=(
            standardized[indices].tolist()
            if spread[label_index]
            else [None] * len(indices)
        ),
        train_rows=moments.n,
    )


def fit(dataset: Dataset) -> LinearModel | None:
    """Fit a linear model on the training split, or return ``None`` if the split is empty."""
    moments = compute_moments(dataset.train, [LABEL, *PREDICTORS])
    return moments and replace(least_squares(moments), periods=dataset.periods)


def predict(model: LinearModel | None, df: DataFrame) -> DataFrame:
    """Add ``prediction``, which is null if ``model`` is ``None`` or any predictor is null."""
    prediction = model.prediction() if model else lit(None).cast("double")
    return df.withColumn("prediction", prediction)


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per term. ``standardized`` coefficients are comparable across units."""
    rows = []
    if model:
        terms = zip(model.predictors, model.coefficients, model.standardized)
        rows = [
            (*term, model.train_rows)
            for term in [(INTERCEPT, model.intercept, None), *terms]
        ]
    schema = "term string, coefficient double, standardized double, train_rows bigint"
    return create_small_frame(spark, rows, schema)


def save(spark: SparkSession, model: LinearModel | None, path: str) -> None:
    """Save the model as a single-row table, or an empty table if ``model`` is ``None``."""
    publish(
        create_small_frame(spark, [astuple(model)] if model else [], _MODEL_SCHEMA),
        path,
    )


def load(spark: SparkSession, path: str) -> LinearModel | None:
    """Load a model written by ``save``, or return ``None`` if the table is empty."""
    row = read_parquet(spark, path, _MODEL_SCHEMA).first()
    return row and LinearModel(*row)
