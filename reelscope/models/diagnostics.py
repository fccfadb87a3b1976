"""OLS regression diagnostics: significance, multicollinearity and influential observations.

Each coefficient is a weighted sum of the training labels, where a row's weight is linear in its
predictors. Classical and robust standard errors therefore both reduce to sums over the rows and
can be computed in one extra pass after the fit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide

from reelscope.models.dataset import LABEL, PREDICTORS
from reelscope.models.linear import INTERCEPT, find_independent_columns, least_squares
from reelscope.operators.moments import compute_moments
from reelscope.operators.small import create_small_frame

MIN_P_VALUE = 1e-12
# Below this fraction of unexplained variance, the residuals are only rounding error.
PERFECT_FIT_TOLERANCE = 1e-9

_TERMS_SCHEMA = (
    "term string, coefficient double, std_error double, robust_std_error double, "
    "t_value double, p_value double, vif double"
)
_INFLUENCE_SCHEMA = (
    "video_id string, residual double, leverage double, cooks_distance double"
)


class Diagnostics(NamedTuple):
    """Statistics for each model term and influence measures for each training video."""

    terms: DataFrame
    influence: DataFrame


def _dot(weights: np.ndarray, columns: list[Column]) -> Column:
    return sum(
        (column * float(weight) for weight, column in zip(weights, columns)), lit(0.0)
    )


def two_sided_p_value(spark: SparkSession, t_value: float, dof: int) -> float:
    """Return the two-sided p-value of a t-statistic, using Spark's bundled Commons Math."""
    t_distribution = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
        float(dof)
    )
    return 2 * t_distribution.cumulativeProbability(-abs(t_value))


def compute_diagnostics(train: DataFrame) -> Diagnostics:
    """Regress views on the predictors and compute diagnostics. ``train`` is read several times.

    Each term gets classical and HC1 standard errors, a t-statistic, a p-value and a variance
    inflation factor. A predictor collinear with earlier ones gets a coefficient of 0 and null
    statistics. Standard errors and Cook's distances are null for a perfect fit. Empty input returns
    two empty DataFrames.
    """
    spark = train.sparkSession
    if (moments := compute_moments(train, [LABEL, *PREDICTORS])) is None:
        return Diagnostics(
            create_small_frame(spark, [], _TERMS_SCHEMA),
            create_small_frame(spark, [], _INFLUENCE_SCHEMA),
        )
    model = least_squares(moments)
    independent = find_independent_columns(moments, PREDICTORS)
    names = [moments.names[i] for i in independent]
    means = moments.mean[independent]
    spread = moments.spread[independent]
    inverse_corr = np.linalg.inv(moments.correlation[np.ix_(independent, independent)])
    centred = [col(name) - float(mean) for name, mean in zip(names, means)]
    slope_weights = [
        _dot(weights, centred) for weights in inverse_corr / np.outer(spread, spread)
    ]
    term_weights = dict(
        zip(
            [INTERCEPT, *names],
            [1 / moments.n - _dot(means, slope_weights), *slope_weights],
        )
    )

    residual = col(LABEL) - model.prediction()
    sums = [
        struct(F.sum(weight**2), F.sum((weight * residual) ** 2))
        for weight in term_weights.values()
    ]
    ss_residual, *sums = train.agg(F.sum(residual**2), *sums).first()
    dof = moments.n - len(term_weights)
    ss_total = moments.spread[0] ** 2
    term_stats, residual_variance = {}, None
    coefficients = dict(
        zip([INTERCEPT, *PREDICTORS], [model.intercept, *model.coefficients])
    )
    if dof and ss_total and ss_residual >= PERFECT_FIT_TOLERANCE * ss_total:
        residual_variance = ss_residual / dof
        for term, (classical_sum, robust_sum) in zip(term_weights, sums):
            std_error = math.sqrt(classical_sum * residual_variance)
            t_value = coefficients[term] / std_error
            p_value = max(two_sided_p_value(spark, t_value, dof), MIN_P_VALUE)
            term_stats[term] = (
                std_error,
                math.sqrt(robust_sum * moments.n / dof),
                t_value,
                p_value,
            )
    vifs = dict(zip(names, np.diag(inverse_corr).tolist()))
    terms = [
        (term, coefficient, *term_stats.get(term, [None] * 4), vifs.get(term))
        for term, coefficient in coefficients.items()
    ]

    leverage = sum(
        (x * weight for x, weight in zip(centred, slope_weights)), lit(1 / moments.n)
    )
    videos = train.select(
        "video_id", residual.alias("residual"), leverage.alias("leverage")
    )
    denominator = (
        lit(residual_variance).cast("double")
        * len(term_weights)
        * (1 - col("leverage")) ** 2
    )
    cooks_distance = try_divide(col("residual") ** 2 * col("leverage"), denominator)
    influence = videos.withColumn("cooks_distance", cooks_distance)
    return Diagnostics(create_small_frame(spark, terms, _TERMS_SCHEMA), influence)
