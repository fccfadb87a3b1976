"""Least absolute error linear regression, which is robust to outliers such as viral videos.

The L1 loss is smoothed with a logarithmic barrier and minimised by Newton's method, using one
aggregation per iteration while the smoothing parameter decays (Boyd and Vandenberghe, "Convex
Optimization", chapter 11). At the smoothed optimum, the MAE exceeds its minimum by at most the
smoothing parameter, so the stopping criterion is an optimality bound rather than slow progress.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, from_json, lit, log, posexplode, sqrt

from reelscope.models.dataset import LABEL, PREDICTORS
from reelscope.models.linear import LinearModel, find_independent_columns, least_squares
from reelscope.operators.lineage import cached
from reelscope.operators.moments import compute_moments

MAX_ITERATIONS = 200
# Number of step sizes evaluated together in each pass, so line search needs no extra pass.
_LINE_SEARCH_STEPS = 8
_SMOOTHING_DECAY = 0.1
# Thresholds on the squared Newton decrement: per row to reduce smoothing, and in total to stop.
_NEAR_OPTIMUM, _AT_OPTIMUM = 0.1, 0.25
# Errors below this fraction of the largest magnitudes involved are floating-point noise.
_EPSILON = 1e-14


class RobustFit(NamedTuple):
    """A fitted model and its mean absolute error on the training set."""

    model: LinearModel
    train_mae: float


class _LossEvaluation(NamedTuple):
    """The mean absolute error and the Newton step of the smoothed loss for a weight vector."""

    weights: np.ndarray
    mae: float
    step: np.ndarray
    decrement: float


class _SmoothedL1Loss:
    """Evaluates candidate weights on a DataFrame with label ``y`` and feature array ``x``."""

    def __init__(self, design_df: DataFrame, size: int):
        self._design, self._size = design_df, size
        x = [col("x")[i] for i in range(size)]
        self._residual = col("y") - sum(x[i] * col("trial")[i] for i in range(size))
        residual = col("residual")
        smoothing = col("trial")[size]
        root = col("root")
        self._root = sqrt(residual * residual + smoothing * smoothing)
        slope = residual / (smoothing + root)
        curvature = smoothing / (root * (smoothing + root))
        self._aggregates = [
            avg(root - smoothing * log(smoothing + root)).alias("loss"),
            avg(F.abs(residual)).alias("mae"),
            array(*[avg(slope * value) for value in x]).alias("descent"),
            array(
                *[
                    avg(curvature * a * b)
                    for a, b in combinations_with_replacement(x, 2)
                ]
            ).alias("curvature"),
        ]

    def best_of(
        self, candidates: Sequence[np.ndarray], smoothing: float
    ) -> _LossEvaluation:
        """Return the evaluation of the candidate with the lowest smoothed loss."""
        # Pass the candidates as one array literal so the generated code is the same in every pass.
        trials = json.dumps([[*weights, smoothing] for weights in candidates])
        trials = from_json(lit(trials), "array<array<double>>")
        results = (
            self._design.select("*", posexplode(trials).alias("number", "trial"))
            .withColumn("residual", self._residual)
            .withColumn("root", self._root)
            .groupBy("number")
            .agg(*self._aggregates)
            .collect()
        )
        best = min(results, key=lambda row: (row.loss, row.number))
        hessian = np.zeros((self._size, self._size))
        hessian[np.triu_indices(self._size)] = best.curvature
        step = np.linalg.solve(hessian + np.triu(hessian, 1).T, best.descent)
        return _LossEvaluation(
            candidates[best.number],
            best.mae,
            step,
            abs(step @ best.descent) / smoothing,
        )


def _minimise(
    loss: _SmoothedL1Loss,
    initial_weights: np.ndarray,
    n: int,
    scale: float,
    tolerance: float,
) -> _LossEvaluation:
    """Run Newton's method from ``initial_weights``, reducing smoothing until within tolerance."""
    noise_floor = float(scale + np.abs(initial_weights).sum()) * _EPSILON
    smoothing = max(loss.best_of([initial_weights], scale).mae, noise_floor)
    candidates = [initial_weights]
    for _ in range(MAX_ITERATIONS):
        best = loss.best_of(candidates, smoothing)
        target_smoothing = max(tolerance * best.mae, noise_floor)
        if smoothing <= target_smoothing and n * best.decrement < _AT_OPTIMUM:
            return best
        if smoothing > target_smoothing and best.decrement < _NEAR_OPTIMUM:
            # Aim slightly below the target, because it decreases along with the MAE.
            smoothing = max(smoothing * _SMOOTHING_DECAY, 0.9 * target_smoothing)
        damped_step_size = 1 / (1 + math.sqrt(n * best.decrement))
        step_sizes = np.geomspace(damped_step_size, 1.0, _LINE_SEARCH_STEPS)
        candidates = [best.weights + step_size * best.step for step_size in step_sizes]
    raise ArithmeticError(f"the fit did not converge in {MAX_ITERATIONS} steps")


def least_absolute_error(
    train_df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    tolerance: float = 0.005,
) -> RobustFit | None:
    """Fit a linear model whose MAE is within about ``tolerance`` (relative) of the minimum."""
    moments = compute_moments(train_df, [LABEL, *predictors])
    if moments is None:
        return None
    feature_indices = find_independent_columns(moments, predictors)
    means = moments.mean[feature_indices]
    stddevs = moments.spread[feature_indices] / math.sqrt(moments.n)
    scaled_features = [
        (col(moments.names[i]) - float(mean)) / float(stddev)
        for i, mean, stddev in zip(feature_indices, means, stddevs)
    ]
    design_df = train_df.select(
        col(LABEL).alias("y"), array(lit(1.0), *scaled_features).alias("x")
    )
    coefficients = np.array([0.0, *least_squares(moments, predictors).coefficients])
    initial_weights = np.array(
        [moments.mean[0], *(coefficients[feature_indices] * stddevs)]
    )
    with cached(design_df):
        loss = _SmoothedL1Loss(design_df, len(initial_weights))
        best = _minimise(
            loss, initial_weights, moments.n, abs(moments.high[0]) or 1.0, tolerance
        )
    coefficients[feature_indices] = best.weights[1:] / stddevs
    intercept = float(best.weights[0] - coefficients @ moments.mean)
    standardized_coefs = [None] * len(predictors)
    model = LinearModel(
        list(predictors),
        intercept,
        coefficients[1:].tolist(),
        standardized_coefs,
        moments.n,
    )
    return RobustFit(model, best.mae)
