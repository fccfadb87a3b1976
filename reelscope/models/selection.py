"""Cross-validation and feature selection for the linear model, each from one set of moments."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, when

from reelscope.features.derived import RATE_COLUMNS, with_rates
from reelscope.models.dataset import BUCKETS, LABEL, PREDICTORS, bucket
from reelscope.models.linear import least_squares
from reelscope.models.metrics import regression_metrics
from reelscope.operators.moments import compute_moments_by_group
from reelscope.operators.small import create_small_frame

FEATURE_SETS = {
    "base": PREDICTORS,
    **{
        f"without_{excluded}": [name for name in PREDICTORS if name != excluded]
        for excluded in PREDICTORS
    },
    "before_publishing": ("time_period_enc", "tag_num"),
    "with_rates": (*PREDICTORS, *RATE_COLUMNS),
}

MIN_R2_GAIN = 1e-6
R2_TIE_TOLERANCE = 1e-10
# A column is collinear with the selected ones if its unexplained variance fraction is below this.
_COLLINEARITY_TOLERANCE = 1e-11


def cross_validate(df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Evaluate each fold with a model fitted on the other folds, using two passes in total."""
    fold = col("fold")
    df = df.withColumn("fold", floor(bucket() * num_folds / BUCKETS).cast("int"))
    fold_moments = compute_moments_by_group(df, [LABEL, *PREDICTORS], fold)
    prediction = lit(None).cast("double")
    train_rows = lit(None).cast("bigint")
    for test_fold in fold_moments:
        if train_moments := [
            moments for i, moments in sorted(fold_moments.items()) if i != test_fold
        ]:
            model = least_squares(reduce(operator.add, train_moments))
            prediction = when(fold == test_fold, model.prediction()).otherwise(
                prediction
            )
            train_rows = when(fold == test_fold, model.train_rows).otherwise(train_rows)
    metrics = regression_metrics(df.withColumn("prediction", prediction), ["fold"])
    return metrics.select(
        "fold",
        train_rows.alias("train_rows"),
        col("n").alias("test_rows"),
        "r2",
        "rmse",
        "mae",
    ).dropna(subset="train_rows")


def compare_sets(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Fit a model for each feature set and return its training and test R-squared."""
    all_features = dict.fromkeys(
        name for names in feature_sets.values() for name in names
    )
    split_moments = compute_moments_by_group(
        with_rates(df), [LABEL, *all_features], col("split")
    )

    def compute_r2(predictors: Sequence[str]) -> tuple[float | None, float | None]:
        if "train" not in split_moments:
            return None, None
        model = least_squares(split_moments["train"], predictors)
        return model.r2(split_moments["train"]), model.r2(split_moments.get("test"))

    rows = [
        (name, *compute_r2(predictors)) for name, predictors in feature_sets.items()
    ]
    schema = "feature_set string, train_r2 double, test_r2 double"
    return create_small_frame(df.sparkSession, rows, schema)


def _correlation_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the correlation matrix of a wide, mostly sparse table; undefined entries are 0."""
    if len(df.select(columns[0]).take(2)) < 2:
        return np.zeros((len(columns), len(columns)))
    vectors = VectorAssembler(inputCols=list(columns), outputCol="vector").transform(df)
    return np.nan_to_num(Correlation.corr(vectors, "vector").first()[0].toArray())


def forward_selection(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Add the candidate with the largest R-squared gain until no gain exceeds ``MIN_R2_GAIN``.

    Each selected column is partialled out of the correlation matrix, so the remaining candidates'
    gains can be computed directly from the residual covariances.
    """
    columns = [LABEL, *sorted(candidates)]
    residual_cov = _correlation_matrix(df, columns)
    steps = []
    while True:
        eligible = [
            i
            for i in range(1, len(columns))
            if residual_cov[i, i] > _COLLINEARITY_TOLERANCE
        ]
        gains = {i: residual_cov[0, i] ** 2 / residual_cov[i, i] for i in eligible}
        best_gain = max(gains.values(), default=0.0)
        if best_gain <= MIN_R2_GAIN:
            break
        pivot = min(
            i for i, gain in gains.items() if gain >= best_gain - R2_TIE_TOLERANCE
        )
        residual_cov = (
            residual_cov
            - np.outer(residual_cov[pivot], residual_cov[pivot])
            / residual_cov[pivot, pivot]
        )
        steps.append(
            (len(steps) + 1, columns[pivot], float(1 - max(residual_cov[0, 0], 0.0)))
        )
    return create_small_frame(
        df.sparkSession, steps, "step_no int, column_name string, r2 double"
    )
