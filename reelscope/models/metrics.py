"""Regression metrics comparing predicted and observed views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from reelscope.functions.aggregates import has_multiple_values
from reelscope.models.dataset import LABEL


def error() -> Column:
    """Return the residual: observed views minus ``prediction``."""
    return col(LABEL) - col("prediction")


def regression_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``r2``, ``rmse`` and ``mae`` per group, ignoring null predictions.

    ``r2`` is relative to the group's own mean and is null if the label is constant.
    """
    mse = avg(error() * error())
    scored_df = predictions.filter(col("prediction").isNotNull())
    return scored_df.groupBy(*keys).agg(
        count("*").alias("n"),
        when(has_multiple_values(LABEL), 1 - try_divide(mse, var_pop(LABEL))).alias(
            "r2"
        ),
        sqrt(mse).alias("rmse"),
        # Cap MAE at RMSE, its upper bound, which floating-point error could otherwise exceed.
        least(avg(F.abs(error())), sqrt(mse)).alias("mae"),
    )
