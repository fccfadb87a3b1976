"""Exact quantiles and ranks from a sorted histogram.

Spark's ``percentile`` holds all of a group's distinct values in one task. The histogram is instead
built with map-side aggregation and accumulated over range partitions, so neither a large group nor
a frequent value causes skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from reelscope.operators.ordered import running_totals, values_at_ranks


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count rows and compute ``extra_aggs`` per group and distinct non-null ``value_col`` value.

    Within each group, ``rows`` counts the rows with that value, ``rows_before`` counts those with
    a smaller value and ``rows_total`` counts all those with a non-null value.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*keys, value_col).agg(
        count("*").alias("rows"), *extra_aggs
    )
    return running_totals(counts_df, keys, [value_col], ["rows"])


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a group's histogram to an exact quantile, using linear interpolation."""
    position = (col("rows_total") - 1) * probability

    def get_value_at(index: Column) -> Column:
        return F.max(when(col("rows_before") <= index, col(value_col).cast("double")))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def mean(value_col: str) -> Column:
    """Aggregate a group's histogram to the count-weighted mean of ``value_col``."""
    return F.sum(col(value_col).cast("double") * col("rows")) / F.sum("rows")


def centred_rank() -> Column:
    """Return a histogram row's rank, averaged over ties, minus the group's mean rank."""
    return col("rows_before") + (col("rows") - col("rows_total")) / 2


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``variable`` and ``value``, so one pass handles them all."""
    numeric_df = df.select(*keep, *[col(name).cast("double") for name in columns])
    return numeric_df.unpivot(list(keep), list(columns), "variable", "value")


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact, interpolated quantiles of a few columns; ``None`` where there is no data."""

    def get_bounding_ranks(n: int) -> list[int]:
        return [
            round_fn((n - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(values: dict[int, float], position: float) -> float:
        lower = values[math.floor(position)]
        upper = values[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    counts_df = (
        unpivot_numeric(df, columns).dropna().groupBy("variable", "value").count()
    )
    order_stats = values_at_ranks(
        counts_df, "variable", "value", "count", get_bounding_ranks
    )
    return {name: [None] * len(probabilities) for name in columns} | {
        name: [interpolate(values, (n - 1) * p) for p in probabilities]
        for name, (n, values) in order_stats.items()
    }
