"""Means and co-moments of numeric columns: the sufficient statistics for least squares."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, posexplode


@dataclass(frozen=True)
class Moments:
    """Row count, minima, maxima, means and scatter matrix of a set of columns."""

    names: tuple[str, ...]
    n: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows."""
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            self.names,
            n,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    @property
    def spread(self) -> np.ndarray:
        """Each column's root sum of squared deviations; exactly 0 for a constant column."""
        return np.where(
            self.low < self.high, np.sqrt(np.abs(np.diag(self.scatter))), 0.0
        )

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with 0 for every entry that involves a constant column."""
        scale = np.outer(self.spread, self.spread)
        return np.divide(self.scatter, scale, out=np.zeros_like(scale), where=scale > 0)


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: Column
) -> dict[Hashable, Moments]:
    """Compute the moments of non-null columns for a few groups, such as folds, in one pass.

    Each row of the covariance matrix is aggregated as a separate group, which keeps the generated
    code small for wide tables.
    """
    values = array(*columns).cast("array<double>")
    values_df = df.select(group_col.alias("group"), values.alias("values"))
    covariances = [covar_pop("value", col("values")[i]) for i in range(len(columns))]
    summary = (
        values_df.select("*", posexplode("values").alias("at", "value"))
        .groupBy("group", "at")
        .agg(
            count("*"),
            F.min("value"),
            F.max("value"),
            avg("value"),
            array(*covariances),
        )
    )
    stats_by_group = defaultdict(list)
    for key, _index, *stats in sorted(summary.collect(), key=lambda row: row["at"]):
        stats_by_group[key].append(stats)
    moments = {}
    for key, stats in stats_by_group.items():
        counts, minima, maxima, means, covariance = map(np.array, zip(*stats))
        moments[key] = Moments(
            tuple(columns),
            int(counts[0]),
            minima,
            maxima,
            means,
            covariance * counts[0],
        )
    return moments


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments over all rows, or return ``None`` if the DataFrame is empty."""
    return compute_moments_by_group(df, columns, lit(True)).get(True)
