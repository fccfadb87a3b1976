"""Percentile bootstrap confidence intervals for correlations.

Each resample draws ``n`` rows with replacement from the full table, regardless of its size. Rows
are split into blocks, a seeded multinomial allocates the draws across blocks, and each block is
sampled locally. Blocks return only the sufficient statistics for the correlation, so resamples
are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, percentile, percentile_approx, sqrt

from reelscope.analysis.correlation import correlate
from reelscope.functions.aggregates import clip
from reelscope.operators.ordered import number_rows

BLOCK_ROWS = 4096

_SUMS = ("x", "y", "xx", "yy", "xy")
# A variance at or below this fraction of the mean square is floating-point noise, so the resample
# is treated as constant.
_VARIANCE_EPSILON = 1e-13


def _make_block_resampler(
    features: Sequence[str], target: str, n: int, resamples: int, seed: int
) -> Callable:
    """Build the per-block resampling UDF as a closure, so executors do not need this package."""

    def get_draw_counts(block_id: int) -> np.ndarray:
        """Return the block's draw count for each resample by bisecting the block range.

        Each binomial split is seeded by its range, so all tasks compute the same allocation.
        """
        low = 0
        high = math.ceil(n / BLOCK_ROWS)
        draws = np.full(resamples, n)
        while high - low > 1:
            mid = (low + high) // 2
            left_prob = (
                (mid - low)
                * BLOCK_ROWS
                / (min(high * BLOCK_ROWS, n) - low * BLOCK_ROWS)
            )
            left_draws = np.random.default_rng([seed, low, high]).binomial(
                draws, left_prob
            )
            low, high, draws = (
                (low, mid, left_draws)
                if block_id < mid
                else (mid, high, draws - left_draws)
            )
        return draws

    def resample_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block, block_id = block.sort_by("_row"), key[0].as_py()
        size = len(block)
        x = np.stack([block[name].to_numpy() for name in features])
        y = np.broadcast_to(block[target].to_numpy(), x.shape)
        terms = np.stack([x, y, x * x, y * y, x * y])
        rng = np.random.default_rng([seed, block_id, block_id + 1])
        samples = (
            rng.integers(size, size=count) for count in get_draw_counts(block_id)
        )
        sums = np.hstack(
            [terms @ np.bincount(indices, minlength=size) for indices in samples]
        )
        key_columns = {
            "resample": np.repeat(np.arange(resamples), len(features)),
            "feature": list(features) * resamples,
        }
        return pa.table(key_columns | dict(zip(_SUMS, sums)))

    return resample_block


def bootstrap_correlation_intervals(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    target: str,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Correlate each feature with the target, adding bootstrap ``lower_bound`` and ``upper_bound``.

    ``df`` must not contain nulls. It is scanned several times, so pass a materialized DataFrame.
    """
    columns = [*features, target]
    approx_medians = [percentile_approx(name, 0.5, 100) for name in columns]
    n, *medians = df.agg(F.count("*"), *approx_medians).first()
    # Centre on the medians to keep the sums numerically stable in resamples without viral outliers.
    centred_df = number_rows(df, [id_col], "_row", start=0).select(
        "_row",
        *[
            (col(name) - float(median or 0)).alias(name)
            for name, median in zip(columns, medians)
        ],
    )
    schema = "resample long, feature string, " + ", ".join(
        f"{name} double" for name in _SUMS
    )
    moments = (
        centred_df.groupBy(floor(col("_row") / BLOCK_ROWS).alias("_block"))
        .applyInArrow(
            _make_block_resampler(features, target, n, resamples, seed), schema
        )
        .groupBy("feature", "resample")
        .agg(*[(F.sum(name) / max(n, 1)).alias(name) for name in _SUMS])
    )
    x, y, xx, yy, xy = map(col, _SUMS)
    x_variance, y_variance = xx - x * x, yy - y * y
    resampled_r = clip((xy - x * y) / sqrt(x_variance * y_variance), -1.0, 1.0)
    tail_prob = (1 - confidence) / 2
    bounds = (
        moments.filter(
            (x_variance > xx * _VARIANCE_EPSILON)
            & (y_variance > yy * _VARIANCE_EPSILON)
        )
        .groupBy("feature")
        .agg(
            percentile(resampled_r, tail_prob).alias("lower_bound"),
            percentile(resampled_r, 1 - tail_prob).alias("upper_bound"),
        )
    )
    return correlate(df, features, target).join(bounds, "feature", "left")
