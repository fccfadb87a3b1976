"""Measure feature drift between new videos and the baseline used for fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from reelscope.operators.histogram import unpivot_numeric
from reelscope.operators.ordered import running_totals
from reelscope.operators.small import create_small_frame


def compute_drift(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance for each feature.

    Also counts the new rows that fall outside the feature's range in ``old_df``.
    """
    combined = old_df.select(*features, lit(True).alias("is_old")).unionByName(
        new_df.select(*features, lit(False).alias("is_old"))
    )
    counts = (
        unpivot_numeric(combined, features, keep=["is_old"])
        .groupBy(col("variable").alias("feature"), "value")
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    cumulative_counts = running_totals(counts, ["feature"], ["value"], ["old", "new"])
    old_cdf, new_cdf = (
        try_divide(col(f"{sample}_before") + col(sample), f"{sample}_total")
        for sample in ("old", "new")
    )
    is_out_of_range = (old_cdf == 0) | (col("old_before") == col("old_total"))
    ks_distance = F.max(F.abs(old_cdf - new_cdf))
    out_of_range_count = F.sum(when(is_out_of_range, col("new")).otherwise(0))
    metrics = cumulative_counts.groupBy("feature").agg(
        F.sum("old").alias("old_videos"),
        F.sum("new").alias("new_videos"),
        ks_distance.alias("ks_distance"),
        when(ks_distance.isNotNull(), out_of_range_count).alias("outside_range"),
    )
    feature_names = create_small_frame(
        old_df.sparkSession, zip(features), "feature string"
    )
    return feature_names.join(metrics, "feature", "left").fillna(
        0, ["old_videos", "new_videos"]
    )
