"""Channel rankings and the effect of a channel on its videos' views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    max_by,
    try_divide,
    var_pop,
    when,
)

from reelscope.functions.aggregates import (
    pearson,
    has_multiple_values,
    as_exact_decimal,
)
from reelscope.operators.histogram import histogram, quantile
from reelscope.operators.lineage import materialize
from reelscope.operators.ordered import running_totals
from reelscope.operators.skew import lookup_join


def build_scorecard(videos: DataFrame) -> DataFrame:
    """Summarize each channel's views, engagement, sentiment, top video and rank by total views."""
    views_histogram = histogram(
        videos.dropna(subset="channel"),
        ["channel"],
        "views",
        F.sum(as_exact_decimal("likes")).alias("likes"),
        F.sum("avg_sentiment").alias("sentiment"),
        F.min("video_id").alias("video_id"),
    )
    total_views = F.sum(col("views") * col("rows"))
    channel_stats = materialize(
        views_histogram.groupBy("channel").agg(
            F.sum("rows").alias("video_count"),
            total_views.alias("total_views"),
            quantile("views", 0.5).alias("median_views"),
            (F.sum("likes").cast("double") / total_views).alias("like_rate"),
            (F.sum("sentiment") / F.sum("rows")).alias("mean_sentiment"),
            max_by("video_id", "views").alias("top_video_id"),
        )
    )
    higher_ranked_count = col("rows_total") - col("rows_before") - col("rows")
    ranks = histogram(channel_stats, [], "total_views").select(
        "total_views", (higher_ranked_count + 1).alias("channel_rank")
    )
    ranked_df = lookup_join(channel_stats, ranks, ["total_views"], ["channel"])
    return ranked_df.select(*channel_stats.columns, "channel_rank")


def compare_to_channel_history(videos: DataFrame) -> DataFrame:
    """Compare each video's views with the mean of its channel's strictly earlier videos."""
    keys = ["channel", "published_at"]
    dated_videos = materialize(
        videos.select("video_id", *keys, "views").dropna(subset=keys)
    )
    totals = dated_videos.groupBy(*keys).agg(
        count("*").alias("videos"), F.sum(as_exact_decimal("views")).alias("reach")
    )
    prior_count = col("videos_before")
    history = running_totals(
        totals, ["channel"], ["published_at"], ["videos", "reach"]
    ).select(
        *keys,
        prior_count.alias("earlier_videos"),
        try_divide(col("reach_before").cast("double"), prior_count).alias(
            "earlier_mean_views"
        ),
    )
    return lookup_join(dated_videos, history, keys, ["video_id"], "inner").select(
        "video_id",
        "channel",
        "views",
        "earlier_videos",
        "earlier_mean_views",
        try_divide("views", "earlier_mean_views").alias("view_ratio"),
    )


def fit_likes_regressions(videos: DataFrame) -> DataFrame:
    """Fit a least-squares regression of views on likes per channel, using mergeable aggregates."""
    slope = when(
        has_multiple_values("likes"),
        try_divide(covar_pop("likes", "views"), var_pop("likes")),
    )
    return (
        videos.dropna(subset="channel")
        .groupBy("channel")
        .agg(
            count("*").alias("video_count"),
            slope.alias("slope"),
            (avg("views") - slope * avg("likes")).alias("intercept"),
            F.pow(pearson("likes", "views"), 2).alias("r2"),
        )
    )
