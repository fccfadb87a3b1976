"""Queries that analyse the factors associated with view counts in a data directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import weekday

from reelscope.analysis import channels, correlation, distributions, sketches, tags
from reelscope.analysis.bootstrap import bootstrap_correlation_intervals
from reelscope.cleaning.videos import read_clean_videos
from reelscope.features.derived import (
    CORE_VARIABLES,
    RATE_COLUMNS,
    read_derived_videos,
    read_stop_words,
)
from reelscope.features.model_table import read_model_table
from reelscope.functions.text import terms, title_tags
from reelscope.functions.times import utc_date
from reelscope.models.dataset import LABEL, PREDICTORS, read_dataset
from reelscope.operators.skew import spread
from reelscope.session import resolve_run_dir
from reelscope.sources.formats import publish, report
from reelscope.sources.schemas import COUNTERS
from reelscope.sources.tables import read_table


def describe_core_variables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact descriptive statistics of the core variables. Writes ``statistics``."""
    statistics = distributions.describe(
        read_derived_videos(spark, data_dir), CORE_VARIABLES
    )
    return report(statistics, f"{resolve_run_dir(spark, output_dir)}/statistics")


def approx_core_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of the core variables without sorting."""
    return distributions.approximate_quantiles(
        read_derived_videos(spark, data_dir), CORE_VARIABLES
    )


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier counts and rates that pass cleaning but can dominate scaling and model fits."""
    videos = read_derived_videos(spark, data_dir)
    return distributions.find_upper_outliers(
        videos, "video_id", [*COUNTERS, *RATE_COLUMNS]
    )


def view_decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile view concentration and engagement by view decile."""
    return distributions.compute_view_deciles(read_derived_videos(spark, data_dir))


def views_by_period_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views by time of day and engagement segment, with subtotals and a grand total."""
    videos = read_derived_videos(spark, data_dir)
    return distributions.build_view_cube(videos, ["time_period", "duration_segment"])


def views_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views by UTC publish weekday (Monday is 0) and hour to guide scheduling."""
    dated_videos = read_derived_videos(spark, data_dir).dropna(subset="published_at")
    with_weekday = dated_videos.withColumn(
        "publish_weekday", weekday(utc_date("published_at"))
    )
    summary = distributions.summarize_views(
        with_weekday, ["publish_weekday", "publish_hour"]
    )
    return summary.drop("total_views")


def correlate_with_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the five predictors by absolute correlation with views. Writes ``correlations``."""
    correlations = correlation.correlate(
        read_dataset(spark, data_dir).rows, PREDICTORS, LABEL
    )
    ranking = correlation.rank_by_strength(correlations)
    return report(ranking, f"{resolve_run_dir(spark, output_dir)}/correlations")


def model_column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every numeric model column with views, including tag and keyword columns."""
    feature_model, table = read_model_table(spark, data_dir)
    wide_df = feature_model.widen(table)
    numeric_cols = [
        name for name, dtype in wide_df.dtypes if dtype != "string" and name != LABEL
    ]
    return correlation.correlate(wide_df, numeric_cols, LABEL).withColumnRenamed(
        "feature", "column_name"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the core variables to detect collinear predictors."""
    return correlation.compute_pairwise_correlations(
        read_derived_videos(spark, data_dir), CORE_VARIABLES
    )


def rank_correlate_with_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each core variable's Spearman correlation with views, robust to viral outliers."""
    features = [name for name in CORE_VARIABLES if name != LABEL]
    videos = read_derived_videos(spark, data_dir)
    return correlation.compute_spearman_correlations(
        videos, "video_id", features, LABEL
    )


def bootstrap_view_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each predictor's correlation with views."""
    return bootstrap_correlation_intervals(
        read_dataset(spark, data_dir).rows, "video_id", PREDICTORS, LABEL
    )


def tag_view_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the views of videos with and without each hashtag."""
    return distributions.compute_view_lift(
        read_clean_videos(spark, data_dir), title_tags("title"), "tag"
    )


def term_view_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the views of videos with and without each title term, excluding stop words."""
    lift = distributions.compute_view_lift(
        read_clean_videos(spark, data_dir), terms("title"), "term"
    )
    return read_stop_words(spark, data_dir).join(lift, "term", "left_anti")


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, Jaccard similarity and mean views for hashtag pairs."""
    return tags.compute_co_occurrence(read_clean_videos(spark, data_dir))


def monthly_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags per publish month to check the stability of the tag columns."""
    return tags.get_monthly_top_tags(read_derived_videos(spark, data_dir))


def tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the hashtags that have no model column by co-occurrence in titles."""
    return tags.cluster_tags(read_clean_videos(spark, data_dir))


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by total views, with their median views, engagement and top video."""
    return channels.build_scorecard(read_clean_videos(spark, data_dir))


def views_against_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's views with its channel's prior mean to control for channel effects."""
    return channels.compare_to_channel_history(read_derived_videos(spark, data_dir))


def channel_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per channel to check whether likes also predict views within channels."""
    return channels.fit_likes_regressions(read_clean_videos(spark, data_dir))


def approx_distinct_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct commented videos and comment texts per day, per week and overall.

    Writes ``daily_sketches`` and estimates from them. Later queries can reuse them for any period.
    """
    daily_sketches = sketches.daily_sketches(
        read_table(spark, data_dir, "comments_raw")
    )
    stored_df = publish(
        daily_sketches, f"{resolve_run_dir(spark, output_dir)}/daily_sketches"
    )
    return sketches.estimate_distinct_by_period(stored_df)


def approx_frequent_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms account for at least 0.1% of all term occurrences in comments."""
    comments = spread(read_table(spark, data_dir, "comments_raw"), "comment_seq")
    return sketches.estimate_frequent_terms(comments, read_stop_words(spark, data_dir))
