"""Distribution statistics for numeric variables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    create_map,
    explode,
    floor,
    get,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
)

from reelscope.functions.aggregates import as_exact_decimal
from reelscope.operators import histogram
from reelscope.operators.histogram import column_quantiles, unpivot_numeric, quantile
from reelscope.operators.lineage import materialize
from reelscope.operators.ordered import number_rows
from reelscope.operators.small import create_small_frame
from reelscope.session import run_concurrently

IQR_MULTIPLIER = 3
SUBTOTAL_LABEL = "all"


def describe(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each variable's count, mean, sample stddev, min, max and exact quartiles."""
    input_df = materialize(df.select(*variables))
    moment_aggs = [
        struct(count(name), avg(name), stddev_samp(name)) for name in variables
    ]
    probabilities = {
        "min_value": 0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "max_value": 1,
    }
    moments, quantiles = run_concurrently(
        df.sparkSession,
        input_df.agg(*moment_aggs).first,
        lambda: column_quantiles(input_df, variables, list(probabilities.values())),
    )
    rows = [(name, *stats, *quantiles[name]) for name, stats in zip(variables, moments)]
    stat_fields = ", ".join(
        f"{name} double" for name in ("mean", "stddev", *probabilities)
    )
    return create_small_frame(
        df.sparkSession, rows, f"variable string, n bigint, {stat_fields}"
    )


def approximate_quantiles(
    df: DataFrame,
    variables: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in one pass using mergeable sketches.

    The relative rank error is at most 1/``accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        unpivot_numeric(df, variables)
        .groupBy("variable")
        .agg(
            count("value").alias("n"),
            percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
    )
    return sketches.select("*", posexplode("estimates").alias("at", "estimate")).select(
        "variable", get(lit(list(percentiles)), "at").alias("percent"), "n", "estimate"
    )


def find_upper_outliers(
    df: DataFrame, id_col: str, variables: Sequence[str]
) -> DataFrame:
    """Return the values above their variable's upper fence, Q3 + 3 * IQR."""
    input_df = materialize(df.select(id_col, *variables))
    unpivoted_df = unpivot_numeric(input_df, variables, keep=[id_col])
    quartiles = column_quantiles(input_df, variables, [0.25, 0.75]).items()
    fences = {
        name: q3 + (q3 - q1) * IQR_MULTIPLIER
        for name, (q1, q3) in quartiles
        if q3 is not None
    }
    fence_map = create_map(*[lit(item) for pair in fences.items() for item in pair])
    return unpivoted_df.select(
        id_col,
        "variable",
        col("value").alias("observed"),
        fence_map.cast("map<string,double>")[col("variable")].alias("upper_fence"),
    ).filter(col("observed") > col("upper_fence"))


def compute_view_deciles(videos: DataFrame) -> DataFrame:
    """Compute the share of total views and the engagement metrics for each view decile."""
    input_df = videos.select("video_id", "views", "like_rate", "avg_sentiment")
    ranked_df = number_rows(input_df, ["views", "video_id"], "position", start=0)
    views_sum = F.sum(as_exact_decimal("views")).cast("double")
    total_videos, total_views = ranked_df.agg(count("*"), views_sum).first()
    decile = floor(try_divide(col("position") * 10, lit(total_videos))) + 1
    return ranked_df.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("video_count"),
        F.min("views").alias("min_views"),
        F.max("views").alias("max_views"),
        (views_sum / lit(total_views)).alias("view_share"),
        avg("like_rate").alias("mean_like_rate"),
        avg("avg_sentiment").alias("mean_sentiment"),
    )


def summarize_views(videos: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's video count, total, mean and exact median views, and mean sentiment."""
    sentiment_sum = F.sum("avg_sentiment").alias("sentiment")
    total_views = F.sum(as_exact_decimal("views") * col("rows"))
    video_count = F.sum("rows")
    return (
        histogram.histogram(videos, keys, "views", sentiment_sum)
        .groupBy(*keys)
        .agg(
            video_count.alias("video_count"),
            total_views.alias("total_views"),
            (total_views.cast("double") / video_count).alias("mean_views"),
            quantile("views", 0.5).alias("median_views"),
            (F.sum("sentiment") / video_count).alias("mean_sentiment"),
        )
    )


def compute_view_lift(videos: DataFrame, tokens: Column, name: str) -> DataFrame:
    """Run ``summarize_views`` per token and add ``lift`` over mean views of videos without it."""
    df = materialize(
        videos.select("views", "avg_sentiment", array_distinct(tokens).alias(name))
    )
    overall_count, overall_views = df.agg(
        count("*"), F.sum(as_exact_decimal("views"))
    ).first()
    summary = summarize_views(df.withColumn(name, explode(name)), [name])
    baseline_views = (lit(overall_views) - col("total_views")).cast("double")
    baseline_mean = try_divide(baseline_views, overall_count - col("video_count"))
    return summary.withColumn("lift", try_divide("mean_views", baseline_mean)).drop(
        "total_views"
    )


def build_view_cube(videos: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Run ``summarize_views`` over a cube of the dimensions, labelling subtotals ``all``."""
    for name in dimensions:
        videos = videos.withColumn(name, explode(array(name, lit(SUBTOTAL_LABEL))))
    return summarize_views(videos, dimensions).drop("total_views")
