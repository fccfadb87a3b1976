"""Data profiling and audit metrics for tables and pipeline stages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    min_by,
    posexplode,
    when,
)

from reelscope.operators.small import create_small_frame
from reelscope.sources.formats import nan_to_null


def _union_stage_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(lit(stage).alias("stage"), "*") for stage, df in summaries.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def _unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, cast to strings that match only when the values are equal.

    Adding 0 normalizes -0.0 to 0.0.
    """
    string_cols = [
        (col(name) + 0 if dtype == "double" else col(name)).cast("string")
        for name, dtype in df.dtypes
    ]
    return nan_to_null(df).select(posexplode(array(*string_cols)).alias("at", "value"))


def profile_columns(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and exact row, missing and distinct counts per stage and column."""
    values_df = _union_stage_summaries(
        {stage: _unpivot_values(df) for stage, df in stages.items()}
    )
    counts = (
        values_df.groupBy("stage", "at", "value")
        .count()
        .groupBy("stage", "at")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count"))).alias("missing_count"),
            count("value").alias("distinct_count"),
        )
    )
    column_metadata = [
        (stage, index, *column)
        for stage, df in stages.items()
        for index, column in enumerate(df.dtypes)
    ]
    schema = "stage string, at int, column_name string, data_type string"
    metadata_df = create_small_frame(values_df.sparkSession, column_metadata, schema)
    return metadata_df.join(counts, ["stage", "at"], "left").drop("at").fillna(0)


def summarize_table_sizes(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and column names for each stage."""

    def summarize_size(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            lit(", ".join(df.columns)).alias("column_names"),
        )

    return _union_stage_summaries(
        {stage: summarize_size(df) for stage, df in stages.items()}
    )


def compute_stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stage's row count, distinct video count and mean ``avg_sentiment`` if present."""

    def summarize_stage(df: DataFrame) -> DataFrame:
        has_sentiment = "avg_sentiment" in df.columns
        mean_sentiment = (
            avg("avg_sentiment") if has_sentiment else lit(None).cast("double")
        )
        return df.agg(
            count("*").alias("row_count"),
            count_distinct("video_id").alias("video_count"),
            mean_sentiment.alias("mean_sentiment"),
        )

    return _union_stage_summaries(
        {stage: summarize_stage(df) for stage, df in stages.items()}
    )


def coverage(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return row counts and the fraction of comments collected for each video in either table."""
    video_counts = videos.groupBy("video_id").agg(
        count("*").alias("video_rows"),
        min_by("comments_count", "video_seq").alias("comments_count"),
    )
    comment_counts = comments.groupBy("video_id").agg(count("*").alias("comment_rows"))
    joined_df = video_counts.join(comment_counts, "video_id", "full").fillna(
        0, ["video_rows", "comment_rows"]
    )
    expected = col("comments_count")
    actual = col("comment_rows")
    status = when(col("video_rows") == 0, "no_video").when(actual == 0, "no_comments")
    return joined_df.select(
        "video_id",
        "video_rows",
        "comment_rows",
        "comments_count",
        when(expected > 0, actual / expected).alias("coverage"),
        status.otherwise("matched").alias("status"),
    )
