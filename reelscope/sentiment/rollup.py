"""Per-video comment aggregates: mean sentiment score and concatenated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    struct,
)

from reelscope.collection.comments import COMMENTS_PER_VIDEO, get_first_comments
from reelscope.operators.ordered import number_within
from reelscope.operators.skew import HotKeys
from reelscope.sentiment.scoring import mean_score, score_units

SEPARATOR = " | "


def _concat_texts() -> Column:
    """Concatenate a group's comments in arrival order. The group size must be bounded."""
    sorted_comments = sort_array(collect_list(struct("comment_seq", "comment")))
    return array_join(sorted_comments["comment"], SEPARATOR)


def _avg_sentiment() -> Column:
    return mean_score(F.sum(score_units()), count("*")).alias("avg_sentiment")


def _texts(comments: DataFrame) -> DataFrame:
    return comments.filter(col("comment").isNotNull()).select(
        "video_id", "comment_seq", "comment"
    )


def mean_sentiment(comments: DataFrame) -> DataFrame:
    """Compute each video's ``avg_sentiment`` over all scored comments, including neutral ones."""
    return comments.groupBy("video_id").agg(_avg_sentiment())


def concat_comments(comments: DataFrame, limit: int = COMMENTS_PER_VIDEO) -> DataFrame:
    """Concatenate each video's first ``limit`` non-null comments into a ``comments`` column."""
    first_comments = get_first_comments(_texts(comments), limit)
    return first_comments.groupBy("video_id").agg(_concat_texts().alias("comments"))


def comment_rollup(comments: DataFrame, limit: int = COMMENTS_PER_VIDEO) -> DataFrame:
    """Return ``avg_sentiment`` and ``comments`` for every video with at least one comment."""
    return mean_sentiment(comments).join(
        concat_comments(comments, limit), "video_id", "left"
    )


def capped_rollup(comments: DataFrame) -> DataFrame:
    """Compute ``comment_rollup`` in one aggregation; expects non-null comments capped per video."""
    return comments.groupBy("video_id").agg(
        _avg_sentiment(), _concat_texts().alias("comments")
    )


def attach_rollup(
    videos: DataFrame, rollup: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join the rollup to every video row, replacing old values; null for videos without comments.

    Pass ``hot_keys`` if the hot keys of ``videos`` have already been computed.
    """
    base_videos = videos.drop("comments", "avg_sentiment")
    hot_keys = hot_keys or HotKeys(videos, ["video_id"])
    joined = hot_keys.join(base_videos, rollup, ["video_id"], ["video_seq"])
    return joined.select(*base_videos.columns, "comments", "avg_sentiment")


def concat_comment_blocks(
    comments: DataFrame, block_size: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Concatenate all of each video's comments in consecutive blocks to bound the string length.

    Most videos' comments are numbered and concatenated after a single shuffle. Only hot keys, with
    too many comments for one task, use the more expensive numbering over sorted slices.
    """

    def aggregate_blocks(numbered: DataFrame) -> DataFrame:
        return numbered.groupBy(
            "video_id", ceil(col("number") / block_size).alias("block_no")
        ).agg(
            count("*").cast("int").alias("comment_count"),
            F.min("comment_seq").alias("first_seq"),
            _concat_texts().alias("comments"),
        )

    regular_rows, hot_rows = HotKeys(comments, ["video_id"]).split(
        _texts(comments), ["video_id"]
    )
    arrival_window = Window.partitionBy("video_id").orderBy("comment_seq")
    regular_blocks = aggregate_blocks(
        regular_rows.withColumn("number", row_number().over(arrival_window))
    )
    if hot_rows is None:
        return regular_blocks
    return regular_blocks.unionByName(
        aggregate_blocks(
            number_within(hot_rows, ["video_id"], ["comment_seq"], "number")
        )
    )
