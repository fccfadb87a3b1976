"""Row-level video features that require no fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from reelscope.cleaning.videos import read_clean_videos
from reelscope.functions import text
from reelscope.functions.engagement import duration_segment, rate_per_view
from reelscope.functions.times import parse_publish_time, time_period, utc_hour
from reelscope.operators.skew import LookupTable
from reelscope.operators.words import remove_words
from reelscope.sources.schemas import COUNTERS
from reelscope.sources.tables import read_table

RATE_COLUMNS = ("like_rate", "comment_rate")
SCALED_COLUMNS = (*COUNTERS, *RATE_COLUMNS, "tag_num")
CORE_VARIABLES = (*COUNTERS, "avg_sentiment", *RATE_COLUMNS, "tag_num")


def with_rates(videos: DataFrame) -> DataFrame:
    """Add likes and comments per view."""
    counters = {"like_rate": "likes", "comment_rate": "comments_count"}
    return videos.withColumns(
        {rate: rate_per_view(name, "views") for rate, name in counters.items()}
    )


def with_derived_features(videos: DataFrame) -> DataFrame:
    """Add the time, hashtag and rate features. Spark prunes any that are unused."""
    published_at = parse_publish_time(col("publish_time"))
    base_features = {
        "published_at": published_at,
        "publish_hour": utc_hour(published_at),
        "tags": text.title_tags("title"),
    }
    dependent_features = {
        "time_period": time_period(col("publish_hour")),
        "tag_num": array_size("tags"),
        "duration_segment": duration_segment(col("like_rate")),
    }
    return with_rates(videos).withColumns(base_features).withColumns(dependent_features)


def extract_title_features(
    videos: DataFrame, row_id: str, stop_words: LookupTable
) -> DataFrame:
    """Extract each row's hashtags, cleaned title and keyword candidates."""
    title_features = videos.select(
        row_id,
        text.title_tags("title").alias("tags"),
        text.tag_count("title").alias("tag_num"),
        text.clean_title("title").alias("clean_title"),
        text.terms("title").alias("terms"),
    )
    return remove_words(title_features, row_id, "terms", stop_words)


def read_derived_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean videos from a data folder and add their derived features."""
    return with_derived_features(read_clean_videos(spark, data_dir))


def read_stop_words(spark: SparkSession, words_dir: str) -> LookupTable:
    """Read the ``stop_words`` table, which lists words excluded from keywords."""
    return LookupTable(read_table(spark, words_dir, "stop_words"), "word")
