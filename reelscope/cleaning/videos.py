"""Video validation and deduplication. A video is kept only if its earliest stored row is valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, when

from reelscope.operators.keyed import first_per_key
from reelscope.operators.skew import lookup_join
from reelscope.sources.schemas import CLEAN_VIDEO
from reelscope.sources.tables import read_table

# Maps each rejection reason to the SQL predicate a valid row must satisfy, in order of precedence.
RULES = {
    "no_title": "title IS NOT NULL",
    "no_views": "views IS NOT NULL",
    "no_comments": "comments IS NOT NULL",
    "no_sentiment": "avg_sentiment IS NOT NULL AND NOT isnan(avg_sentiment)",
    "bad_views": "views > 0",
    "bad_likes": "likes >= 0",
    "bad_comments_count": "comments_count > 0",
    "bad_sentiment": "avg_sentiment BETWEEN -1 AND 1",
}
_ROLLUP_RULES = ("no_comments", "no_sentiment", "bad_sentiment")
_VIDEO_RULES = {name: rule for name, rule in RULES.items() if name not in _ROLLUP_RULES}


def _first_failed_rule(rules: dict[str, str]) -> Column:
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in rules.items()
    )
    return expr(f"CASE {cases} END")


def deduplicate_videos(videos: DataFrame) -> DataFrame:
    """Return the earliest stored row for each video."""
    return first_per_key(videos, ["video_id"], ["video_seq"])


def _filter_and_deduplicate(videos: DataFrame, rules: dict[str, str]) -> DataFrame:
    # Evaluate the rules before the shuffle so the large comments column can be pruned if unused.
    flagged_df = videos.withColumn("_passes", _first_failed_rule(rules).isNull())
    return deduplicate_videos(flagged_df).filter("_passes").drop("_passes")


def clean(videos: DataFrame) -> DataFrame:
    """Keep each enriched video's earliest row if it passes all rules, and drop the storage ID."""
    return _filter_and_deduplicate(videos, RULES).select(*CLEAN_VIDEO.names)


def get_valid_videos(videos: DataFrame) -> DataFrame:
    """Deduplicate and validate videos before the comment rollup, skipping rules that need it."""
    return _filter_and_deduplicate(videos, _VIDEO_RULES)


def is_valid() -> Column:
    """Return a predicate that checks a row against the rules used by ``get_valid_videos``."""
    return _first_failed_rule(_VIDEO_RULES).isNull()


def get_rejected_rows(videos: DataFrame) -> DataFrame:
    """Return the rows that ``clean`` removes, each with its rejection ``reason``.

    ``video_lost`` is true when no row for that video is kept.
    """
    flagged_df = videos.withColumn("reason", _first_failed_rule(RULES))
    earliest_df = flagged_df.groupBy("video_id").agg(
        F.min("video_seq").alias("_first"),
        min_by(col("reason").isNotNull(), "video_seq").alias("video_lost"),
    )
    reason = when(col("video_seq") > col("_first"), "later_copy").otherwise(
        col("reason")
    )
    return (
        lookup_join(flagged_df, earliest_df, ["video_id"], ["video_seq"])
        .select(*videos.columns, reason.alias("reason"), "video_lost")
        .filter(col("reason").isNotNull())
    )


def read_clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``video_archive`` from ``data_dir`` and return the cleaned videos."""
    return clean(read_table(spark, data_dir, "video_archive"))
