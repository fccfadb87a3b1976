"""Queries that each compute one feature group for the videos in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelscope.cleaning.videos import read_clean_videos, get_valid_videos
from reelscope.features import derived, encoding, vocabulary
from reelscope.features.derived import (
    RATE_COLUMNS,
    SCALED_COLUMNS,
    read_derived_videos,
    read_stop_words,
)
from reelscope.features.drift import compute_drift
from reelscope.functions.text import terms
from reelscope.operators.lineage import materialize
from reelscope.operators.ordered import number_rows
from reelscope.operators.small import create_small_frame
from reelscope.session import resolve_run_dir
from reelscope.sources.formats import publish, report
from reelscope.sources.tables import read_table


def publish_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean video's publish timestamp, UTC hour and label-encoded time period."""
    videos = read_derived_videos(spark, data_dir)
    times = videos.select("video_id", "published_at", "publish_hour", "time_period")
    return encoding.label_encode(times, "time_period")


def engagement_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean video's likes and comments per view and label-encoded engagement segment."""
    rates = read_derived_videos(spark, data_dir).select(
        "video_id", *RATE_COLUMNS, "duration_segment"
    )
    return encoding.label_encode(rates, "duration_segment")


def title_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtags, cleaned text and keyword candidates from every raw title."""
    videos = read_table(spark, data_dir, "videos_raw")
    return derived.extract_title_features(
        videos, "video_seq", read_stop_words(spark, data_dir)
    )


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hashtags in clean titles by frequency and flag the top 20 as model columns."""
    counts = vocabulary.count_tags(read_clean_videos(spark, data_dir))
    ranked_df = number_rows(counts, vocabulary.frequency_order("tag"), "tag_rank")
    return ranked_df.withColumn("selected", col("tag_rank") <= vocabulary.TOP_TAGS)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in clean titles and assign a ``keyword_no`` to the 15 keywords."""
    videos = read_clean_videos(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    counts = materialize(vocabulary.term_counts(videos, stop_words, split=terms))
    encoded_df = encoding.encode_labels(
        counts, {"term": vocabulary.get_top_terms(counts)}
    )
    return encoded_df.select(*counts.columns, (col("term_enc") + 1).alias("keyword_no"))


def tag_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row for each top-20 hashtag present in each clean video's title.

    Writes ``tag_block``, with one row per video and one 0/1 column per tag.
    """
    titles = materialize(read_clean_videos(spark, data_dir).select("video_id", "title"))
    tags = vocabulary.top_tags(titles)
    tag_columns = vocabulary.tag_column_names(tags)
    wide_df = vocabulary.widen(
        vocabulary.with_tag_flags(titles, tags).drop("title"), tag_flags=tag_columns
    )
    published_df = publish(wide_df, f"{resolve_run_dir(spark, output_dir)}/tag_block")
    long_df = vocabulary.unpivot_nonzero(published_df, tags, tag_columns).drop("value")
    return long_df.withColumnsRenamed({"word": "tag", "number": "tag_rank"})


def keyword_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the nonzero counts of the 15 keywords in each clean video's title.

    Writes ``videos_with_keywords``: the clean videos with one count column per keyword.
    """
    videos = read_clean_videos(spark, data_dir)
    frequencies = vocabulary.term_counts(videos, read_stop_words(spark, data_dir))
    keywords = vocabulary.get_top_terms(frequencies)
    keyword_columns = vocabulary.keyword_column_names(keywords)
    wide_df = vocabulary.widen(
        vocabulary.with_term_counts(videos, keywords), term_counts=keyword_columns
    )
    published_df = publish(
        wide_df, f"{resolve_run_dir(spark, output_dir)}/videos_with_keywords"
    )
    return vocabulary.unpivot_nonzero(
        published_df, keywords, keyword_columns
    ).withColumnsRenamed(
        {"word": "term", "number": "keyword_no", "value": "occurrences"}
    )


def min_max_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the clean videos' six numeric features to [0, 1] and write the fitted ``ranges``."""
    numeric_df = materialize(
        read_derived_videos(spark, data_dir).select("video_id", *SCALED_COLUMNS)
    )
    ranges = encoding.fit_ranges(numeric_df, SCALED_COLUMNS)
    rows = [(name, *bounds) for name, bounds in ranges.items()]
    ranges_df = create_small_frame(
        spark, rows, "column_name string, min_value double, max_value double"
    )
    report(ranges_df, f"{resolve_run_dir(spark, output_dir)}/ranges")
    return encoding.scale(numeric_df, ranges)


def encode_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode each clean video's channel and add the channel's video count."""
    channels = read_clean_videos(spark, data_dir).select("video_id", "channel")
    return encoding.dictionary_encode(channels, "channel", "video_id").select(
        "video_id",
        "channel",
        "channel_enc",
        col("channel_rows").alias("channel_videos"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift between the archive and the latest crawl."""
    baseline_df, current_df = (
        derived.with_derived_features(
            get_valid_videos(read_table(spark, data_dir, name))
        )
        for name in ("video_archive", "videos_raw")
    )
    return compute_drift(baseline_df, current_df, SCALED_COLUMNS)
