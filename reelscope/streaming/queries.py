"""Queries that replay the streaming jobs over the archived tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.sentiment.lexicon import read_dictionary
from reelscope.session import resolve_run_dir
from reelscope.sources.tables import read_table
from reelscope.streaming.comments import CollectComments, FetchSessions
from reelscope.streaming.crawl import (
    FirstSeenVideos,
    HitsWithCounters,
    LatestCounters,
    TrendingTags,
)
from reelscope.streaming.job import replay
from reelscope.streaming.sentiment import HourlySentiment, VideoSentiment


def stream_collect_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first 100 comments, updated as pages arrive in any order."""
    return replay(CollectComments(spark, resolve_run_dir(spark)), data_dir)


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's comment request sessions, with their sizes and failure counts."""
    return replay(FetchSessions(spark, resolve_run_dir(spark)), data_dir)


def stream_first_seen_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first search hit and its total hit count."""
    return replay(FirstSeenVideos(spark, resolve_run_dir(spark)), data_dir)


def stream_latest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest view, like and comment counts."""
    return replay(LatestCounters(spark, resolve_run_dir(spark)), data_dir)


def stream_hits_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join search hits to lookups made within ten minutes; unmatched hits have null counters."""
    return replay(HitsWithCounters(spark, resolve_run_dir(spark)), data_dir)


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags by video count, per 24-hour window sliding by six hours."""
    return replay(TrendingTags(spark, resolve_run_dir(spark)), data_dir)


def stream_video_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's mean sentiment, updated incrementally without rescoring comments."""
    dictionary = read_dictionary(spark, data_dir)
    return replay(VideoSentiment(spark, resolve_run_dir(spark), dictionary), data_dir)


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment volume and sentiment per channel and hour."""
    dictionary = read_dictionary(spark, data_dir)
    videos = read_table(spark, data_dir, "videos_raw")
    return replay(
        HourlySentiment(spark, resolve_run_dir(spark), dictionary, videos), data_dir
    )
