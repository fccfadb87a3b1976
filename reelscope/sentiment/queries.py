"""Comment analysis queries that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators.skew import spread
from reelscope.sentiment import reports
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.sentiment.rollup import concat_comment_blocks
from reelscope.sentiment.scoring import comment_scores
from reelscope.sources.tables import read_table


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "comments_raw"), "comment_seq")


def score_comments_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every comment with all rules, including idioms, 'never so', 'least' and 'kind of'."""
    dictionary = read_dictionary(spark, data_dir)
    return comment_scores(
        _comments(spark, data_dir), dictionary, ["video_id"], full_rules=True
    )


def video_sentiment_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's sentiment distribution and its highest- and lowest-scoring comments."""
    dictionary = read_dictionary(spark, data_dir)
    scored = comment_scores(_comments(spark, data_dir), dictionary, ["video_id"])
    return reports.sentiment_spread(scored)


def refetched_comment_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate comments bias each video's mean sentiment."""
    comments = read_table(spark, data_dir, "comments_raw")
    return reports.refetch_bias(comments, read_dictionary(spark, data_dir))


def lexicon_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts for every lexicon entry, including those that never occur."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return reports.word_usage(_comments(spark, data_dir), lexicon)


def views_by_sentiment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views and like rates across bands of mean comment sentiment."""
    videos = read_table(spark, data_dir, "videos_raw")
    comments = _comments(spark, data_dir)
    dictionary = read_dictionary(spark, data_dir)
    return reports.views_by_band(reports.commented_videos(videos, comments, dictionary))


def join_comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all of each video's comments in arrival order, in blocks of 100."""
    return concat_comment_blocks(read_table(spark, data_dir, "comments_raw"))
