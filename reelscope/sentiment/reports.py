"""Reports that break down video sentiment and relate it to views and likes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    lower,
    median,
    struct,
)

from reelscope.cleaning.videos import get_valid_videos
from reelscope.functions.aggregates import as_exact_decimal
from reelscope.functions.text import comment_tokens
from reelscope.operators import histogram
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import LookupTable
from reelscope.operators.words import WordTable
from reelscope.operators.words import count_words
from reelscope.sentiment.scoring import (
    SCORE_SCALE,
    comment_scores,
    mean_score,
    score_units,
)

BANDS_PER_POINT = 4


def sentiment_spread(scored_comments: DataFrame) -> DataFrame:
    """Return each video's polarity counts, mean and median score, and best and worst comment.

    The median counts each distinct score, and only 20,001 scores exist, so its state is bounded
    and pre-aggregated regardless of how many comments a video has.
    """
    units = col("units")

    def get_first_seq_with_min(value):
        return F.min(struct(value.alias("value"), "comment_seq"))["comment_seq"]

    return (
        scored_comments.withColumn("units", score_units())
        .groupBy("video_id")
        .agg(
            count_if(units > 0).alias("positive_count"),
            count_if(units == 0).alias("neutral_count"),
            count_if(units < 0).alias("negative_count"),
            mean_score(F.sum(units), count("*")).alias("avg_sentiment"),
            (median(units) / SCORE_SCALE).alias("median_sentiment"),
            get_first_seq_with_min(-units).alias("best_seq"),
            get_first_seq_with_min(units).alias("worst_seq"),
        )
    )


def refetch_bias(comments: DataFrame, dictionary: WordTable) -> DataFrame:
    """Compute each video's mean score of non-null comments, with and without duplicate texts."""
    distinct_comments = (
        comments.filter(col("comment").isNotNull())
        .groupBy("video_id", "comment")
        .agg(F.min("comment_seq").alias("comment_seq"), count("*").alias("copies"))
    )
    scored = comment_scores(distinct_comments, dictionary, keep=["video_id", "copies"])
    return scored.groupBy("video_id").agg(
        F.sum("copies").alias("comment_rows"),
        count("*").alias("distinct_texts"),
        mean_score(F.sum(score_units() * col("copies")), F.sum("copies")).alias(
            "mean_all"
        ),
        mean_score(F.sum(score_units()), count("*")).alias("mean_distinct"),
    )


def word_usage(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count each lexicon token's occurrences, and the comments and videos that contain it."""
    tokens = comment_tokens(lower("comment"))
    lexicon_lookup = LookupTable(lexicon.select("token"), "token")
    usage = (
        count_words(comments, tokens, "token", ["video_id"], among=lexicon_lookup)
        .groupBy("token")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("rows").alias("comment_count"),
            count("*").alias("video_count"),
        )
    )
    return lexicon.join(usage, "token", "left").fillna(0, usage.columns[1:])


def commented_videos(
    videos: DataFrame, comments: DataFrame, dictionary: WordTable
) -> DataFrame:
    """Return the videos that enrichment and cleaning would keep, without shuffling comment text.

    Adds ``comment_rows``, total ``score_units``, and the exact mean they give, ``avg_sentiment``.
    """
    flagged = comments.withColumn("has_text", col("comment").isNotNull())
    comment_stats = (
        comment_scores(flagged, dictionary, keep=["video_id", "has_text"])
        .groupBy("video_id")
        .agg(
            count("*").alias("comment_rows"),
            F.sum(score_units()).alias("score_units"),
            mean_score(F.sum(score_units()), count("*")).alias("avg_sentiment"),
            bool_or("has_text").alias("has_text"),
        )
    )
    return get_valid_videos(videos).join(
        comment_stats.filter("has_text").drop("has_text"), "video_id"
    )


def views_by_band(videos: DataFrame) -> DataFrame:
    """Aggregate views and like rate of ``commented_videos`` by 0.25-wide mean sentiment band."""
    band_units = col("comment_rows") * (SCORE_SCALE // BANDS_PER_POINT)
    band = least(floor(col("score_units") / band_units), lit(BANDS_PER_POINT - 1))
    banded = videos.select(
        band.cast("int").alias("band"), "views", "likes", "comment_rows"
    )
    views_histogram = histogram.histogram(
        materialize(banded),
        ["band"],
        "views",
        F.sum("comment_rows").alias("comment_rows"),
        F.sum(as_exact_decimal("likes")).alias("likes"),
    )
    mean_likes = F.sum("likes").cast("double") / F.sum("rows")
    return views_histogram.groupBy("band").agg(
        F.sum("rows").alias("video_count"),
        F.sum("comment_rows").alias("comment_rows"),
        histogram.mean("views").alias("mean_views"),
        histogram.quantile("views", 0.5).alias("median_views"),
        (mean_likes / histogram.mean("views")).alias("like_rate"),
    )
