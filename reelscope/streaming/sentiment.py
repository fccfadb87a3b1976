"""Streaming jobs that score comments as they arrive.

The jobs store counts and exact sums of scores rather than means. Upserts are therefore additive,
so earlier comments are never reread and the result does not depend on batch boundaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from reelscope.cleaning.videos import deduplicate_videos
from reelscope.functions.times import utc_hour_start
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import LookupTable, spread
from reelscope.operators.words import WordTable
from reelscope.sentiment.scoring import mean_score, score_units, with_scores
from reelscope.session import run_concurrently
from reelscope.sources import schemas
from reelscope.sources.store import KeyedTable, StoredTable
from reelscope.streaming.job import StreamJob


def _with_avg_sentiment(totals: DataFrame) -> DataFrame:
    mean = mean_score(col("score_units"), col("comment_count"))
    return totals.withColumn("score_units", mean).withColumnRenamed(
        "score_units", "avg_sentiment"
    )


class VideoSentiment(StreamJob):
    """Store every scored comment and maintain each video's running mean sentiment."""

    inputs = ("comments_raw",)

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        dictionary: WordTable,
        full_rules: bool = False,
    ):
        super().__init__(spark, store_dir)
        self._score = partial(with_scores, dictionary=dictionary, full_rules=full_rules)
        self.comments = StoredTable(spark, f"{store_dir}/comments", schemas.COMMENT)
        self.totals = KeyedTable(
            spark,
            f"{store_dir}/video_totals",
            "video_id string, comment_count bigint, score_units bigint, last_fetched_at timestamp",
            ["video_id"],
            self._merge,
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("video_id").agg(
            F.sum("comment_count").alias("comment_count"),
            F.sum("score_units").alias("score_units"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        scored = materialize(self._score(spread(batch, "comment_seq")))
        increments = scored.select(
            "video_id",
            lit(1).alias("comment_count"),
            score_units().alias("score_units"),
            col("fetched_at").alias("last_fetched_at"),
        )
        run_concurrently(
            self.spark,
            lambda: self.comments.append(scored, label),
            lambda: self.totals.upsert(increments, label),
        )

    def result(self) -> DataFrame:
        return _with_avg_sentiment(self.totals.read())


class HourlySentiment(StreamJob):
    """Aggregate comment volume and sentiment per channel and UTC hour, including late comments.

    ``videos`` is read once, when the job is created. Comments on unknown videos get a null channel.
    """

    inputs = ("comments_raw",)

    _KEY = ("hour_start", "channel")
    _SUMS = ("comment_count", "negative_count", "score_units")

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        dictionary: WordTable,
        videos: DataFrame,
        full_rules: bool = False,
    ):
        super().__init__(spark, store_dir)
        self._score = partial(with_scores, dictionary=dictionary, full_rules=full_rules)
        self._channels = materialize(
            deduplicate_videos(videos).select("video_id", "channel")
        )
        schema = (
            "hour_start timestamp, channel string, "
            "comment_count bigint, negative_count bigint, score_units bigint"
        )
        self.hours = KeyedTable(
            spark, f"{store_dir}/hours", schema, self._KEY, self._merge
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(
            *[F.sum(name).alias(name) for name in self._SUMS]
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        scored = self._score(spread(batch, "comment_seq"))
        hour = utc_hour_start("fetched_at").alias("hour_start")
        # Aggregate before the join to avoid skew: each video has only one row per hour.
        hourly_totals = scored.groupBy("video_id", hour).agg(
            count("*").alias("comment_count"),
            count_if(score_units() < 0).alias("negative_count"),
            F.sum(score_units()).alias("score_units"),
        )
        hourly_totals = materialize(hourly_totals)
        video_ids = LookupTable.of_values(hourly_totals, "video_id")
        channels = video_ids.join(self._channels, "video_id", "left_semi")
        self.hours.upsert(hourly_totals.join(channels, "video_id", "left"), label)

    def result(self) -> DataFrame:
        return _with_avg_sentiment(self.hours.read())
