"""Streaming jobs that process comment pages."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, lit, pmod, when, xxhash64

from reelscope.collection.comments import (
    COMMENTS_PER_VIDEO,
    explode_comments,
    failed_pages,
    page_failed,
    take_until_first_failure,
)
from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS
from reelscope.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
)
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import LookupTable
from reelscope.session import run_concurrently
from reelscope.sources.store import KeyedTable
from reelscope.streaming.job import SeenPages, StreamJob

VIDEO_BUCKETS = 1 << 16
MAX_RANGES = 32


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", pmod(xxhash64("video_id"), lit(VIDEO_BUCKETS)))


def build_bucket_filter(videos_df: DataFrame) -> Column:
    """Build a pushdown filter of a few ranges covering at least these videos' buckets."""
    buckets = sorted(
        bucket for (bucket,) in _with_bucket(videos_df)[["bucket"]].distinct().collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1] - buckets[i]
    )
    bounds = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(buckets)})
    ranges = (
        col("bucket").between(buckets[lo], buckets[hi - 1])
        for lo, hi in pairwise(bounds)
    )
    return reduce(or_, ranges, lit(False))


class CollectComments(StreamJob):
    """Maintain each video's first comments. Late pages or failures can evict or invalidate them.

    Comments past the limit or after a failure can never qualify again, so a video's comments can
    be recomputed from just the stored comments, the failed pages and the new batch. Both tables
    are sorted by a hash ``bucket`` of the video ID, and each batch reads only the affected buckets.
    """

    inputs = ("comment_pages",)

    def __init__(
        self, spark: SparkSession, store_dir: str, limit: int = COMMENTS_PER_VIDEO
    ):
        super().__init__(spark, store_dir)
        self._limit = limit
        comment_ddl = "comment_no int, fetch_no bigint, item_pos int, comment string"
        failure_ddl = "fetch_no bigint, fetched_at timestamp, error string"
        self.comments = self._table("comments", "comment_no", comment_ddl)
        self.failures = self._table("failed_pages", "fetch_no", failure_ddl)

    def _table(self, name: str, seq_col: str, ddl: str) -> KeyedTable:
        schema = f"bucket bigint, video_id string, {ddl}"
        key = ["bucket", "video_id", seq_col]
        return KeyedTable(
            self.spark, f"{self.store_dir}/{name}", schema, key, sorted_by="bucket"
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        pages_df = materialize(batch_df)
        video_ids = LookupTable.of_values(pages_df, "video_id")
        bucket_filter = build_bucket_filter(video_ids.entries)
        stored_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(self.comments.read(video_ids, bucket_filter)),
            lambda: self.failures.upsert(
                _with_bucket(failed_pages(pages_df).distinct()), label
            ),
        )
        candidates_df = (
            explode_comments(pages_df)
            .unionByName(stored_df, allowMissingColumns=True)
            .unionByName(
                self.failures.read(video_ids, bucket_filter), allowMissingColumns=True
            )
            .select("video_id", *ARRIVAL_ORDER_COLUMNS, "comment")
            .distinct()
        )
        self.comments.swap(
            stored_df,
            _with_bucket(take_until_first_failure(candidates_df, self._limit)),
            label,
        )

    def result(self) -> DataFrame:
        return self.comments.read().drop("bucket")


class FetchSessions(StreamJob):
    """Sessionize each video's comment pages, splitting on inactivity longer than ``gap`` seconds.

    Pages are pre-aggregated into time buckets of ``gap`` seconds, since all pages in a bucket share
    a session. The window that merges these with stored sessions therefore has at most two rows per
    video and time bucket, regardless of page count. Each session is stored with its first and last
    time bucket, so a batch reads only the files near its own time range.
    """

    inputs = ("comment_pages",)

    _COUNTS = ("page_count", "failed_pages", "thread_count")

    def __init__(self, spark: SparkSession, store_dir: str, gap: int = 5 * MINUTE):
        super().__init__(spark, store_dir)
        self._gap = gap
        schema = (
            "video_id string, first_at timestamp, last_at timestamp, "
            "page_count bigint, failed_pages bigint, thread_count bigint, "
            "first_cell bigint, last_cell bigint"
        )
        path = f"{store_dir}/sessions"
        key = ["video_id", "first_at", "first_cell"]
        self.sessions = KeyedTable(spark, path, schema, key, sorted_by="first_cell")
        self._seen = SeenPages(spark, store_dir)

    def prepare(self, pages_df: DataFrame) -> DataFrame:
        return pages_df.select(
            "fetch_no",
            "video_id",
            col("fetched_at").alias("first_at"),
            col("fetched_at").alias("last_at"),
            lit(1).alias("page_count"),
            page_failed().cast("int").alias("failed_pages"),
            when(page_failed(), 0).otherwise(array_size("items")).alias("thread_count"),
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        with self._seen.unseen(batch_df, label) as pages_df:
            pages_df = pages_df.withColumn("part", period_number("first_at", self._gap))
            stored_df = materialize(self.sessions_near(pages_df))
            merged_df = self._join_close(self._combine(pages_df).unionByName(stored_df))
            self.sessions.swap(stored_df, merged_df, label)

    def sessions_near(self, pages_df: DataFrame) -> DataFrame:
        """Read the stored sessions these pages could extend, by video and time bucket ``part``."""
        video_ids, (min_bucket, max_bucket) = run_concurrently(
            self.spark,
            lambda: LookupTable.of_values(pages_df, "video_id"),
            pages_df.agg(F.min("part") - 1, F.max("part") + 1).first,
        )
        overlaps = (col("last_cell") >= lit(min_bucket)) & (
            col("first_cell") <= lit(max_bucket)
        )
        return self.sessions.read(video_ids, overlaps)

    def _combine(self, intervals_df: DataFrame) -> DataFrame:
        bounds = [
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        ]
        counts = [F.sum(name).alias(name) for name in self._COUNTS]
        buckets = {
            f"{end}_cell": period_number(f"{end}_at", self._gap)
            for end in ("first", "last")
        }
        return (
            intervals_df.groupBy("video_id", "part")
            .agg(*bounds, *counts)
            .drop("part")
            .withColumns(buckets)
        )

    def _join_close(self, intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("video_id").orderBy("first_at", "last_at")
        max_prev_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            micros_between(max_prev_end, "first_at") > self._gap * MICROS_PER_SECOND
        )
        flagged_df = intervals_df.withColumn("paused", exceeds_gap)
        return self._combine(
            flagged_df.withColumn("part", count_if("paused").over(window))
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("first_cell", "last_cell")
