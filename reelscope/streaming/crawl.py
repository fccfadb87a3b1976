"""Streaming jobs on search pages and statistics responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    lit,
    max_by,
    struct,
    timestamp_seconds,
)

from reelscope.collection.counters import parse_counters, get_usable_counters
from reelscope.collection.hits import DEFAULT_SEARCH_TERM, get_video_hits
from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS
from reelscope.features.vocabulary import TOP_TAGS
from reelscope.functions.text import hashtags
from reelscope.functions.times import MINUTE, period_number
from reelscope.operators.keyed import top_n_per_group
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import LookupTable, lookup_join
from reelscope.operators.time_joins import interval_join_min
from reelscope.session import run_concurrently
from reelscope.sources import schemas
from reelscope.sources.schemas import COUNTERS, VIDEO_TEXTS
from reelscope.sources.store import KeyedTable
from reelscope.streaming.job import SeenPages, StreamJob

_COUNTER_COLUMNS = "views bigint, likes bigint, comments_count bigint"


class FirstSeenVideos(StreamJob):
    """Track each video's first search hit, in request order, and its total hit count."""

    inputs = ("search_pages",)

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        schema = (
            "video_id string, fetch_no bigint, item_pos int, query string, title string, "
            "channel string, publish_time string, hit_count bigint"
        )
        self.videos = KeyedTable(
            spark, f"{store_dir}/videos", schema, ["video_id"], self._merge
        )
        self._seen = SeenPages(spark, store_dir)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        first_hit = F.min(struct(*ARRIVAL_ORDER_COLUMNS, "query", *VIDEO_TEXTS)).alias(
            "first"
        )
        merged = df.groupBy("video_id").agg(
            first_hit, F.sum("hit_count").alias("hit_count")
        )
        return merged.select("video_id", "first.*", "hit_count")

    def absorb(self, batch: DataFrame, label: str) -> None:
        with self._seen.unseen(batch, label) as pages:
            hits = get_video_hits(pages, deduplicate=False)
            self.videos.upsert(hits.withColumn("hit_count", lit(1)), label)

    def result(self) -> DataFrame:
        return self.videos.read()


class LatestCounters(StreamJob):
    """Track the counters from each video's latest valid response."""

    inputs = ("stats_responses",)

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        schema = f"video_id string, fetch_no bigint, fetched_at timestamp, {_COUNTER_COLUMNS}"
        self.latest = KeyedTable(
            spark, f"{store_dir}/counters", schema, ["video_id"], self._merge
        )
        quarantine_schema = f"{schemas.STATS_RESPONSE.toDDL()}, status string"
        self.quarantine = KeyedTable(
            spark, f"{store_dir}/quarantine", quarantine_schema, ["fetch_no"]
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "fetch_no").alias(name) for name in ("fetched_at", *COUNTERS)
        ]
        return df.groupBy("video_id").agg(
            F.max("fetch_no").alias("fetch_no"), *latest_values
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        responses = materialize(parse_counters(batch))
        is_valid = col("status") == "ok"
        run_concurrently(
            self.spark,
            lambda: self.latest.upsert(responses.filter(is_valid), label),
            lambda: self.quarantine.upsert(
                responses.filter(~is_valid).distinct(), label
            ),
        )

    def result(self) -> DataFrame:
        return self.latest.read()


class HitsWithCounters(StreamJob):
    """Join each hit for a search term to its first statistics lookup within ``max_delay_seconds``.

    Hits are written immediately, with null counters if unmatched, and updated when the lookup
    arrives. Spark's stream-stream outer join could only emit them by dropping late responses.
    """

    inputs = ("search_pages", "stats_responses")

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        search_term: str = DEFAULT_SEARCH_TERM,
        max_delay_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, store_dir)
        self._search_term = search_term
        self._patience = max_delay_seconds
        # Both table keys include the timestamp, so reads are limited to the batch's time range.
        request_schema = "video_id string, fetched_at timestamp, fetch_no bigint"
        key_columns = ["video_id", "fetched_at", "fetch_no"]
        lookup_schema = f"{request_schema}, {_COUNTER_COLUMNS}"
        hit_schema = (
            f"{request_schema}, item_pos int, stats_fetch_no bigint, {_COUNTER_COLUMNS}"
        )
        self._lookups = KeyedTable(
            spark, f"{store_dir}/lookups", lookup_schema, key_columns
        )
        self.hits = KeyedTable(
            spark, f"{store_dir}/hits", hit_schema, [*key_columns, "item_pos"]
        )

    def prepare(self, pages: DataFrame, responses: DataFrame) -> DataFrame:
        hits = get_video_hits(pages, self._search_term, deduplicate=False).select(
            *self.hits.key
        )
        return hits.unionByName(
            get_usable_counters(responses), allowMissingColumns=True
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        events = materialize(batch.distinct())
        in_time_range = self._in_reach_of(events)
        new_hits = events.filter(col("item_pos").isNotNull()).select(*self.hits.key)
        new_lookups = events.filter(col("item_pos").isNull())
        affected_hits = self._reopened(
            self.hits.read().filter(in_time_range), new_lookups
        )
        hits, _ = run_concurrently(
            self.spark,
            lambda: materialize(new_hits.union(affected_hits).distinct()),
            lambda: self._lookups.upsert(new_lookups, label),
        )
        lookups = self._lookups.read().filter(in_time_range)
        matched = interval_join_min(
            hits,
            lookups,
            "video_id",
            "fetched_at",
            self._patience,
            ARRIVAL_ORDER_COLUMNS,
        )
        stats_columns = {"stats_fetch_no": col("match.fetch_no")}
        stats_columns |= {name: col("match")[name] for name in COUNTERS}
        self.hits.upsert(matched.withColumns(stats_columns), label)

    def _in_reach_of(self, events: DataFrame) -> Column:
        """Return a time filter covering the hits the events can affect and all of their lookups."""
        time_bucket = period_number("fetched_at", self._patience)
        bounds = events.agg(F.min(time_bucket) - 1, F.max(time_bucket) + 2).first()
        start, end = (
            timestamp_seconds(lit((bound or 0) * self._patience)) for bound in bounds
        )
        return col("fetched_at").between(start, end)

    def _reopened(self, stored_hits: DataFrame, new_lookups: DataFrame) -> DataFrame:
        """Return the keys of stored hits with a new lookup in the same or the next time bucket."""
        time_bucket = period_number("fetched_at", self._patience)
        buckets = new_lookups.select(
            "video_id", explode(array(time_bucket - 1, time_bucket)).alias("cell")
        )
        hits = stored_hits.select(*self.hits.key, time_bucket.alias("cell"))
        affected_hits = lookup_join(
            hits,
            buckets.distinct(),
            ["video_id", "cell"],
            ARRIVAL_ORDER_COLUMNS,
            "left_semi",
        )
        return affected_hits.select(*self.hits.key)

    def result(self) -> DataFrame:
        return self.hits.read().select(
            *ARRIVAL_ORDER_COLUMNS, "video_id", "stats_fetch_no", *COUNTERS
        )


class TrendingTags(StreamJob):
    """Track the top hashtags in the search results by video count, over a sliding window.

    Spark's state store counts distinct videos per window and tag. Counts never decrease, so only
    a window's previous top tags and the tags updated by the batch need to be ranked again.
    """

    inputs = ("search_pages",)

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        count: int = TOP_TAGS,
    ):
        super().__init__(spark, store_dir)
        self._length = window_duration
        self._slide = slide_duration
        self._count = count
        schema = "window_start timestamp, tag string, tag_rank int, video_count bigint"
        self.top = KeyedTable(
            spark, f"{store_dir}/top_tags", schema, ["window_start", "tag_rank"]
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        video_tags = get_video_hits(pages, deduplicate=False).select(
            "video_id",
            "fetched_at",
            explode(array_distinct(hashtags("title"))).alias("tag"),
        )
        window = F.window("fetched_at", self._length, self._slide)
        return (
            video_tags.select(window["start"].alias("window_start"), "tag", "video_id")
            .dropDuplicates()
            .groupBy("window_start", "tag")
            .agg(F.count("*").alias("video_count"))
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        # Evaluating the batch commits Spark's state, so it must be evaluated exactly once.
        updated_counts = materialize(batch)
        previous_top_tags = self.top.read(
            among=LookupTable.of_values(updated_counts, "window_start")
        ).drop("tag_rank")
        counts = (
            updated_counts.unionByName(previous_top_tags)
            .groupBy("window_start", "tag")
            .agg(F.max("video_count").alias("video_count"))
        )
        order_by = [desc("video_count"), "tag"]
        self.top.upsert(
            top_n_per_group(
                counts, ["window_start"], order_by, self._count, "tag_rank"
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.top.read()
