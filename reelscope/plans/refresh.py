"""Incremental store updates that avoid a full rebuild."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from reelscope.cleaning.videos import deduplicate_videos
from reelscope.collection.counters import attach_counters, get_counters_per_video
from reelscope.collection.hits import get_video_hits
from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS
from reelscope.functions.times import utc_date
from reelscope.operators.keyed import first_per_key, update_by_key
from reelscope.operators.ordered import number_rows
from reelscope.operators.skew import spread
from reelscope.operators.words import WordTable
from reelscope.plans.collect import CrawlSettings, select_crawl_hits
from reelscope.sentiment.scoring import with_scores
from reelscope.sources import schemas
from reelscope.sources.formats import report
from reelscope.sources.store import PartitionedTable, StoredTable, VideoStore

_ALL_HITS = 2**63 - 1


def _crawl_fingerprint(pages: DataFrame, search_term: str) -> str:
    """Hash a crawl's requests so that a retry is detected regardless of how its pages landed."""
    requests = pages.filter(col("query") == search_term).select(
        "fetch_no", "fetched_at"
    )
    count, digest = (
        requests.distinct().agg(F.count("*"), F.hex(bit_xor(xxhash64("*")))).first()
    )
    return f"crawl-{count}-{digest or 0}"


def append_crawl(
    videos_table: StoredTable,
    pages: DataFrame,
    responses: DataFrame,
    settings: CrawlSettings = CrawlSettings(),
) -> int:
    """Append a crawl's videos, including ones already stored, continuing the ``video_seq`` order.

    Returns the maximum ``video_seq`` before the append. Hits processed by an earlier append of the
    same crawl are skipped, so retries are idempotent and a higher limit adds only the extra hits.
    """
    previous_max_seq = (
        videos_table.read().agg(F.max("video_seq")).first()[0]
        if videos_table.exists()
        else 0
    ) or 0
    prefix = f"{_crawl_fingerprint(pages, settings.search_term)}.first-"
    previous_limit = max(
        (int(label.removeprefix(prefix)) for label in videos_table.labels(prefix)),
        default=0,
    )
    requested_limit = settings.video_limit or _ALL_HITS
    if previous_limit < requested_limit:
        hits = select_crawl_hits(pages, settings)
        if previous_limit:
            processed_hits = select_crawl_hits(
                pages, replace(settings, video_limit=previous_limit)
            )
            hits = hits.join(
                processed_hits.select(*ARRIVAL_ORDER_COLUMNS),
                list(ARRIVAL_ORDER_COLUMNS),
                "left_anti",
            )
        matched_hits = attach_counters(hits, responses).filter("looked_up")
        new_rows = number_rows(
            matched_hits, ARRIVAL_ORDER_COLUMNS, "video_seq", start=previous_max_seq + 1
        )
        videos_table.append(
            new_rows.select(*schemas.VIDEO.names), f"{prefix}{requested_limit}"
        )
    return previous_max_seq


class CurrentVideos(StoredTable):
    """A table with one row per video and the ``action`` applied to it by the last merge."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "video_id string, title string, channel string, publish_time string, "
            "views bigint, likes bigint, comments_count bigint, action string"
        )
        super().__init__(spark, path, schema)

    def load(self, stored_videos: DataFrame) -> None:
        """Initialise the table with the first row of each stored video."""
        self.replace(deduplicate_videos(stored_videos).drop("video_seq"))

    def merge_crawl(
        self, pages: DataFrame, responses: DataFrame, output_dir: str
    ) -> None:
        """Upsert a crawl: update existing counters, insert new videos, report ``merge_counts``."""
        target = self.read().withColumn("action", lit("kept"))
        latest_counters = get_counters_per_video(responses, latest=True)
        existing = update_by_key(
            target, latest_counters.withColumn("action", lit("updated")), "video_id"
        )
        unmatched = latest_counters.join(target, "video_id", "left_anti")
        inserts = first_per_key(
            get_video_hits(pages), ["video_id"], ARRIVAL_ORDER_COLUMNS
        ).join(unmatched, "video_id")
        self.replace(
            existing.union(
                inserts.withColumn("action", lit("inserted")).select(existing.columns)
            )
        )
        report(self.read().groupBy("action").count(), f"{output_dir}/merge_counts")


def current_videos(store: VideoStore) -> CurrentVideos:
    """Return the ``current_videos`` table, initialising it from the stored videos if missing."""
    table = CurrentVideos(store.spark, f"{store.folder}/current_videos")
    if not table.exists():
        table.load(store.videos.read())
    return table


class DailyComments(PartitionedTable):
    """The comment table, partitioned by UTC ``fetch_day``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{schemas.COMMENT.toDDL()}, fetch_day date", "fetch_day"
        )

    def load(self, comments: DataFrame) -> None:
        """Overwrite the partitions present in ``comments``, which must contain complete days."""
        self.replace_partitions(
            comments.withColumn("fetch_day", utc_date("fetched_at"))
        )

    def catch_up(self, comments: DataFrame) -> None:
        """Insert the comments that are not stored yet, without rewriting unchanged partitions.

        Unchanged partitions are detected by a checksum of ``comment_seq``, so their comment text
        is never read. Existing comments keep their scores.
        """
        if not self.exists():
            self.load(comments)
            return
        checksum = bit_xor(xxhash64("comment_seq"))
        dfs = [comments.withColumn("fetch_day", utc_date("fetched_at")), self.read()]
        incoming, existing = (
            set(df.groupBy("fetch_day").agg(checksum).collect()) for df in dfs
        )
        if changed_days := [day for day, _ in incoming - existing]:
            incoming, existing = (
                df.filter(col("fetch_day").isin(changed_days)) for df in dfs
            )
            new_comments = incoming.join(
                existing, ["fetch_day", "comment_seq"], "left_anti"
            )
            self.replace_partitions(existing.unionByName(new_comments))

    def score_newest_day(self, dictionary: WordTable, full_rules: bool = False) -> None:
        """Score the latest day's comments without reading or writing any other partition."""
        if days := self.partitions():
            latest_comments = spread(self.read_partition(max(days)), "comment_seq")
            self.replace_partitions(
                with_scores(latest_comments, dictionary, full_rules)
            )
