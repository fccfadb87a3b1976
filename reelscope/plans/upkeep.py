"""Maintenance of a scored store: ingest a full new crawl and purge removed videos."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from reelscope.cleaning.videos import is_valid
from reelscope.collection.comments import COMMENTS_PER_VIDEO, CommentPages
from reelscope.collection.counters import find_removed_videos
from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS
from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.ordered import number_rows
from reelscope.operators.skew import LookupTable
from reelscope.operators.words import WordTable
from reelscope.plans.refresh import current_videos
from reelscope.sentiment.scoring import mean_score, score_units, with_scores
from reelscope.session import run_concurrently
from reelscope.sources import schemas
from reelscope.sources.formats import publish, report
from reelscope.sources.store import KeyedTable, VideoStore

_DELETED_COUNT_COLUMNS = ("deleted_video_rows", "deleted_comment_rows")


def _mark_known(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Flag texts a video already has as ``known``. Joins on a digest to not shuffle stored text."""
    digest = unhex(sha2("comment", 256))
    known_digests = existing.select(
        "video_id", digest.alias("digest"), lit(True).alias("known")
    ).distinct()
    flagged = incoming.withColumn("digest", digest).join(
        known_digests, ["video_id", "digest"], "left"
    )
    return flagged.drop("digest").fillna({"known": False})


def refresh_store(
    store: VideoStore,
    crawl: tuple[DataFrame, DataFrame, DataFrame],
    dictionary: WordTable,
    output_dir: str,
    full_rules: bool = False,
    comment_limit: int = COMMENTS_PER_VIDEO,
) -> DataFrame:
    """Ingest a crawl's search, statistics and comment pages into a store with scored comments.

    Videos are upserted into ``current_videos``. Only comments whose text is new for their video
    are scored and appended, so existing comments are not rescored and a retry adds no rows.
    Overwrites and returns ``cleaned_videos``, and reports ``merge_counts`` and ``refresh_counts``.
    """
    spark, (search_pages, responses, comment_pages) = store.spark, crawl
    videos_table = current_videos(store)
    existing = store.comments.read()
    _, fetched_pages, (previous_max_seq,) = run_concurrently(
        spark,
        lambda: videos_table.merge_crawl(search_pages, responses, output_dir),
        lambda: CommentPages(comment_pages, comment_limit),
        existing.agg(zeroifnull(F.max("comment_seq"))).first,
    )
    incoming = materialize_to_storage(
        _mark_known(fetched_pages.comments_of(videos_table.read()), existing)
    )
    is_new = ~col("known")
    counts = incoming.agg(
        count_if(is_new).alias("added"), count_if(~is_new).alias("skipped")
    )
    if report(counts, f"{output_dir}/refresh_counts").first().added:
        new_comments = number_rows(
            incoming.filter(is_new),
            ARRIVAL_ORDER_COLUMNS,
            "comment_seq",
            start=previous_max_seq + 1,
        )
        scored = with_scores(new_comments, dictionary, full_rules).select(
            *schemas.COMMENT.names
        )
        store.comments.append(
            scored, f"refresh-{store.comments.versions.newest().number}"
        )

    comment_stats = (
        store.comments.read()
        .groupBy("video_id")
        .agg(
            count("*").alias("comment_rows"),
            count_if(col("comment_seq") > previous_max_seq).alias("added_comments"),
            mean_score(F.sum(score_units()), count("*")).alias("avg_sentiment"),
            count("comment").alias("texts"),
        )
    )
    cleaned = (
        videos_table.read()
        .filter(is_valid())
        .join(comment_stats.filter("texts > 0"), "video_id")
    )
    return publish(cleaned.drop("action", "texts"), f"{store.folder}/cleaned_videos")


def _count_rows_per_video(store: VideoStore) -> DataFrame:
    """Count the rows per ``video_id`` in the ``videos`` and ``comments`` tables."""
    videos = store.videos.read().select("video_id", lit(True).alias("is_video"))
    all_rows = videos.union(store.comments.read().select("video_id", lit(False)))
    is_video = col("is_video")
    return all_rows.groupBy("video_id").agg(
        count_if(is_video).alias("videos"), count_if(~is_video).alias("comments")
    )


def get_purge_log(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the audit log of all purged videos, with the deleted row counts for each removal."""

    def get_max_counts(entries: DataFrame) -> DataFrame:
        return entries.groupBy(*key_columns).agg(
            *[F.max(name).alias(name) for name in _DELETED_COUNT_COLUMNS]
        )

    key_columns = ["video_id", "removed_fetch_no"]
    schema = "video_id string, " + ", ".join(
        f"{name} bigint" for name in (key_columns[1], *_DELETED_COUNT_COLUMNS)
    )
    return KeyedTable(
        spark, f"{store_dir}/purged_videos", schema, key_columns, get_max_counts
    )


def purge_removed(store: VideoStore, responses: DataFrame) -> DataFrame:
    """Delete the videos that the platform no longer serves from the video and comment tables.

    The purge log (see ``get_purge_log``) is written first and has one row per removal, so an
    interrupted run is safe to retry. Earlier table versions are left to the retention policy.

    Returns the deleted and kept row counts for each video stored before the purge.
    """
    counts_before = materialize_to_storage(
        _count_rows_per_video(store).join(
            find_removed_videos(responses), "video_id", "left"
        )
    )
    is_removed = col("removed_fetch_no").isNotNull()
    deleted_counts = counts_before.select(
        "video_id",
        "removed_fetch_no",
        when(is_removed, col("videos")).otherwise(0).alias("deleted_video_rows"),
        when(is_removed, col("comments")).otherwise(0).alias("deleted_comment_rows"),
    )
    removed_videos = deleted_counts.filter(is_removed)
    purge_log = get_purge_log(store.spark, store.folder)
    purge_log.upsert(removed_videos, uuid.uuid4().hex)
    purge_log.compact()
    if not removed_videos.isEmpty():
        removed_ids = LookupTable(removed_videos.select("video_id"), "video_id")
        for table in (store.comments, store.videos):
            table.rewrite(removed_ids.join(table.read(), "video_id", "left_anti"))
    counts_after = _count_rows_per_video(store).toDF(
        "video_id", "kept_video_rows", "kept_comment_rows"
    )
    return deleted_counts.join(counts_after, "video_id", "left").fillna(
        0, counts_after.columns[1:]
    )
