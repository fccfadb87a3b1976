"""Flatten search pages into one row per search hit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    posexplode,
    struct,
)

from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS, deduplicate_pages
from reelscope.functions.times import utc_date
from reelscope.operators.keyed import top_n_per_group
from reelscope.sources.schemas import VIDEO_TEXTS

DEFAULT_SEARCH_TERM = "shorts"
HITS_PER_TERM = 100

# Maps each hit column to its field path in the API response.
_HIT_FIELDS = {
    "video_id": "items.id.videoId",
    "title": "items.snippet.title",
    "channel": "items.snippet.channelTitle",
    "publish_time": "items.snippet.publishedAt",
}


def _select_hit_arrays(pages: DataFrame) -> DataFrame:
    """Select one array per field so that unused nested fields are neither read nor shuffled."""
    arrays = [col(path).alias(name) for name, path in _HIT_FIELDS.items()]
    return pages.select("fetch_no", "fetched_at", "query", *arrays)


def explode_search_hits(pages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Return one row per hit, with its page columns, ``item_pos`` and raw text fields."""
    hit_arrays = (
        deduplicate_pages(_select_hit_arrays(pages))
        if deduplicate
        else _select_hit_arrays(pages)
    )
    exploded = hit_arrays.select("*", posexplode("video_id").alias("item_pos", "_id"))
    return exploded.select(
        *ARRIVAL_ORDER_COLUMNS,
        "fetched_at",
        "query",
        col("_id").alias("video_id"),
        *[get(name, "item_pos").alias(name) for name in VIDEO_TEXTS],
    )


def get_video_hits(
    pages: DataFrame, search_term: str | None = None, deduplicate: bool = True
) -> DataFrame:
    """Return video hits, excluding channels and playlists, optionally for one search term."""
    if search_term is not None:
        pages = pages.filter(col("query") == search_term)
    return explode_search_hits(pages, deduplicate).filter(col("video_id").isNotNull())


def get_first_hits(hits: DataFrame, limit: int = HITS_PER_TERM) -> DataFrame:
    """Return each term's first ``limit`` hits, including duplicates, numbered as ``hit_no``."""
    return top_n_per_group(hits, ["query"], ARRIVAL_ORDER_COLUMNS, limit, "hit_no")


def compute_term_yield(pages: DataFrame, stored_videos: DataFrame) -> DataFrame:
    """Count pages, hits, distinct videos and new videos per search term and UTC day."""
    day = utc_date("fetched_at").alias("fetch_day")
    page_counts = deduplicate_pages(pages.select("fetch_no", "query", day)).select(
        "query", "fetch_day", lit(1).alias("page_count")
    )
    daily_hits = (
        get_video_hits(pages)
        .groupBy("video_id", "query", day)
        .agg(
            count("*").alias("hit_count"),
            F.min(struct(*ARRIVAL_ORDER_COLUMNS)).alias("place"),
        )
    )
    new_videos = (
        daily_hits.groupBy("video_id")
        .agg(min_by(struct("query", "fetch_day"), "place").alias("first"))
        .join(stored_videos.groupBy("video_id").count(), "video_id", "left")
        .filter(col("count").isNull())
        .select("first.*", lit(1).alias("new_videos"))
    )
    hit_counts = daily_hits.select(
        "query", "fetch_day", "hit_count", lit(1).alias("video_count")
    )
    count_columns = ("page_count", "hit_count", "video_count", "new_videos")
    return (
        page_counts.unionByName(hit_counts, allowMissingColumns=True)
        .unionByName(new_videos, allowMissingColumns=True)
        .groupBy("query", "fetch_day")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns])
    )
