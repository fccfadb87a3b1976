"""Parse counters from statistics responses, join them to search hits and compute view growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS, deduplicate_pages
from reelscope.functions.engagement import parse_count, parse_counter
from reelscope.functions.times import DAY, MICROS_PER_SECOND, micros_between
from reelscope.operators.keyed import first_per_key
from reelscope.operators.ordered import previous_value
from reelscope.operators.skew import lookup_join
from reelscope.operators.time_joins import asof_join_forward
from reelscope.sources.schemas import COUNTERS

# The API's name for each counter.
_COUNTER_FIELDS = {
    "views": "viewCount",
    "likes": "likeCount",
    "comments_count": "commentCount",
}


def _statistics() -> Column:
    return get("items", 0)["statistics"]


def parse_counters(responses: DataFrame) -> DataFrame:
    """Add the first item's three counters and a ``status``: ``ok``, ``bad_count`` or ``empty``."""
    statistics = _statistics()
    counters = {
        name: when(statistics.isNotNull(), parse_counter(statistics[field]))
        for name, field in _COUNTER_FIELDS.items()
    }
    parse_failed = greatest(*map(isnull, COUNTERS))
    status = (
        when(statistics.isNull(), "empty")
        .when(parse_failed, "bad_count")
        .otherwise("ok")
    )
    return responses.withColumns(counters).withColumn("status", status)


def get_usable_counters(responses: DataFrame) -> DataFrame:
    """Return the counters from responses that have statistics. Unparseable counts are null."""
    parsed = parse_counters(responses.filter(_statistics().isNotNull()))
    return parsed.select("video_id", "fetch_no", "fetched_at", *COUNTERS)


def get_counters_per_video(responses: DataFrame, latest: bool = False) -> DataFrame:
    """Return each video's counters from its first usable response, or its last if ``latest``."""
    order = desc("fetch_no") if latest else asc("fetch_no")
    counters = first_per_key(get_usable_counters(responses), ["video_id"], [order])
    return counters.select("video_id", *COUNTERS)


def find_removed_videos(responses: DataFrame) -> DataFrame:
    """Find videos whose latest non-null ``items`` array is empty, with ``removed_fetch_no``."""
    empty_fetch_no = when(array_size("items") == 0, col("fetch_no"))
    by_video = responses.filter(col("items").isNotNull()).groupBy("video_id")
    latest = by_video.agg(
        F.max("fetch_no").alias("last"), F.max(empty_fetch_no).alias("removed_fetch_no")
    )
    return latest.filter(col("last") == col("removed_fetch_no")).drop("last")


def attach_counters(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each hit to its video's first counters. ``looked_up`` is false for unmatched hits."""
    counters = get_counters_per_video(responses).withColumn("looked_up", lit(True))
    return lookup_join(hits, counters, ["video_id"], ARRIVAL_ORDER_COLUMNS).fillna(
        {"looked_up": False}
    )


def join_counters_as_of(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each hit to the first usable counters at or after it, and add ``wait_seconds``."""
    counters = deduplicate_pages(get_usable_counters(responses))
    hit_keys = hits.select(*ARRIVAL_ORDER_COLUMNS, "video_id", "fetched_at")
    joined = asof_join_forward(
        hit_keys, counters, "video_id", "fetched_at", ARRIVAL_ORDER_COLUMNS, "fetch_no"
    )
    wait_micros = micros_between("fetched_at", "match.fetched_at")
    return joined.select(
        *ARRIVAL_ORDER_COLUMNS,
        "video_id",
        col("match.fetch_no").alias("stats_fetch_no"),
        floor(wait_micros / MICROS_PER_SECOND).alias("wait_seconds"),
        *[f"match.{name}" for name in COUNTERS],
    )


def compute_view_growth(responses: DataFrame) -> DataFrame:
    """Compute each video's view growth rate and the number of times its view count decreased."""
    views = parse_count(_statistics()["viewCount"]).alias("views")
    view_counts = responses.select("video_id", "fetched_at", "fetch_no", views)
    readings = deduplicate_pages(view_counts).filter(col("views") >= 0)
    lagged = previous_value(
        readings, ["video_id"], ["fetched_at", "fetch_no"], "views", "before"
    )
    view_delta = col("views") - col("before")
    reading = struct("fetched_at", "fetch_no", "views")
    summary = lagged.groupBy("video_id").agg(
        count("*").alias("readings"),
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        count_if(view_delta < 0).alias("falls"),
        F.max(view_delta).alias("largest_gain"),
    )
    days = micros_between("first.fetched_at", "last.fetched_at") / (
        DAY * MICROS_PER_SECOND
    )
    return summary.select(
        "video_id",
        "readings",
        col("first.views").alias("first_views"),
        col("last.views").alias("last_views"),
        try_divide(col("last.views") - col("first.views"), days).alias("views_per_day"),
        "falls",
        "largest_gain",
    )
