"""Queries over the crawl tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.collection import comments, counters, hits
from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS, deduplicate_pages
from reelscope.operators.lineage import materialize
from reelscope.operators.ordered import number_rows
from reelscope.session import resolve_run_dir
from reelscope.sources.formats import publish
from reelscope.sources.landing import land_tables, read_landed
from reelscope.sources.schemas import COUNTERS, VIDEO_TEXTS
from reelscope.sources.tables import read_table


def flatten_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the search pages as JSON Lines and return every hit, numbered in request order."""
    landing_dir = land_tables(spark, data_dir, ["search_pages"])
    search_hits = hits.explode_search_hits(
        read_landed(spark, landing_dir, "search_pages")
    ).drop("fetched_at")
    numbered = number_rows(search_hits, ARRIVAL_ORDER_COLUMNS, "hit_no")
    return numbered.select(
        *ARRIVAL_ORDER_COLUMNS, "hit_no", "query", "video_id", *VIDEO_TEXTS
    )


def first_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 video hits per search term, as a quota-limited collector would."""
    first_hits = hits.get_first_hits(
        hits.get_video_hits(read_table(spark, data_dir, "search_pages"))
    )
    return first_hits.select(
        "query", "hit_no", *ARRIVAL_ORDER_COLUMNS, "video_id", "title"
    )


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new videos per search term and day, to show when a term is exhausted."""
    pages = read_table(spark, data_dir, "search_pages")
    return hits.compute_term_yield(pages, read_table(spark, data_dir, "videos_raw"))


def parse_video_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the counters of every statistics response, flagging empty or unparseable ones."""
    parsed = counters.parse_counters(read_table(spark, data_dir, "stats_responses"))
    return parsed.select("fetch_no", "video_id", "status", *COUNTERS).distinct()


def hit_counters_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each video hit to the first usable counters fetched at or after it."""
    video_hits = hits.get_video_hits(read_table(spark, data_dir, "search_pages"))
    return counters.join_counters_as_of(
        video_hits, read_table(spark, data_dir, "stats_responses")
    )


def counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view growth rate and the number of times its view count decreased."""
    return counters.compute_view_growth(read_table(spark, data_dir, "stats_responses"))


def first_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 stored comments for each stored video."""
    first_comments = comments.get_first_comments(
        read_table(spark, data_dir, "comments_raw")
    )
    matched = comments.filter_by_videos(
        first_comments, read_table(spark, data_dir, "videos_raw")
    )
    return matched.select("comment_seq", "video_id", "comment_no", "comment")


def failed_comment_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the videos whose comments need refetching, with the error and dropped counts.

    Writes every distinct page to ``comment_pages``, partitioned by ``outcome`` (kept or dropped).
    """
    pages = materialize(deduplicate_pages(read_table(spark, data_dir, "comment_pages")))
    path = f"{resolve_run_dir(spark, output_dir)}/comment_pages"
    return comments.summarize_failures(
        publish(comments.with_outcome(pages), path, ["outcome"])
    )
