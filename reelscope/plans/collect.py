"""Collection jobs: ingest landed responses into the stored video and comment tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelscope.cleaning.audit import summarize_table_sizes
from reelscope.collection.comments import COMMENTS_PER_VIDEO, CommentPages
from reelscope.collection.counters import attach_counters
from reelscope.collection.hits import (
    DEFAULT_SEARCH_TERM,
    get_first_hits,
    get_video_hits,
)
from reelscope.collection.lines import LOADABLE_STATUSES, classify_lines, parse_pages
from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS, with_arrival_number
from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.skew import HotKeys
from reelscope.sentiment.rollup import attach_rollup, capped_rollup
from reelscope.session import run_concurrently
from reelscope.sources import schemas
from reelscope.sources.formats import publish, read_documents, report, write_csv
from reelscope.sources.landing import read_landed
from reelscope.sources.store import VideoStore
from reelscope.sources.tables import table_path

SNAPSHOT_COLUMNS = (*schemas.VIDEO.names[1:], "comments", "avg_sentiment")


@dataclass(frozen=True)
class CrawlSettings:
    """The search term, video limit and per-video comment limit for a crawl."""

    search_term: str = DEFAULT_SEARCH_TERM
    video_limit: int | None = None
    comment_limit: int = COMMENTS_PER_VIDEO

    def __post_init__(self) -> None:
        if self.comment_limit < 1 or (
            self.video_limit is not None and self.video_limit < 1
        ):
            raise ValueError(f"limits must be at least 1: {self}")


@dataclass(frozen=True)
class Crawl:
    """A crawl's search hits (including dropped ones), its two stored tables and raw snapshot."""

    hits: DataFrame
    videos: DataFrame
    comments: DataFrame
    snapshot: DataFrame


def select_crawl_hits(pages: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Return the crawl's search hits with their arrival order and text columns."""
    hits = get_video_hits(pages, settings.search_term)
    if settings.video_limit is not None:
        hits = get_first_hits(hits, settings.video_limit)
    return hits.select(*ARRIVAL_ORDER_COLUMNS, "video_id", *schemas.VIDEO_TEXTS)


def store_comments(
    pages: CommentPages, videos: DataFrame, store: VideoStore, output_dir: str
) -> DataFrame:
    """Overwrite the stored comments with those of ``videos``, and write ``failed_pages``.

    Returns the stored comments, each with its position on the source page.
    """

    def number_comments() -> DataFrame:
        return with_arrival_number(
            pages.comments_of(videos), "comment_seq", pages.places()
        )

    stored_comments, _ = run_concurrently(
        store.spark,
        lambda: publish(number_comments(), store.comments.path),
        lambda: publish(pages.failures(), f"{output_dir}/failed_pages"),
    )
    return stored_comments


def collect(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    output_dir: str,
    settings: CrawlSettings = CrawlSettings(),
) -> Crawl:
    """Overwrite the store's videos and comments with those of the landed crawl.

    Writes ``raw_csv``, the snapshot before scoring, and the reports ``failed_pages``,
    ``dropped_hits`` and ``collect_counts``.
    """
    pages, responses, landed_comments = (
        read_landed(spark, landing_dir, name) for name in schemas.PAGE_TABLES
    )
    store = VideoStore(spark, store_dir)
    hits, comment_pages = run_concurrently(
        spark,
        lambda: materialize_to_storage(
            attach_counters(select_crawl_hits(pages, settings), responses)
        ),
        lambda: CommentPages(landed_comments, settings.comment_limit),
    )
    matched_hits = hits.filter("looked_up").drop("looked_up")

    def store_videos() -> DataFrame:
        numbered_df = with_arrival_number(matched_hits, "video_seq", hits)
        store.videos.replace(numbered_df.select(*schemas.VIDEO.names))
        return numbered_df

    comments, videos, hot_keys, _ = run_concurrently(
        spark,
        lambda: store_comments(comment_pages, matched_hits, store, output_dir),
        store_videos,
        lambda: HotKeys(matched_hits, ["video_id"]),
        lambda: publish(hits.filter(~col("looked_up")), f"{output_dir}/dropped_hits"),
    )
    enriched_df = attach_rollup(videos, capped_rollup(comments), hot_keys)
    snapshot = enriched_df.select(*ARRIVAL_ORDER_COLUMNS, *SNAPSHOT_COLUMNS)
    stored_tables = {"videos": store.videos.read(), "comments": store.comments.read()}
    run_concurrently(
        spark,
        lambda: write_csv(snapshot, f"{output_dir}/raw_csv"),
        lambda: report(
            summarize_table_sizes(stored_tables), f"{output_dir}/collect_counts"
        ),
    )
    return Crawl(hits=hits, snapshot=snapshot, **stored_tables)


def load_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load raw response lines into one typed table per endpoint, and ``quarantine`` the rest.

    The output directory can then be used as a data directory. Returns the ``ledger``, which
    records every line with its status and single destination, so the tables and the quarantine
    reconcile with the input.
    """
    is_loadable = col("status").isin(*LOADABLE_STATUSES) & col("endpoint").isin(
        *schemas.ENDPOINT_TABLES
    )
    destination = when(is_loadable, col("endpoint")).otherwise("quarantine")
    routed_df = classify_lines(lines).withColumn("destination", destination)
    ledger = publish(routed_df, f"{output_dir}/ledger", ["destination"])

    def filter_by_destination(name: str) -> DataFrame:
        return ledger.filter(col("destination") == name)

    outputs = {
        table_path(output_dir, table): parse_pages(
            filter_by_destination(endpoint), table
        )
        for endpoint, table in schemas.ENDPOINT_TABLES.items()
    }
    outputs[f"{output_dir}/quarantine"] = filter_by_destination("quarantine").select(
        *lines.columns, "status"
    )
    write_tasks = [partial(publish, df, path) for path, df in outputs.items()]
    run_concurrently(lines.sparkSession, *write_tasks)
    return ledger


def load_export(spark: SparkSession, export_path: str, output_dir: str) -> DataFrame:
    """Load a document store's export of videos as the typed table ``exported_videos``."""
    videos = read_documents(spark, export_path, schemas.CLEAN_VIDEO)
    return publish(videos, f"{output_dir}/exported_videos")
