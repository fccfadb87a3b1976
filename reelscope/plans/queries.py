"""Job entry points that run on the tables in a data directory.

The data directory is read-only. A job that modifies a store works on a copy of the tables it
needs, in the ``store`` subdirectory of its output directory.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelscope.cleaning.videos import read_clean_videos
from reelscope.collection.comments import CommentPages
from reelscope.collection.counters import get_usable_counters
from reelscope.collection.hits import DEFAULT_SEARCH_TERM, get_video_hits
from reelscope.collection.pages import ARRIVAL_ORDER_COLUMNS
from reelscope.features.derived import read_stop_words
from reelscope.features.model_table import read_model_table
from reelscope.models import linear
from reelscope.models.dataset import read_dataset
from reelscope.operators.skew import spread
from reelscope.plans import collect, prepare, refresh, upkeep
from reelscope.plans.analyse import predict_views
from reelscope.plans.full_run import run_pipeline
from reelscope.plans.resumable import RunStopped, score_and_clean
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.sentiment.reports import commented_videos
from reelscope.sentiment.rollup import concat_comments, mean_sentiment
from reelscope.sentiment.scoring import comment_scores, with_scores
from reelscope.session import resolve_run_dir, run_concurrently
from reelscope.sources import schemas
from reelscope.sources.formats import read_csv, write_csv
from reelscope.sources.landing import land_tables
from reelscope.sources.store import VideoStore
from reelscope.sources.tables import read_table, table_path


def read_landed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid raw response lines, quarantine the rest, and return each line's status."""
    lines = read_table(spark, data_dir, "landed_lines")
    return collect.load_lines(lines, resolve_run_dir(spark, output_dir)).drop(
        "body", "destination"
    )


def collect_crawl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the crawl's pages, build its video and comment tables, and return its raw snapshot."""
    output_dir = resolve_run_dir(spark, output_dir)
    landing_dir = land_tables(spark, data_dir, schemas.PAGE_TABLES)
    return collect.collect(
        spark, landing_dir, f"{output_dir}/store", output_dir
    ).snapshot


def collect_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return up to 100 comments per collected video, up to its first failed page."""
    output_dir = resolve_run_dir(spark, output_dir)
    search_pages, responses, comment_pages = (
        read_table(spark, data_dir, name) for name in schemas.PAGE_TABLES
    )
    hit_ids = (
        get_video_hits(search_pages, DEFAULT_SEARCH_TERM, deduplicate=False)
        .select("video_id")
        .distinct()
    )
    videos = hit_ids.join(
        get_usable_counters(responses).select("video_id").distinct(), "video_id"
    )
    store = VideoStore(spark, f"{output_dir}/store")
    comments = collect.store_comments(
        CommentPages(comment_pages), videos, store, output_dir
    )
    return comments.select(
        *ARRIVAL_ORDER_COLUMNS, "video_id", "comment_no", "comment", "sentiment_score"
    )


def score_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a sentiment score in [-1, 1] for every stored comment and write it back."""
    comments_table = VideoStore(
        spark, f"{resolve_run_dir(spark, output_dir)}/store"
    ).comments
    dictionary, _ = run_concurrently(
        spark,
        lambda: read_dictionary(spark, data_dir),
        lambda: comments_table.replace(read_table(spark, data_dir, "comments_raw")),
    )
    return prepare.score(comments_table, dictionary).select(
        "comment_seq", "video_id", "sentiment_score"
    )


def enrich_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the stored comments and add their mean score and concatenated text to each video."""
    output_dir = resolve_run_dir(spark, output_dir)
    VideoStore(spark, f"{output_dir}/store").load(data_dir)
    return prepare.enrich(spark, f"{output_dir}/store", data_dir, output_dir)


def update_first_video_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the comment rollup to each video's first row only, and return the video table."""
    videos_table = VideoStore(
        spark, f"{resolve_run_dir(spark, output_dir)}/store"
    ).videos
    dictionary, _ = run_concurrently(
        spark,
        lambda: read_dictionary(spark, data_dir),
        lambda: videos_table.replace(read_table(spark, data_dir, "videos_raw")),
    )
    comments = read_table(spark, data_dir, "comments_raw")
    scores = comment_scores(spread(comments, "comment_seq"), dictionary, ["video_id"])
    rollup = mean_sentiment(scores).join(concat_comments(comments), "video_id", "left")
    prepare.write_rollup(videos_table, rollup)
    return videos_table.read().select(
        "video_seq", "video_id", "avg_sentiment", "comments"
    )


def score_latest_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score only the latest daily partition of the comment table, and return the whole table."""
    daily_table = refresh.DailyComments(
        spark, f"{resolve_run_dir(spark, output_dir)}/store/daily_comments"
    )
    dictionary, _ = run_concurrently(
        spark,
        lambda: read_dictionary(spark, data_dir),
        lambda: daily_table.load(read_table(spark, data_dir, "comments_raw")),
    )
    daily_table.score_newest_day(dictionary)
    return daily_table.read().select(
        "comment_seq", "video_id", "fetch_day", "sentiment_score"
    )


def append_crawl_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a new crawl to the video table, and return the table with the new rows flagged."""
    videos_table = VideoStore(
        spark, f"{resolve_run_dir(spark, output_dir)}/store"
    ).videos
    videos_table.replace(read_table(spark, data_dir, "videos_raw"))
    pages = read_table(spark, data_dir, "search_pages")
    previous_max_seq = refresh.append_crawl(
        videos_table, pages, read_table(spark, data_dir, "stats_responses")
    )
    is_appended = (col("video_seq") > previous_max_seq).alias("appended")
    return videos_table.read().select(*schemas.VIDEO.names, is_appended)


def upsert_crawl_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new crawl into ``current_videos`` and return one row per video."""
    output_dir = resolve_run_dir(spark, output_dir)
    videos_table = refresh.CurrentVideos(spark, f"{output_dir}/store/current_videos")
    videos_table.load(read_table(spark, data_dir, "videos_raw"))
    pages = read_table(spark, data_dir, "search_pages")
    videos_table.merge_crawl(
        pages, read_table(spark, data_dir, "stats_responses"), output_dir
    )
    return videos_table.read()


def refresh_store_with_crawl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new crawl's videos and comments into a scored store and return the clean videos."""
    output_dir = resolve_run_dir(spark, output_dir)
    store = VideoStore(spark, f"{output_dir}/store")
    dictionary, _ = run_concurrently(
        spark,
        lambda: read_dictionary(spark, data_dir),
        lambda: store.videos.replace(read_table(spark, data_dir, "videos_raw")),
    )
    comments = spread(read_table(spark, data_dir, "comments_raw"), "comment_seq")
    store.comments.replace(with_scores(comments, dictionary))
    crawl = tuple(read_table(spark, data_dir, name) for name in schemas.PAGE_TABLES)
    return upkeep.refresh_store(store, crawl, dictionary, output_dir)


def purge_removed_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge videos removed from the platform and return deleted and kept row counts per video."""
    store = VideoStore(spark, f"{resolve_run_dir(spark, output_dir)}/store")
    store.load(data_dir)
    return upkeep.purge_removed(store, read_table(spark, data_dir, "stats_responses"))


def csv_hand_off(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the video archive to ``videos_csv`` and read it back as the next stage would."""
    path = f"{resolve_run_dir(spark, output_dir)}/videos_csv"
    write_csv(read_table(spark, data_dir, "video_archive"), path)
    return read_csv(spark, path, schemas.ENRICHED_VIDEO)


def clean_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archive for modelling: keep each video's first row, if complete and in range."""
    archive_path = table_path(data_dir, "video_archive")
    return prepare.clean_table(spark, archive_path, resolve_run_dir(spark, output_dir))


def data_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing and distinct values in each archive column, before and after cleaning."""
    archive_path = table_path(data_dir, "video_archive")
    return prepare.check_table(spark, archive_path, resolve_run_dir(spark, output_dir))


def build_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the modelling table from clean videos, with tag and keyword columns as two arrays."""
    output_dir = resolve_run_dir(spark, output_dir)
    write_csv(read_clean_videos(spark, data_dir), f"{output_dir}/cleaned_csv")
    model_table = prepare.build_features(
        spark, f"{output_dir}/cleaned_csv", data_dir, output_dir
    )
    return model_table.fitted.narrow(model_table.wide)


def feature_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the wide modelling table's columns with group, source, codes, range and fill."""
    videos = read_clean_videos(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    return prepare.publish_model_table(
        videos, stop_words, resolve_run_dir(spark, output_dir)
    ).catalog


def apply_saved_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the latest crawl with encodings, vocabularies and ranges fitted on the archive."""
    output_dir = resolve_run_dir(spark, output_dir)
    fitted_features, _ = read_model_table(spark, data_dir)
    fitted_features.save(spark, f"{output_dir}/fitted_features")
    videos = read_table(spark, data_dir, "videos_raw")
    return prepare.apply_features(videos, f"{output_dir}/fitted_features", output_dir)


def predict_new_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model on the archive, save it, and predict views for the latest crawl."""
    output_dir = resolve_run_dir(spark, output_dir)
    model_path = f"{output_dir}/linear_model"
    dictionary, _ = run_concurrently(
        spark,
        lambda: read_dictionary(spark, data_dir),
        lambda: linear.save(
            spark, linear.fit(read_dataset(spark, data_dir)), model_path
        ),
    )
    comments = spread(read_table(spark, data_dir, "comments_raw"), "comment_seq")
    videos = commented_videos(
        read_table(spark, data_dir, "videos_raw"), comments, dictionary
    )
    return predict_views(videos, model_path, output_dir).drop("error")


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the crawl's pages, run the full pipeline, and report what each stage retained."""
    landing_dir = land_tables(spark, data_dir, schemas.PAGE_TABLES)
    return run_pipeline(
        spark, landing_dir, data_dir, resolve_run_dir(spark, output_dir)
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt a run during enrichment, resume it, and return the clean videos."""
    run_dir = resolve_run_dir(spark, output_dir)
    with suppress(RunStopped):
        score_and_clean(spark, data_dir, run_dir, stop_in="enriched")
    return score_and_clean(spark, data_dir, run_dir).drop("comments")
