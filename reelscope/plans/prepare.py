"""Preparation jobs between collection and analysis: scoring, cleaning and feature engineering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelscope.cleaning.audit import profile_columns, summarize_table_sizes
from reelscope.cleaning.videos import clean, get_valid_videos
from reelscope.collection.comments import COMMENTS_PER_VIDEO
from reelscope.features.derived import read_stop_words, with_derived_features
from reelscope.features.model_table import FittedFeatures, fit_transform
from reelscope.operators.keyed import update_first_match
from reelscope.operators.lineage import materialize
from reelscope.operators.skew import HotKeys, LookupTable, spread
from reelscope.operators.words import WordTable
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.sentiment.rollup import attach_rollup, concat_comments, mean_sentiment
from reelscope.sentiment.scoring import with_scores
from reelscope.session import run_concurrently
from reelscope.sources import schemas
from reelscope.sources.formats import publish, read_csv, report, write_csv
from reelscope.sources.store import StoredTable, VideoStore
from reelscope.sources.tables import read_validated

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ModelTable:
    """The stored wide table, the fitted state used to build it, and its feature catalog."""

    wide: DataFrame
    fitted: FittedFeatures
    catalog: DataFrame


def score(
    comments: StoredTable, dictionary: WordTable, full_rules: bool = False
) -> DataFrame:
    """Update each stored comment's sentiment score by ``comment_seq`` and return the table."""
    comments.rewrite(
        with_scores(spread(comments.read(), "comment_seq"), dictionary, full_rules)
    )
    return comments.read()


def write_rollup(videos: StoredTable, rollup: DataFrame) -> None:
    """Write the rollup to each video's first stored row, the one that deduplication keeps.

    Any previous rollup is dropped first, so videos whose comments are gone keep no stale values.
    """
    base_df = videos.read().select(*schemas.VIDEO.names)
    videos.rewrite(update_first_match(base_df, rollup, "video_id", "video_seq"))


def enrich(
    spark: SparkSession,
    store_dir: str,
    words_dir: str,
    output_dir: str,
    full_rules: bool = False,
    comment_limit: int = COMMENTS_PER_VIDEO,
) -> DataFrame:
    """Score the store's comments and write their rollup to its video table.

    A video's mean sentiment covers all its comments, and its first ``comment_limit`` comments are
    concatenated. Returns the videos with the rollup on every row, including duplicates, and writes
    them to ``scored_csv``.
    """
    store = VideoStore(spark, store_dir)
    videos = store.videos.read()
    comments = store.comments.read()
    scored_comments, comment_texts, hot_keys = run_concurrently(
        spark,
        lambda: score(store.comments, read_dictionary(spark, words_dir), full_rules),
        lambda: materialize(concat_comments(comments, comment_limit)),
        lambda: HotKeys(videos, ["video_id"]),
    )
    rollup = mean_sentiment(scored_comments).join(comment_texts, "video_id", "left")
    enriched_df = attach_rollup(videos, rollup, hot_keys)
    run_concurrently(
        spark,
        lambda: write_rollup(store.videos, rollup),
        lambda: write_csv(enriched_df, f"{output_dir}/scored_csv"),
    )
    return enriched_df


def clean_table(spark: SparkSession, videos_path: str, output_dir: str) -> DataFrame:
    """Clean a stored video table. Writes ``cleaned_csv`` and the report ``clean_counts``."""
    loaded_df = read_validated(spark, videos_path, schemas.ENRICHED_VIDEO)
    cleaned_df = materialize(clean(loaded_df))
    table_sizes = summarize_table_sizes({"loaded": loaded_df, "cleaned": cleaned_df})
    run_concurrently(
        spark,
        lambda: write_csv(cleaned_df, f"{output_dir}/cleaned_csv"),
        lambda: report(table_sizes, f"{output_dir}/clean_counts"),
    )
    return cleaned_df


def check_table(spark: SparkSession, videos_path: str, output_dir: str) -> DataFrame:
    """Validate a video table's schema, then write its ``profile`` and a cleaned ``preview``."""
    loaded_df = read_validated(spark, videos_path, schemas.ENRICHED_VIDEO)
    cleaned_df = clean(loaded_df)
    profile = profile_columns(
        {"loaded": loaded_df.drop("video_seq"), "cleaned": cleaned_df}
    )
    preview = with_derived_features(
        cleaned_df.drop("comments").orderBy("video_id").limit(PREVIEW_ROWS)
    )
    profile_report, _ = run_concurrently(
        spark,
        lambda: report(profile, f"{output_dir}/profile"),
        lambda: report(preview, f"{output_dir}/preview"),
    )
    return profile_report


def publish_model_table(
    videos: DataFrame, stop_words: LookupTable, output_dir: str
) -> ModelTable:
    """Fit features on cleaned videos and build the model table.

    Writes the table to ``model_table`` and ``model_csv``, along with ``fitted_features``, the
    ``feature_catalog`` and the report ``model_counts``.
    """
    spark = videos.sparkSession
    fitted, features_df = fit_transform(videos, stop_words)
    wide_df = publish(fitted.widen(features_df), f"{output_dir}/model_table")
    catalog, *_ = run_concurrently(
        spark,
        lambda: report(fitted.catalog(wide_df), f"{output_dir}/feature_catalog"),
        lambda: write_csv(wide_df, f"{output_dir}/model_csv"),
        lambda: fitted.save(spark, f"{output_dir}/fitted_features"),
        lambda: report(
            summarize_table_sizes({"model": wide_df}), f"{output_dir}/model_counts"
        ),
    )
    return ModelTable(wide_df, fitted, catalog)


def build_features(
    spark: SparkSession, cleaned_csv: str, words_dir: str, output_dir: str
) -> ModelTable:
    """Run ``publish_model_table`` on the CSV output of the cleaning stage."""
    videos = read_csv(spark, cleaned_csv, schemas.CLEAN_VIDEO)
    return publish_model_table(videos, read_stop_words(spark, words_dir), output_dir)


def apply_features(videos: DataFrame, fitted_path: str, output_dir: str) -> DataFrame:
    """Transform a later crawl's valid videos with saved features. Writes ``new_features``."""
    fitted = FittedFeatures.load(videos.sparkSession, fitted_path)
    features_df = fitted.transform(get_valid_videos(videos)).drop("title", "channel")
    return fitted.narrow(
        publish(fitted.widen(features_df), f"{output_dir}/new_features")
    )
