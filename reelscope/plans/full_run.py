"""The full pipeline, from landed pages to the model table and its analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.cleaning.audit import compute_stage_counts
from reelscope.plans.analyse import analyse
from reelscope.plans.collect import CrawlSettings, collect
from reelscope.plans.prepare import build_features, clean_table, enrich
from reelscope.session import run_concurrently
from reelscope.sources.formats import report
from reelscope.sources.store import VideoStore


def run_pipeline(
    spark: SparkSession,
    landing_dir: str,
    words_dir: str,
    output_dir: str,
    settings: CrawlSettings = CrawlSettings(),
    full_rules: bool = False,
) -> DataFrame:
    """Collect, score, clean, build features and analyse, using ``<output_dir>/store`` as the store.

    Writes each stage's outputs, and returns the ``audit`` report of row counts per stage.
    """
    store_dir = f"{output_dir}/store"
    crawl = collect(spark, landing_dir, store_dir, output_dir, settings)
    enriched_df = enrich(
        spark, store_dir, words_dir, output_dir, full_rules, settings.comment_limit
    )
    cleaned_df = clean_table(
        spark, VideoStore(spark, store_dir).videos.path, output_dir
    )
    model_table, _ = run_concurrently(
        spark,
        lambda: build_features(
            spark, f"{output_dir}/cleaned_csv", words_dir, output_dir
        ),
        lambda: analyse(cleaned_df, output_dir),
    )
    stages = {
        "hits": crawl.hits,
        "videos": crawl.videos.select("video_id"),
        "comments": crawl.comments,
        "enriched": enriched_df,
        "cleaned": cleaned_df,
        "model": model_table.wide,
    }
    return report(compute_stage_counts(stages), f"{output_dir}/audit")
