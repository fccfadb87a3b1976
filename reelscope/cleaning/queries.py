"""Data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.cleaning import audit
from reelscope.cleaning.videos import get_rejected_rows
from reelscope.session import resolve_run_dir
from reelscope.sources.formats import publish, report
from reelscope.sources.tables import read_table


def cleaning_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rows rejected during cleaning, each with its rejection reason.

    Writes the full rows to ``quarantine``, partitioned by reason, and the count per reason to
    ``reject_counts``.
    """
    output_dir = resolve_run_dir(spark, output_dir)
    rejected_df = get_rejected_rows(read_table(spark, data_dir, "video_archive"))
    quarantine_df = publish(rejected_df, f"{output_dir}/quarantine", ["reason"])
    report(quarantine_df.groupBy("reason").count(), f"{output_dir}/reject_counts")
    return quarantine_df.select("video_seq", "video_id", "reason", "video_lost")


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comment coverage per video, flagging videos without comments and orphaned comments."""
    videos = read_table(spark, data_dir, "videos_raw")
    return audit.coverage(videos, read_table(spark, data_dir, "comments_raw"))
