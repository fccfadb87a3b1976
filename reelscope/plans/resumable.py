"""Checkpointed scoring and cleaning stages. Completed stages are skipped on restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscope.cleaning.videos import clean
from reelscope.collection.comments import COMMENTS_PER_VIDEO
from reelscope.operators.skew import spread
from reelscope.operators.small import create_small_frame
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.sentiment.rollup import attach_rollup, comment_rollup
from reelscope.sentiment.scoring import with_scores
from reelscope.sources import schemas
from reelscope.sources.formats import report
from reelscope.sources.store import StoredTable
from reelscope.sources.tables import read_table


class RunStopped(RuntimeError):
    """Raised when a run is deliberately stopped before a stage is committed."""


class StagedRun:
    """Checkpoints stages in a run directory. A stage is complete once its table is committed.

    ``stop_in`` names a stage to abort between writing its files and committing them. This
    simulates a worst-case crash in order to test recovery.
    """

    def __init__(self, spark: SparkSession, run_dir: str, stop_in: str | None = None):
        self._spark = spark
        self._run_dir = run_dir
        self._stop_in = stop_in
        self.reused: dict[str, bool] = {}

    def stage(
        self, name: str, schema: StructType, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the stage's output, building it first unless a previous attempt committed it."""
        table = StoredTable(self._spark, f"{self._run_dir}/{name}", schema)
        self.reused[name] = table.exists()
        if not self.reused[name]:
            with table.versions.new_version() as version_dir:
                build().write.parquet(version_dir)
                if name == self._stop_in:
                    raise RunStopped(f"stopped before {name} was committed")
        return table.read()

    def report_reuse(self) -> DataFrame:
        """Write the ``reused_stages`` report, showing which stages this attempt skipped."""
        stages = create_small_frame(
            self._spark, self.reused.items(), "stage string, reused boolean"
        )
        return report(stages, f"{self._run_dir}/reused_stages")


def score_and_clean(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    full_rules: bool = False,
    comment_limit: int = COMMENTS_PER_VIDEO,
    stop_in: str | None = None,
) -> DataFrame:
    """Run or resume the ``scored``, ``enriched`` and ``cleaned`` stages; return the clean videos.

    Checkpoints are only valid for the same inputs and settings: use a new ``run_dir`` otherwise.
    """
    run = StagedRun(spark, run_dir, stop_in)

    def score_comments() -> DataFrame:
        comments = spread(read_table(spark, data_dir, "comments_raw"), "comment_seq")
        return with_scores(comments, read_dictionary(spark, data_dir), full_rules)

    def enrich_videos() -> DataFrame:
        rollup = comment_rollup(scored, comment_limit)
        return attach_rollup(read_table(spark, data_dir, "videos_raw"), rollup)

    scored = run.stage("scored", schemas.COMMENT, score_comments)
    enriched = run.stage("enriched", schemas.ENRICHED_VIDEO, enrich_videos)
    cleaned = run.stage("cleaned", schemas.CLEAN_VIDEO, lambda: clean(enriched))
    run.report_reuse()
    return cleaned
