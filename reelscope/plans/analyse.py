"""Analysis jobs: statistics and models for cleaned videos, and predictions for new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelscope.analysis.correlation import correlate, rank_by_strength
from reelscope.analysis.distributions import describe
from reelscope.features.derived import CORE_VARIABLES, with_derived_features
from reelscope.models import forest, linear
from reelscope.models.dataset import (
    LABEL,
    PREDICTORS,
    Dataset,
    build_dataset,
    build_predictor_rows,
)
from reelscope.models.metrics import error, regression_metrics
from reelscope.session import run_concurrently
from reelscope.sources.formats import publish, report


def _write_linear_reports(dataset: Dataset, output_dir: str) -> None:
    spark = dataset.rows.sparkSession
    model = linear.fit(dataset)
    linear.save(spark, model, f"{output_dir}/linear_model")
    report(linear.coefficient_table(spark, model), f"{output_dir}/coefficients")
    metrics = regression_metrics(linear.predict(model, dataset.rows), ["split"])
    report(metrics, f"{output_dir}/linear_metrics")


def _write_forest_reports(dataset: Dataset, output_dir: str) -> None:
    importances = forest.importances(dataset.rows.sparkSession, forest.fit(dataset))
    report(importances, f"{output_dir}/importances")


def analyse(videos: DataFrame, output_dir: str) -> None:
    """Run the standard analyses on cleaned videos.

    Writes ``statistics``, ``correlations``, the ``linear_model`` with its ``coefficients`` and
    ``linear_metrics``, and the random forest's feature ``importances``.
    """
    dataset = build_dataset(videos)
    correlations = rank_by_strength(correlate(dataset.rows, PREDICTORS, LABEL))
    run_concurrently(
        videos.sparkSession,
        lambda: report(
            describe(with_derived_features(videos), CORE_VARIABLES),
            f"{output_dir}/statistics",
        ),
        lambda: report(correlations, f"{output_dir}/correlations"),
        lambda: _write_linear_reports(dataset, output_dir),
        lambda: _write_forest_reports(dataset, output_dir),
    )


def predict_views(videos: DataFrame, model_path: str, output_dir: str) -> DataFrame:
    """Apply a saved linear model to cleaned videos. Writes ``predictions`` with their ``error``."""
    model = linear.load(videos.sparkSession, model_path)
    predictions = linear.predict(
        model, build_predictor_rows(videos, model.periods if model else [])
    )
    output_df = predictions.select(
        "video_id", LABEL, "prediction", error().alias("error")
    )
    return publish(output_df, f"{output_dir}/predictions")
