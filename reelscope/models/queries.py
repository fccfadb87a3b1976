"""Queries that fit and evaluate models on the cleaned videos in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelscope.cleaning.videos import read_clean_videos
from reelscope.features.derived import read_stop_words
from reelscope.features.model_table import read_model_table
from reelscope.models import forest, linear, selection
from reelscope.models.clusters import cluster_by_engagement
from reelscope.models.dataset import (
    LABEL,
    PREDICTORS,
    TEST_BUCKETS,
    bucket,
    read_dataset,
)
from reelscope.models.diagnostics import compute_diagnostics
from reelscope.models.metrics import regression_metrics
from reelscope.models.robust import least_absolute_error
from reelscope.models.title_model import fit_title_weights
from reelscope.models.topics import compare_topics, fit_title_topics
from reelscope.operators.small import create_small_frame
from reelscope.session import resolve_run_dir, run_concurrently
from reelscope.sources.formats import publish, report


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned video's label and five predictors, with a deterministic 80/20 split."""
    return read_dataset(spark, data_dir).rows


def linear_regression_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit views by least squares and return coefficients showing which predictor matters most.

    Writes ``linear_model``, ``coefficients`` and ``test_predictions``.
    """
    output_dir = resolve_run_dir(spark, output_dir)
    dataset = read_dataset(spark, data_dir)
    model = linear.fit(dataset)
    coefficients, *_ = run_concurrently(
        spark,
        lambda: report(
            linear.coefficient_table(spark, model), f"{output_dir}/coefficients"
        ),
        lambda: linear.save(spark, model, f"{output_dir}/linear_model"),
        lambda: publish(
            linear.predict(model, dataset.test), f"{output_dir}/test_predictions"
        ),
    )
    return coefficients


def linear_regression_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the linear model on the training and test sets. Writes ``linear_metrics``."""
    dataset = read_dataset(spark, data_dir)
    metrics = regression_metrics(
        linear.predict(linear.fit(dataset), dataset.rows), ["split"]
    )
    return report(metrics, f"{resolve_run_dir(spark, output_dir)}/linear_metrics")


def regression_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return significance and multicollinearity diagnostics for the linear model's terms.

    Writes the result to ``term_diagnostics`` and each training video's influence to ``influence``.
    """
    output_dir = resolve_run_dir(spark, output_dir)
    diagnostics = compute_diagnostics(read_dataset(spark, data_dir).train)
    terms, _ = run_concurrently(
        spark,
        lambda: report(diagnostics.terms, f"{output_dir}/term_diagnostics"),
        lambda: publish(diagnostics.influence, f"{output_dir}/influence"),
    )
    return terms


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the linear model and return the metrics per fold."""
    return selection.cross_validate(read_dataset(spark, data_dir).rows)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the base feature set with its drop-one, pre-publication and added-rate variants."""
    return selection.compare_sets(read_dataset(spark, data_dir).rows)


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use forward selection to find the model table columns that best explain views."""
    feature_model, model_df = read_model_table(spark, data_dir)
    candidates = [
        *PREDICTORS,
        *feature_model.tag_columns,
        *feature_model.keyword_columns,
    ]
    return selection.forward_selection(feature_model.widen(model_df), candidates)


def robust_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit views by least absolute error and return coefficients describing the typical video."""
    rows = []
    if robust_fit := least_absolute_error(read_dataset(spark, data_dir).train):
        model, mae = robust_fit
        terms = [
            (linear.INTERCEPT, model.intercept),
            *zip(model.predictors, model.coefficients),
        ]
        rows = [(*term, mae, model.train_rows) for term in terms]
    schema = "term string, coefficient double, train_mae double, train_rows bigint"
    return create_small_frame(spark, rows, schema)


def full_vocabulary_title_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of every hashtag and title term on log views, regardless of frequency."""
    train_df = read_clean_videos(spark, data_dir).filter(bucket() >= TEST_BUCKETS)
    return fit_title_weights(train_df, read_stop_words(spark, data_dir))


def title_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit topics on the cleaned titles and return each topic's top words, views and sentiment.

    Writes each video's dominant topic to ``video_topics``.
    """
    topics = fit_title_topics(
        read_clean_videos(spark, data_dir), read_stop_words(spark, data_dir)
    )
    published_df = publish(
        topics.videos, f"{resolve_run_dir(spark, output_dir)}/video_topics"
    )
    return compare_topics(topics._replace(videos=published_df))


def engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos into three engagement segments by like and comment rate."""
    return cluster_by_engagement(read_clean_videos(spark, data_dir))


def forest_predict_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict views for every cleaned video with a random forest.

    Writes ``forest_model``, ``forest_predictions`` and ``forest_metrics``.
    """
    output_dir = resolve_run_dir(spark, output_dir)
    dataset = read_dataset(spark, data_dir)
    model = forest.fit(dataset)
    if model:
        model.save(spark, f"{output_dir}/forest_model")
    scored_df = forest.predict(model, dataset.rows).select(
        "video_id", "split", LABEL, "prediction"
    )
    predictions = publish(scored_df, f"{output_dir}/forest_predictions")
    report(regression_metrics(predictions, ["split"]), f"{output_dir}/forest_metrics")
    return predictions


def forest_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the predictors by random forest feature importance. Writes ``importances``."""
    ranking = forest.importances(spark, forest.fit(read_dataset(spark, data_dir)))
    return report(ranking, f"{resolve_run_dir(spark, output_dir)}/importances")


def tune_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cross-validation error per depth and tree count, and the best model's test metrics.

    Only the ``selected`` forest is scored on the test set, so test data cannot affect selection.
    Writes that model to ``forest_model`` and the result to ``forest_tuning``.
    """
    output_dir = resolve_run_dir(spark, output_dir)
    dataset = read_dataset(spark, data_dir)
    best_model, candidates = forest.tune_hyperparameters(dataset)
    if best_model:
        best_model.save(spark, f"{output_dir}/forest_model")
    test_metrics = regression_metrics(
        forest.predict(best_model, dataset.test), []
    ).first()
    metric_columns = {
        f"test_{name}": when(col("selected"), test_metrics[name]).cast("double")
        for name in ("r2", "rmse", "mae")
    }
    return report(candidates.withColumns(metric_columns), f"{output_dir}/forest_tuning")


def forest_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's partial dependence on each predictor over all cleaned videos."""
    dataset = read_dataset(spark, data_dir)
    return forest.partial_dependence(forest.fit(dataset), dataset.rows)


def compare_view_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression metrics per split for the linear, robust and random forest models."""
    dataset = read_dataset(spark, data_dir)
    linear_model, robust_fit, forest_model = run_concurrently(
        spark,
        lambda: linear.fit(dataset),
        lambda: least_absolute_error(dataset.train),
        lambda: forest.fit(dataset),
    )
    predictions = {
        "least_squares": linear.predict(linear_model, dataset.rows),
        "least_absolute_error": linear.predict(
            robust_fit and robust_fit.model, dataset.rows
        ),
        "random_forest": forest.predict(forest_model, dataset.rows),
    }
    scored_dfs = [df.withColumn("model", lit(name)) for name, df in predictions.items()]
    return regression_metrics(
        reduce(DataFrame.unionByName, scored_dfs), ["model", "split"]
    )
