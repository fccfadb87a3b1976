"""Random forest regression of view counts, with feature importances and partial dependence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from reelscope.functions.aggregates import clip
from reelscope.models.dataset import (
    LABEL,
    PREDICTORS,
    Dataset,
    bucket,
    repartition_deterministically,
)
from reelscope.operators.small import create_small_frame
from reelscope.sources.versions import VersionedFolder, current_folders

NUM_TREES = 20
MAX_DEPTH = 8

_METADATA_SCHEMA = "train_rows bigint, low double, high double, periods array<string>"


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(PREDICTORS), outputCol="features").transform(
        df
    )


def _assemble_training_features(
    train: DataFrame, row_count: int, num_partitions: int | None = None
) -> DataFrame:
    return _assemble_features(
        repartition_deterministically(train, row_count, num_partitions)
    )


def _build_estimator(trees: int, depth: int, seed: int) -> RandomForestRegressor:
    """Build a random forest regressor configured for heavy-tailed view counts.

    With coarse bins, tiny leaves or small feature subsets, the trees would overfit by splitting on
    any irrelevant predictor that happens to isolate the viral videos.
    """
    return RandomForestRegressor(
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=depth,
        maxBins=256,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.8",
        seed=seed,
    )


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest with its training label range and period labels in encoded order."""

    trees: RandomForestRegressionModel
    train_rows: int
    low: float
    high: float
    periods: list[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its metadata as a single version."""
        metadata = [(self.train_rows, self.low, self.high, self.periods)]
        with VersionedFolder(spark, path).new_version() as folder:
            self.trees.save(f"{folder}/trees")
            create_small_frame(spark, metadata, _METADATA_SCHEMA).write.parquet(
                f"{folder}/facts"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        """Load the current version of a model written by ``save``."""
        (folder,) = current_folders(spark, path)
        metadata = (
            spark.read.schema(_METADATA_SCHEMA).parquet(f"{folder}/facts").first()
        )
        return cls(RandomForestRegressionModel.load(f"{folder}/trees"), *metadata)


def _compute_label_stats(train: DataFrame) -> tuple[int, float, float]:
    label = col(LABEL).cast("double")
    return train.agg(count("*"), F.min(label), F.max(label)).first()


def fit(
    dataset: Dataset,
    trees: int = NUM_TREES,
    depth: int = MAX_DEPTH,
    seed: int = 42,
    num_partitions: int | None = None,
) -> ForestModel | None:
    """Fit a random forest on the training split, or return ``None`` if the split is empty.

    The same rows, ``seed`` and ``num_partitions`` (see ``repartition_deterministically``) produce
    the same model on any number of cores.
    """
    row_count, label_min, label_max = _compute_label_stats(dataset.train)
    if row_count == 0:
        return None
    model = _build_estimator(trees, depth, seed).fit(
        _assemble_training_features(dataset.train, row_count, num_partitions)
    )
    return ForestModel(model, row_count, label_min, label_max, dataset.periods)


def predict(forest: ForestModel | None, df: DataFrame) -> DataFrame:
    """Add ``prediction``, clipped to the training label range. Return no rows without a model."""
    if forest is None:
        return df.withColumn("prediction", lit(None).cast("double")).limit(0)
    predictions = forest.trees.transform(_assemble_features(df)).drop("features")
    return predictions.withColumn(
        "prediction", clip(col("prediction"), forest.low, forest.high)
    )


def importances(spark: SparkSession, forest: ForestModel | None) -> DataFrame:
    """Rank predictors by feature importance (mean share of each tree's squared error reduction)."""
    scores = (
        forest.trees.featureImportances.toArray() if forest else [0.0] * len(PREDICTORS)
    )
    ranked = sorted(
        zip(PREDICTORS, map(float, scores)), key=lambda pair: (-pair[1], pair[0])
    )
    train_rows = forest.train_rows if forest else 0
    rows = [(*pair, rank, train_rows) for rank, pair in enumerate(ranked, start=1)]
    schema = "feature string, importance double, importance_rank int, train_rows bigint"
    return create_small_frame(spark, rows, schema)


def tune_hyperparameters(
    dataset: Dataset,
    depths: Sequence[int] = (4, 8),
    tree_counts: Sequence[int] = (10, 20),
    num_folds: int = 3,
    seed: int = 42,
) -> tuple[ForestModel | None, DataFrame]:
    """Cross-validate on the training split and return the best model and each candidate's RMSE.

    If any fold is empty, return ``None`` and an empty DataFrame.
    """
    spark = dataset.rows.sparkSession
    schema = "max_depth int, num_trees int, cv_rmse double, selected boolean"
    train = dataset.train.withColumn("fold", (bucket() % num_folds).cast("int"))
    if train.select("fold").distinct().count() < num_folds:
        return None, create_small_frame(spark, [], schema)
    row_count, label_min, label_max = _compute_label_stats(train)
    estimator = _build_estimator(NUM_TREES, MAX_DEPTH, seed)
    grid = (
        ParamGridBuilder()
        .addGrid(estimator.maxDepth, depths)
        .addGrid(estimator.numTrees, tree_counts)
        .build()
    )
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"),
        numFolds=num_folds,
        foldCol="fold",
        parallelism=len(grid),
    ).fit(_assemble_training_features(train, row_count))
    cv_rmse = list(map(float, cv_model.avgMetrics))
    best_index = cv_rmse.index(min(cv_rmse))
    candidates = [
        (
            params[estimator.maxDepth],
            params[estimator.numTrees],
            cv_rmse[i],
            i == best_index,
        )
        for i, params in enumerate(grid)
    ]
    forest = ForestModel(
        cv_model.bestModel, row_count, label_min, label_max, dataset.periods
    )
    return forest, create_small_frame(spark, candidates, schema)


def partial_dependence(
    forest: ForestModel | None, df: DataFrame, grid_size: int = 10
) -> DataFrame:
    """Compute the mean prediction over all rows with one predictor fixed at each of its quantiles."""
    probabilities = [(step + 0.5) / grid_size for step in range(grid_size)]
    quantiles = df.agg(
        *[percentile_approx(name, probabilities) for name in PREDICTORS]
    ).first()
    grid = [
        struct(lit(name), lit(float(value)))
        for name, values in zip(PREDICTORS, quantiles)
        for value in sorted(set(values or [0]))
    ]
    feature = col("feature")
    value = col("grid_value")
    exploded = df.select(
        *PREDICTORS, inline(array(*grid)).alias("feature", "grid_value")
    )
    exploded = exploded.withColumns(
        {name: when(feature == name, value).otherwise(col(name)) for name in PREDICTORS}
    )
    return (
        predict(forest, exploded)
        .groupBy(feature, value)
        .agg(
            count("*").alias("video_count"), avg("prediction").alias("mean_prediction")
        )
        .orderBy(feature, value)
    )
