"""Validate models using dense NumPy solutions, exhaustive search and held-out accuracy."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from reelscope import plain_sql
from reelscope.features.derived import read_stop_words
from reelscope.features.model_table import read_model_table
from reelscope.models import forest, linear, queries
from reelscope.models.clusters import cluster_by_engagement
from reelscope.models.dataset import PREDICTORS, Dataset, read_dataset
from reelscope.models.diagnostics import compute_diagnostics
from reelscope.models.robust import least_absolute_error
from reelscope.models.selection import FEATURE_SETS
from reelscope.models.topics import compare_topics, fit_title_topics
from reelscope.operators.small import create_small_frame
from reelscope.plans.queries import predict_new_videos
from tests.compare import rows, run_sql

PREDICTORS = list(PREDICTORS)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(data_dir):
    """Return the cleaned videos with their features, split and fold, computed without Spark."""
    statement = f"""
        SELECT * EXCLUDE (published_at), ('0x' || md5(video_id)[:8])::BIGINT % 100 // 20 AS fold,
               if(fold = 0, 'test', 'train') AS split
        FROM ({plain_sql.load_statement("clean_features")})"""
    return run_sql(data_dir, statement).to_pandas()


def build_design_matrix(pdf, predictors=PREDICTORS):
    return np.column_stack([np.ones(len(pdf)), pdf[list(predictors)].to_numpy(float)])


def fit_least_squares(pdf, predictors=PREDICTORS):
    x = build_design_matrix(pdf, predictors)
    scale = np.maximum(np.abs(x).max(axis=0), 1e-300)
    return np.linalg.lstsq(x / scale, pdf.views.to_numpy(float))[0] / scale


def compute_regression_metrics(pdf, weights, predictors=PREDICTORS):
    residuals = (
        pdf.views.to_numpy(float) - build_design_matrix(pdf, predictors) @ weights
    )
    mse = np.mean(residuals**2)
    return 1 - mse / pdf.views.var(ddof=0), mse**0.5, np.mean(np.abs(residuals))


def create_training_set(spark, y, x):
    """Build a synthetic training dataset from labels y and feature matrix x."""
    numeric_fields = ", ".join(f"{name} double" for name in ["views", *PREDICTORS])
    schema = f"video_id string, split string, {numeric_fields}"
    values = np.column_stack([y, x]).astype(float).tolist()
    records = [(str(i), "train", *row) for i, row in enumerate(values)]
    return Dataset(create_small_frame(spark, records, schema).repartition(3), [])


def test_least_squares_fit_and_outputs_match_numpy(
    spark, data_dir, table, tmp_path, written
):
    train = table[table.split == "train"]
    weights = fit_least_squares(train)
    actual = queries.linear_regression_fit(spark, data_dir, str(tmp_path)).toPandas()
    actual = actual.set_index("term").loc[["intercept", *PREDICTORS]]
    assert actual.coefficient.to_numpy() == pytest.approx(weights, rel=1e-7)
    standardized = weights[1:] * train[PREDICTORS].std() / train.views.std()
    assert actual.standardized[1:].to_numpy() == pytest.approx(
        standardized.to_numpy(), rel=1e-7
    )
    assert set(actual.train_rows) == {len(train)}
    assert (
        linear.load(spark, f"{tmp_path}/linear_model").intercept
        == actual.coefficient.iloc[0]
    )
    test = table[table.split == "test"]
    predictions = dict(rows(written("test_predictions"), "video_id", "prediction"))
    assert predictions == pytest.approx(
        dict(zip(test.video_id, build_design_matrix(test) @ weights))
    )

    metrics = rows(queries.linear_regression_metrics(spark, data_dir))
    for (split, split_pdf), row in zip(table.groupby("split"), metrics, strict=True):
        assert row[:2] == (split, len(split_pdf))
        assert row[2:] == pytest.approx(
            compute_regression_metrics(split_pdf, weights), rel=1e-7
        )


def test_metrics_match_mllib(spark, sample_dir):
    dataset = read_dataset(spark, sample_dir)
    predictions_df = linear.predict(linear.fit(dataset), dataset.test)
    r2 = RegressionEvaluator(labelCol="views", metricName="r2").evaluate(predictions_df)
    metrics = queries.compare_view_models(spark, sample_dir).toPandas()
    metrics = metrics.set_index(["split", "model"])
    assert metrics.r2["test", "least_squares"] == pytest.approx(r2)
    assert (
        metrics.mae["train", "least_absolute_error"]
        < metrics.mae["train", "least_squares"]
    )
    assert (
        metrics.rmse["train", "least_absolute_error"]
        > metrics.rmse["train", "least_squares"]
    )
    assert metrics.r2["train", "random_forest"] > 0


def test_constant_and_collinear_predictors_have_zero_coefficients(spark):
    a, b, c = np.random.default_rng(1).lognormal(5, 3, (3, 200)).round()
    x = np.column_stack([a, np.full(200, 0.1), b, 3 * a - b + 7, c])
    model = linear.fit(create_training_set(spark, 5 + 20 * a + 2 * c, x))
    assert model.coefficients == pytest.approx([20, 0, 0, 0, 2], abs=1e-8)
    assert (model.coefficients[1], model.coefficients[3]) == (0, 0)
    assert model.intercept == pytest.approx(5)


def test_fewer_rows_than_predictors(spark):
    x = np.random.default_rng(2).random((3, 5))
    assert linear.fit(create_training_set(spark, [1, 5, 2], x)).coefficients[2:] == [
        0,
        0,
        0,
    ]
    model = linear.fit(create_training_set(spark, [4, 4, 4], x))
    assert (model.intercept, model.coefficients, model.standardized) == (
        4,
        [0] * 5,
        [None] * 5,
    )


def test_cross_validation_matches_numpy(spark, data_dir, table):
    actual = rows(queries.cross_validate_linear(spark, data_dir))
    for (fold, validation), row in zip(table.groupby("fold"), actual, strict=True):
        train = table[table.fold != fold]
        expected = (
            fold,
            len(train),
            len(validation),
            *compute_regression_metrics(validation, fit_least_squares(train)),
        )
        assert row == pytest.approx(expected, rel=1e-7)


def test_feature_set_scores_match_numpy(spark, data_dir, table):
    train = table[table.split == "train"]
    test = table[table.split == "test"]
    actual = rows(queries.compare_feature_sets(spark, data_dir))
    assert len(actual) == 8
    for name, *scores in actual:
        predictors = FEATURE_SETS[name]
        expected = [
            compute_regression_metrics(
                pdf, fit_least_squares(train, predictors), predictors
            )[0]
            for pdf in (train, test)
        ]
        assert scores == pytest.approx(expected, rel=1e-7, abs=1e-10)


def test_forward_selection_matches_refitting_every_candidate(spark, data_dir):
    fitted, narrow_df = read_model_table(spark, data_dir)
    wide_pdf = fitted.widen(narrow_df).toPandas()
    remaining = sorted([*PREDICTORS, *fitted.tag_columns, *fitted.keyword_columns])
    selected, r2_history = [], [0.0]
    while remaining:
        r2 = {
            c: compute_regression_metrics(
                wide_pdf, fit_least_squares(wide_pdf, [*selected, c]), [*selected, c]
            )[0]
            for c in remaining
        }
        if max(r2.values()) - r2_history[-1] <= 1e-6:
            break
        selected.append(next(c for c in remaining if r2[c] >= max(r2.values()) - 1e-10))
        r2_history.append(r2[selected[-1]])
        remaining.remove(selected[-1])
    _, names, scores = zip(*rows(queries.forward_feature_selection(spark, data_dir)))
    assert list(names) == selected
    assert scores == pytest.approx(r2_history[1:], abs=1e-9)


def test_new_video_predictions_use_model_trained_on_archive(spark, data_dir, table):
    statement = f"""
        WITH videos AS ({plain_sql.load_statement("resume_stopped_run")})
        SELECT * EXCLUDE (published_at) FROM ({plain_sql.load_statement("row_features")})
        ORDER BY video_id"""
    new_videos = run_sql(data_dir, statement).to_pandas()
    period_encoding = dict(zip(table.time_period, table.time_period_enc))
    new_videos["time_period_enc"] = new_videos.time_period.map(period_encoding)
    ids, _, predictions = zip(*rows(predict_new_videos(spark, data_dir)))
    assert list(ids) == list(new_videos.video_id)
    assert predictions == pytest.approx(
        build_design_matrix(new_videos)
        @ fit_least_squares(table[table.split == "train"])
    )


@pytest.mark.parametrize("seed", range(3))
def test_least_absolute_error_is_near_exhaustive_search_optimum(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.lognormal(5, 3, (30, 2)).round(), np.ones((30, 3))])
    y = (30 * x[:, 0] * rng.lognormal(0, 1, 30)).round()
    design_matrix = np.column_stack([np.ones(30), x])
    candidates = [
        np.linalg.lstsq(design_matrix[list(idx), :3], y[list(idx)])[0]
        for idx in combinations(range(30), 3)
    ]
    min_mae = min(
        np.abs(y - design_matrix[:, :3] @ weights).mean() for weights in candidates
    )
    model, mae = least_absolute_error(create_training_set(spark, y, x).train)
    assert mae == pytest.approx(
        np.abs(y - design_matrix @ [model.intercept, *model.coefficients]).mean()
    )
    assert mae <= 1.01 * min_mae


@pytest.mark.parametrize("count", [1, 2, 4, 6, 5000])
def test_least_absolute_error_is_near_zero_for_perfect_fit(spark, count):
    x = np.random.default_rng(count).lognormal(3, 3, (count, 5)).round()
    y = 5 + 20 * x[:, 0]
    assert (
        least_absolute_error(create_training_set(spark, y, x).train).train_mae
        < 1e-9 * y.mean()
    )


def test_least_absolute_error_stops_at_floating_point_noise(spark):
    x = [
        [1.1e8, 9e6, 0.1, 1, 2],
        [240, 17, -0.3, 0, 1],
        [31, 2, 0.7, 3, 1],
        [9, 1, 0, 2, 3],
    ]
    fit = least_absolute_error(
        create_training_set(spark, [3.8e9, 8100, 950, 402], x).train
    )
    assert fit.train_mae < 0.01


def test_least_absolute_error_matches_irls_reference(spark, data_dir, table):
    train = table[table.split == "train"]
    x = build_design_matrix(train)
    y = train.views.to_numpy(float)
    coefficients = fit_least_squares(train)
    for _ in range(2000):
        sqrt_weights = np.maximum(np.abs(y - x @ coefficients), 1e-3) ** -0.5
        coefficients = np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights)[0]
    actual = queries.robust_regression_fit(spark, data_dir).toPandas()
    assert actual.train_mae[0] == pytest.approx(
        compute_regression_metrics(train, actual.coefficient.to_numpy())[2]
    )
    assert (
        actual.train_mae[0]
        <= 1.005 * compute_regression_metrics(train, coefficients)[2]
    )


def test_title_model_is_near_exact_ridge_solution(spark, data_dir, table):
    train = table[table.split == "train"]
    stop_words = set(run_sql(data_dir, "FROM stop_words")["word"].to_pylist())
    feature_counts = [
        Counter(
            [("tag", tag) for tag in set(tags)] + [("term", word) for word in words]
        )
        for tags, words in zip(train.tags, train.words)
    ]
    features = sorted(
        {
            f
            for row in feature_counts
            for f in row
            if f[0] == "tag" or f[1] not in stop_words
        }
    )
    x = np.array(
        [[row[feature] for feature in features] for row in feature_counts], float
    )
    y = np.log(train.views.to_numpy(float))
    n = len(train)
    centred = x - x.mean(axis=0)
    exact_weights = centred.T @ np.linalg.solve(
        centred @ centred.T + 0.01 * n * np.eye(n), y - y.mean()
    )

    def ridge_loss(intercept, weights):
        return np.mean((y - intercept - x @ weights) ** 2) + 0.01 * weights @ weights

    intercept_row, *feature_rows = rows(
        queries.full_vocabulary_title_model(spark, data_dir)
    )
    assert intercept_row[:3] == ("intercept", "", n)
    assert [row[:3] for row in feature_rows] == [
        (*f, k) for f, k in zip(features, (x > 0).sum(axis=0))
    ]
    actual_loss = ridge_loss(
        intercept_row[3], np.array([row[3] for row in feature_rows])
    )
    assert actual_loss <= 1.001 * ridge_loss(
        y.mean() - x.mean(axis=0) @ exact_weights, exact_weights
    )


def assert_clusters_converged(df, num_clusters):
    actual = df.toPandas()
    points = actual[["like_level", "comment_level"]]
    centroids = actual.groupby("cluster_no")[["centre_like", "centre_comment"]].first()
    assert list(centroids.index) == list(range(num_clusters))
    assert centroids.to_numpy().tolist() == sorted(centroids.to_numpy().tolist())
    assert (
        np.abs(points.groupby(actual.cluster_no).mean() - centroids.to_numpy())
        .max()
        .max()
        <= 0.01
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert distances[actual.index, actual.cluster_no] == pytest.approx(
        distances.min(axis=1)
    )


def test_engagement_clusters_converge(spark, data_dir):
    assert_clusters_converged(queries.engagement_clusters(spark, data_dir), 3)


@pytest.mark.parametrize("likes", [[5], [5, 5, 9], [5] * 5000 + [6, 7]])
def test_up_to_k_distinct_points_get_one_cluster_each(spark, likes):
    schema = "video_id string, views bigint, likes bigint, comments_count bigint"
    videos_df = create_small_frame(
        spark, [(str(i), 100, n, 1) for i, n in enumerate(likes)], schema
    )
    assert_clusters_converged(cluster_by_engagement(videos_df), len(set(likes)))


def test_forest_ranks_held_out_videos_and_can_be_reloaded(spark, sample_dir, tmp_path):
    predictions_df = queries.forest_predict_views(spark, sample_dir, str(tmp_path))
    actual = predictions_df.toPandas()
    train = actual[actual.split == "train"]
    test = actual[actual.split == "test"]
    assert actual.prediction.between(train.views.min(), train.views.max()).all()
    assert test.prediction.rank().corr(test.views.rank()) > 0.8
    assert np.mean((train.views - train.prediction) ** 2) < train.views.var(ddof=0)
    loaded_model = forest.ForestModel.load(spark, f"{tmp_path}/forest_model")
    rescored_df = forest.predict(loaded_model, read_dataset(spark, sample_dir).rows)
    assert rows(rescored_df, "video_id", "prediction") == rows(
        predictions_df, "video_id", "prediction"
    )


def test_forest_recovers_synthetic_signal(spark):
    x = np.column_stack([np.random.default_rng(5).random((1000, 4)), np.ones(1000)])
    dataset = create_training_set(spark, 5 + 20 * x[:, 0], x)
    model = forest.fit(dataset, depth=4)
    importances = forest.importances(spark, model).toPandas().set_index("feature")
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.importance["likes"] > 0.9
    assert (
        importances.importance_rank["likes"],
        importances.importance["tag_num"],
    ) == (1, 0)

    curves = forest.partial_dependence(model, dataset.rows).toPandas()
    assert set(curves.video_count) == {1000}
    likes_curve = curves[curves.feature == "likes"]
    assert likes_curve.mean_prediction.to_numpy() == pytest.approx(
        5 + 20 * likes_curve.grid_value, abs=2
    )
    assert curves[
        curves.feature != "likes"
    ].mean_prediction.to_numpy() == pytest.approx(15, abs=1)


def test_forest_is_independent_of_partitioning_and_test_labels(spark, tiny_dir):
    dataset = read_dataset(spark, tiny_dir)
    modified_df = dataset.train.union(
        dataset.test.withColumn("views", dataset.test.views * 9)
    ).repartition(7)
    first, second = (
        forest.fit(ds, depth=4)
        for ds in (dataset, Dataset(modified_df, dataset.periods))
    )
    assert rows(forest.predict(first, dataset.rows)) == rows(
        forest.predict(second, dataset.rows)
    )


def test_forest_fits_single_row(spark):
    dataset = create_training_set(spark, [7], np.ones((1, 5)))
    model = forest.fit(dataset)
    assert forest.predict(model, dataset.rows).first().prediction == 7
    assert rows(forest.importances(spark, model), "importance") == [(0.0,)] * 5


def test_tuning_saves_model_with_lowest_cv_rmse(spark, sample_dir, tmp_path):
    candidates = queries.tune_forest(spark, sample_dir, str(tmp_path)).collect()
    (best,) = [row for row in candidates if row.selected]
    assert best.cv_rmse == min(row.cv_rmse for row in candidates)
    loaded_model = forest.ForestModel.load(spark, f"{tmp_path}/forest_model")
    assert (loaded_model.trees.getMaxDepth(), loaded_model.trees.getNumTrees) == (
        best.max_depth,
        best.num_trees,
    )
    predictions_df = forest.predict(loaded_model, read_dataset(spark, sample_dir).test)
    assert best.test_rmse == pytest.approx(
        RegressionEvaluator(labelCol="views").evaluate(predictions_df)
    )


def test_forest_is_independent_of_parallelism(spark, sample_dir, monkeypatch):
    dataset = read_dataset(spark, sample_dir)

    def compute_importances(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = forest.fit(
            Dataset(dataset.rows.repartition(parallelism), []), trees=3, depth=4
        )
        return rows(forest.importances(spark, model))

    assert compute_importances(1) == compute_importances(5)


def test_importances_are_normalized_ranked_and_reflect_strongest_predictor(
    spark, sample_dir
):
    pdf = run_sql(sample_dir, plain_sql.load_statement("train_test_split")).to_pandas()
    train = pdf[pdf.split == "train"]
    actual = (
        queries.forest_feature_importance(spark, sample_dir)
        .toPandas()
        .set_index("feature")
    )
    assert actual.importance.min() >= 0 and actual.importance.sum() == pytest.approx(1)
    assert list(actual.sort_values("importance").importance_rank) == [5, 4, 3, 2, 1]
    assert set(actual.train_rows) == {len(train)}
    assert (
        actual.importance[
            train[PREDICTORS].rank().corrwith(train.views.rank()).idxmax()
        ]
        >= 0.15
    )


def test_forest_reports_are_consistent_with_predictions(
    spark, tiny_dir, tmp_path, written
):
    predictions = queries.forest_predict_views(
        spark, tiny_dir, str(tmp_path)
    ).toPandas()
    mae_by_split = (
        (predictions.views - predictions.prediction)
        .abs()
        .groupby(predictions.split)
        .mean()
    )
    assert dict(rows(written("forest_metrics"), "split", "mae")) == pytest.approx(
        dict(mae_by_split)
    )
    curves = queries.forest_partial_dependence(spark, tiny_dir).toPandas()
    assert set(curves.feature) == set(PREDICTORS) and set(curves.video_count) == {
        len(predictions)
    }
    likes_curve = curves[curves.feature == "likes"].mean_prediction
    assert likes_curve.iloc[-1] > likes_curve.iloc[0]


def compute_student_t_p_value(t_value, dof):
    """Return the two-sided p-value by numerical integration, with t = sqrt(dof) * tan(angle)."""

    def integrate_from(start_angle):
        angles = np.linspace(start_angle, np.pi / 2, 200_001)
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return integrate_from(np.arctan(abs(t_value) / dof**0.5)) / integrate_from(0)


def test_diagnostics_match_matrix_formulas(spark, data_dir, table, tmp_path, written):
    train = table[table.split == "train"].sort_values("video_id")
    x = build_design_matrix(train)
    weights = fit_least_squares(train)
    scale, dof = np.abs(x).max(axis=0), len(train) - 6
    x_pinv = np.linalg.pinv(x / scale) / scale[:, None]
    residuals = train.views.values - x @ weights
    variance = residuals @ residuals / dof
    std_errors = np.sqrt(variance * (x_pinv**2).sum(axis=1))
    expected = {
        "std_error": std_errors,
        "robust_std_error": np.sqrt(x_pinv**2 @ residuals**2 * len(train) / dof),
        "t_value": weights / std_errors,
        "p_value": [
            max(compute_student_t_p_value(t, dof), 1e-12) for t in weights / std_errors
        ],
        "vif": [np.nan, *np.diag(np.linalg.inv(train[PREDICTORS].corr()))],
    }
    actual = queries.regression_diagnostics(spark, data_dir, str(tmp_path)).toPandas()
    actual = actual.set_index("term").loc[["intercept", *PREDICTORS]]
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, rtol=1e-5, err_msg=name)

    influence = written("influence").toPandas().sort_values("video_id")
    leverage = (x * x_pinv.T).sum(axis=1)
    cooks_distances = residuals**2 * leverage / (6 * variance * (1 - leverage) ** 2)
    np.testing.assert_allclose(influence.leverage, leverage, rtol=1e-6)
    np.testing.assert_allclose(influence.cooks_distance, cooks_distances, rtol=1e-5)


def test_diagnostics_handle_perfect_fit_with_collinear_predictor(spark):
    x = np.random.default_rng(3).normal(size=(30, 5))
    x[:, 1] = 2 * x[:, 0]
    diagnostics = compute_diagnostics(create_training_set(spark, x[:, 0] + 4, x).train)
    terms = {row.term: row for row in diagnostics.terms.collect()}
    assert terms["comments_count"][1:] == (0.0, None, None, None, None, None)
    assert terms["likes"].std_error is None and terms["likes"].vif >= 1


def test_topics_separate_titles_with_disjoint_vocabularies(spark, awkward_dir):
    rng = np.random.default_rng(5)
    vocabularies = [
        "#Food pasta sauce oven basil".split(),
        "#gym squat bench legs rep".split(),
    ]
    titles = [
        " the ".join(rng.choice(vocabularies[i % 2], 4, replace=False))
        for i in range(200)
    ]
    records = [
        (f"{i:03}", title, 10 + i % 2, 0.0) for i, title in enumerate([*titles, "rare"])
    ]
    schema = "video_id string, title string, views long, avg_sentiment double"
    videos_df = create_small_frame(spark, records, schema)
    topics = fit_title_topics(videos_df, read_stop_words(spark, awkward_dir), count=2)
    assignments = [topic for _, topic in rows(topics.videos, "video_id", "topic")]
    assert assignments == [assignments[0], 1 - assignments[0]] * 100 + [None]
    food_topic = compare_topics(topics).where(f"topic = {assignments[0]}").first()
    assert set(food_topic.top_words[:5]) == {word.lower() for word in vocabularies[0]}
    assert (food_topic.video_count, food_topic.median_views) == (100, 10)
