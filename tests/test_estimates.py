"""Test that approximate queries stay within their documented error bounds."""

from itertools import product

import numpy as np
import pytest

from reelscope import plain_sql
from reelscope.analysis import bootstrap, queries, sketches
from reelscope.features.derived import read_stop_words
from reelscope.operators.small import create_small_frame
from tests.compare import rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    variable_values = run_sql(
        data_dir, plain_sql.load_statement("variable_values")
    ).to_pandas()
    actual = rows(queries.approx_core_quantiles(spark, data_dir))
    assert len(actual) == 35
    for variable, percentile, n, estimate in actual:
        values = variable_values.x[variable_values.variable == variable].to_numpy()
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = """
        SELECT grain, if(grain = 'all', min(day), start), count(*), count(DISTINCT video_id),
               count(DISTINCT (video_id, comment)) FILTER (comment IS NOT NULL)
        FROM (SELECT *, fetched_at::DATE AS day, unnest(['day', 'week', 'all']) AS grain,
                     unnest([day, date_trunc('week', day)::DATE, NULL]) AS start
              FROM comments_raw)
        GROUP BY grain, start ORDER BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]
    actual = rows(queries.approx_distinct_videos(spark, data_dir))
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def assert_frequency_estimates(actual, counts, inverse_support):
    total = sum(counts.values())
    estimates = {term: estimate for term, estimate, _ in actual}
    assert {row[2] for row in actual} == {total}
    assert estimates.keys() >= {
        term for term, count in counts.items() if count >= total / inverse_support
    }
    for term, estimate in estimates.items():
        assert (
            abs(estimate - counts[term]) <= total / inverse_support / 2 <= counts[term]
        )


def test_frequent_comment_terms(spark, data_dir):
    statement = f"""
        WITH videos_raw AS (
            SELECT comment_seq AS video_seq, comment AS title, '' AS publish_time,
                   1 AS views, 1 AS likes, 1 AS comments_count FROM comments_raw)
        SELECT term, count(*) AS uses
        FROM (SELECT unnest(terms) AS term FROM ({plain_sql.load_statement("title_text_features")}))
        GROUP BY term"""
    counts = dict(zip(*run_sql(data_dir, statement).to_pydict().values()))
    assert_frequency_estimates(
        rows(queries.approx_frequent_comment_terms(spark, data_dir)), counts, 1000
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark, awkward_dir):
    counts = {f"rare{i}": 1 for i in range(17_000)}
    counts |= {"above": 1501, "at": 1000, "below": 499}
    words = np.random.default_rng(6).permutation(
        np.repeat(list(counts), list(counts.values()))
    )
    comments = create_small_frame(
        spark, zip(words.tolist()), "comment string"
    ).repartition(7)
    actual = sketches.estimate_frequent_terms(
        comments, read_stop_words(spark, awkward_dir), one_in=20
    )
    assert_frequency_estimates(rows(actual), counts, 20)


def compute_bootstrap_correlations(x, y, resample_indices):
    x, y = x[resample_indices], y[resample_indices]
    has_variance = (np.ptp(x, axis=1) > 0) & (np.ptp(y, axis=1) > 0)
    x, y = (
        samples[has_variance] - samples[has_variance].mean(axis=1, keepdims=True)
        for samples in (x, y)
    )
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def assert_confidence_interval(row, correlations):
    lower_min, lower_max, upper_min, upper_max = np.quantile(
        correlations, [0.003, 0.07, 0.93, 0.997]
    )
    assert lower_min - 1e-9 <= row.lower_bound <= lower_max + 1e-9
    assert upper_min - 1e-9 <= row.upper_bound <= upper_max + 1e-9


@pytest.mark.parametrize("block_rows", [400, bootstrap.BLOCK_ROWS])
def test_bootstrap_matches_full_dataset_resampling(
    spark, sample_dir, monkeypatch, block_rows
):
    monkeypatch.setattr(bootstrap, "BLOCK_ROWS", block_rows)
    table = run_sql(
        sample_dir, plain_sql.load_statement("train_test_split")
    ).to_pandas()
    resample_indices = np.random.default_rng(7).integers(
        len(table), size=(5000, len(table))
    )
    actual = queries.bootstrap_view_correlations(spark, sample_dir).collect()
    assert len(actual) == 5
    for row in actual:
        x = table[row.feature].to_numpy(float)
        y = table.views.to_numpy(float)
        assert row.pearson_r == pytest.approx(np.corrcoef(x, y)[0, 1])
        assert_confidence_interval(
            row, compute_bootstrap_correlations(x, y, resample_indices)
        )


def test_bootstrap_excludes_constant_resamples(spark):
    x = np.array([1.0, 1, 2, 5])
    y = np.array([3.0, 1, 2, 4e9])
    input_rows = zip(range(4), x.tolist(), [0.1] * 4, y.tolist())
    df = create_small_frame(
        spark, input_rows, "id int, x double, flat double, y double"
    )
    actual = bootstrap.bootstrap_correlation_intervals(df, "id", ["flat", "x"], "y")
    constant, varying = actual.orderBy("feature").collect()
    assert tuple(constant) == ("flat", 4, None, None, None)
    all_resamples = np.array(list(product(range(4), repeat=4)))
    assert_confidence_interval(
        varying, compute_bootstrap_correlations(x, y, all_resamples)
    )


def test_bootstrap_resamples_across_blocks(spark, monkeypatch):
    """With one row per block, resampling only within blocks would make all resamples identical."""
    monkeypatch.setattr(bootstrap, "BLOCK_ROWS", 1)
    x = np.array([1.0, 4, 2, 5, 9])
    y = np.array([3.0, 1, 2, 8, 6])
    df = create_small_frame(
        spark, zip(range(5), x.tolist(), y.tolist()), "id int, x double, y double"
    )
    actual = bootstrap.bootstrap_correlation_intervals(df, "id", ["x"], "y").first()
    all_resamples = np.array(list(product(range(5), repeat=5)))
    assert_confidence_interval(
        actual, compute_bootstrap_correlations(x, y, all_resamples)
    )
