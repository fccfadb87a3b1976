"""Test the catalog queries against their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelscope import plain_sql
from reelscope.catalog import all_queries
from tests.compare import assert_same_table, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
FIXED_ROW_COUNTS = {
    "forest_feature_importance": 5,
    "bootstrap_view_correlations": 5,
    "compare_feature_sets": 8,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' queries, run concurrently as the jobs are small."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), plain_sql.load_statement(name))
    assert len(expected) > 0 or folder == "empty_dir"
    assert_same_table(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_models_and_estimates_accept_empty_tables(results, name, folder):
    assert len(results[name, folder].result()) == FIXED_ROW_COUNTS.get(name, 0)
