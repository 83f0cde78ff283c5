"""Tests for every built-in query on the sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.brute_force import ExpectedResults
from tests.result_checks import QUERIES, assert_matches_expected


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request):
    """Yield a dataset's expected results and a future for each selected query.

    The queries run concurrently because planning dominates their runtime on small inputs.
    """
    folder = request.getfixturevalue(f"{request.param}_folder")
    spark = request.getfixturevalue(
        "large_spark" if request.param == "odd" else "spark"
    )

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.dtypes, [tuple(row) for row in result_df.collect()]

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    query_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    yield ExpectedResults(folder), {
        name: pool.submit(run_query, name) for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(runs, name):
    expected, futures = runs
    assert_matches_expected(name, expected, *futures[name].result())
