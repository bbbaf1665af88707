"""Tests that each named query with a plain SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.comparison import assert_matches_sql
from tests.settings import large_input_paths
from touchtally.catalog import discover_queries
from touchtally.definitions import load_definition
from touchtally.operators import queries as reports
from touchtally.plans import queries as jobs

QUERIES = discover_queries(reports, jobs)

# On tables this small, running queries sequentially would leave most cores idle.
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    """Yield a comparison future for each selected query. The messy dataset uses the large-input code paths."""
    if request.param == "sample":
        data_dir = str(request.getfixturevalue("data_root") / "sf0.01")
    else:
        data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_definition(name), data_dir
        )

    settings = large_input_paths(spark) if request.param == "messy" else nullcontext()
    with settings, ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            name: pool.submit(compare_with_sql, name)
            for name in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
