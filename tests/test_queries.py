"""Tests that exact queries match their SQL or row-by-row reference implementations."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeway.plans import learning, sql
from gaugeway.plans.catalog import QUERIES
from tests.support.tables import assert_same_rows, collect_parsed_rows

EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if not name.startswith("approx_") and query.__module__ != learning.__name__
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently; one query on small tables leaves most cores idle."""

    def run_query(name, data_dir):
        return collect_parsed_rows(QUERIES[name](spark, data_dir))

    query_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data_dir"])
        for item in query_tests
    ]
    cases = [
        (name, request.getfixturevalue(fixture_name)) for name, fixture_name in cases
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other", [{"a": 1, "b": 2.00001}, {"a": 1, "b": None}, {"a": 1, "c": 2.0}]
)
def test_assert_same_rows_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 2.0}], [other])
