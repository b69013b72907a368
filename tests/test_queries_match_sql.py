"""Check that every exact query matches its reference SQL on every test dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from depotflow.queries.catalog import get_all_queries
from tests.compare import assert_matches_relation, connect, get_expected_result

QUERIES = get_all_queries()

# These queries return estimates, samples or error messages, so other test modules check their properties instead.
APPROXIMATE_QUERIES = {
    "approx_delay_quantiles",
    "approx_distinct_keys",
    "impute_uncounted_boardings",
    "late_arrival_classifier",
    "origin_destination_fit",
    "reconstruct_trips",
    "ride_check_sample",
    "ridership_forecast",
    "route_stop_order",
    "stop_demand_clusters",
    "unreadable_workbooks",
}


def compare(spark, data_dirs, tables, name):
    data_dir = data_dirs[tables]
    with connect(data_dir) as connection:
        return assert_matches_relation(
            QUERIES[name](spark, data_dir),
            get_expected_result(connection, data_dir, name),
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (c["name"], c["tables"]): pool.submit(compare, spark, data_dirs, **c)
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_queries_return_no_rows_for_empty_input(spark, data_dirs, name):
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == []
