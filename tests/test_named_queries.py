"""Check each named query against its reference SQL, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from epiloom.queries.catalog import QUERIES
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    session_settings,
    get_reference_sql,
)

CASES = {
    "the sample tables": ("sample_dir", {}),
    "odd rows with hot keys split": ("awkward_dir", LARGE_INPUT_SETTINGS),
    "empty tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark) -> dict[str, Future]:
    """Return a comparison future per selected query. Queries run concurrently, as each leaves most cores idle."""
    fixture_name, settings = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def assert_matches_reference(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    with session_settings(spark, settings), ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(assert_matches_reference, name) for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
