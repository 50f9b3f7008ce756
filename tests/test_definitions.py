"""Test that every exact query matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from masterloom.queries import get_available_queries
from masterloom.queries.definitions import has_sql_definition
from tests.support import assert_matches_definition, physical_plan

QUERIES_WITH_DEFINITION = [
    name for name in get_available_queries() if has_sql_definition(name)
]

# Names of the Spark session and data directory fixtures for each scenario.
FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "awkward_at_scale": ("spark_at_scale", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def check(spark, data_dir, name):
    result = get_available_queries()[name](spark, data_dir)
    assert_matches_definition(result, data_dir, name)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "Python", "Pandas"):
        assert operator not in physical_plan(result)


@pytest.fixture(scope="module")
def checks(request):
    """Run the selected checks concurrently, since one small query leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["setting"], case["name"]): pool.submit(
            check,
            *map(request.getfixturevalue, FIXTURES_BY_SCENARIO[case["setting"]]),
            case["name"]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITION)
@pytest.mark.parametrize("setting", FIXTURES_BY_SCENARIO)
def test_query_matches_sql_definition(checks, setting, name):
    checks[setting, name].result()
