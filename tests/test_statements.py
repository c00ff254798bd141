"""Test that each query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patentloom.catalog import queries
from patentloom.statements import list_statements, statement
from tests.comparison import assert_matches_sql

PACKAGE_BY_STATEMENT = {
    name: package
    for package in ("patentloom.plans", "patentloom.jobs")
    for name in list_statements(package)
}


@pytest.fixture(
    scope="module", params=["odd_dir", "crowded_dir", "empty_dir", "data_dir"]
)
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since each leaves most cores idle."""
    input_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    catalog = queries()

    def compare(name: str) -> None:
        assert_matches_sql(
            catalog[name](spark, input_dir),
            statement(PACKAGE_BY_STATEMENT[name], name),
            input_dir,
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PACKAGE_BY_STATEMENT)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
