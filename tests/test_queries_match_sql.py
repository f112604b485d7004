"""Check that every query with reference SQL matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelake.queries.catalog import all_queries
from tests.support import assert_matches_sql, get_reference_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, handmade, scrambled, generated):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""

    def compare(name, tables):
        landing = {
            "handmade": handmade,
            "scrambled": scrambled,
            "generated": generated,
        }[tables]
        assert_matches_sql(
            WITH_SQL[name](spark, landing), get_reference_sql(WITH_SQL[name]), landing
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["handmade", "scrambled", "generated"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
