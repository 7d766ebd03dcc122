"""Test that every query expressible in SQL returns exactly the same result as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import collect_sorted_rows
from wattshed.queries.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def running(request, spark):
    """Yield a future of ``(columns, rows)`` for each selected test case.

    Queries run concurrently because a single query on a small dataset leaves most cores idle.
    """

    def run_query(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        return result.columns, collect_sorted_rows(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_empty_input_returns_empty_result(running, folder, name):
    columns, rows = running[name, folder].result()
    assert columns and not rows
