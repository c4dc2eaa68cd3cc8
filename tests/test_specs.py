"""Test that every query with a SQL specification returns the same result as that SQL.

Queries without one are only tested here on empty tables, where they must return no rows.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from auditframe.catalog import all_queries
from auditframe.specs import has_sql, sql_of
from tests.support import assert_matches_sql

QUERIES = all_queries()
CASES = [
    (dataset, name)
    for dataset in ("realistic", "messy", "empty")
    for name, query in QUERIES.items()
    if has_sql(query) or dataset == "empty"
]


def check(spark, folder: str, name: str) -> None:
    query = QUERIES[name]
    if has_sql(query):
        assert_matches_sql(query(spark, folder), sql_of(query), folder)
    else:
        assert query(spark, folder).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases on four threads, since one small query leaves most cores idle."""
    items = [item for item in request.session.items if "checks" in item.fixturenames]
    with ThreadPoolExecutor(4) as executor:
        yield {
            (dataset, name): executor.submit(
                check, spark, request.getfixturevalue(dataset), name
            )
            for dataset, name in (item.callspec.params["case"] for item in items)
        }
        executor.shutdown(cancel_futures=True)


def test_sql_comparison_fails_on_mismatch(spark, realistic):
    query = QUERIES["audit_summary"]
    with pytest.raises(AssertionError):
        assert_matches_sql(
            query(spark, realistic, period=201908), sql_of(query), realistic
        )
