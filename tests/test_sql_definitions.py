"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from branchwise import catalog
from branchwise.definitions import list_definition_names, load_sql_definition
from tests.compare import assert_same_table, get_physical_plan, run_sql
from tests.conditions import like_large_data

QUERIES = {
    name: query
    for name, query in catalog.discover_queries().items()
    if name in list_definition_names()
}
UNSCALABLE_OPERATORS = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|CollectLimit"
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data(request):
    return request.param


@pytest.fixture(scope="module")
def folder(request, data):
    return request.getfixturevalue(f"{data}_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark, data, folder):
    """Return a future with the result and physical plan of each selected query, keyed by name.

    Queries run concurrently because planning dominates the runtime.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    query_names = [case["name"] for case in cases if case["data"] == data]
    with like_large_data(spark) if data == "odd" else nullcontext(), ThreadPoolExecutor(
        4
    ) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(outcomes, data, folder, name):
    result_table, plan = outcomes[name].result()
    assert not re.search(UNSCALABLE_OPERATORS, plan)
    assert (
        result_table.num_rows or data == "empty"
    ), "the data does not exercise this query"
    if (name, data) == ("rmas_by_every_year", "empty"):
        # Empty input has no years to pivot on, and SQL cannot express a pivot with no columns.
        assert result_table.to_pydict() == {"sales_location_name": []}
    else:
        assert_same_table(result_table, run_sql(load_sql_definition(name), folder))
