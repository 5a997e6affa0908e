"""Check each catalog query that has a reference SQL implementation against that SQL."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.cross_check import assert_rows_match_sql
from tests.scale import planned_as_if_large
from tillbook import queries

SHARED_SQL = {
    "sql_monthly_brief": "monthly_payout_brief",
    "table_scan": "stored_ledger",
    "table_overwrite": "stored_ledger",
}
REFERENCE_SQL = {
    name: queries.duckdb_sql(SHARED_SQL.get(name, name))
    for name in queries.catalog()
    if name in SHARED_SQL or files(queries).joinpath("sql", f"{name}.sql").is_file()
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


def submit_selected_queries(request, spark, data_dir) -> dict[str, Future]:
    """Run the queries of the tests using the calling fixture, concurrently to use all cores."""

    def run_query(query):
        result = query(spark, str(data_dir))
        return result, result.collect()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    catalog = queries.catalog()
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, catalog[name]) for name in names}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_data):
    return submit_selected_queries(request, spark, sample_data / "sf0.001")


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with planned_as_if_large(spark):
        return submit_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(sample_results, sample_data, capsys, name):
    result, rows = sample_results[name].result()
    result.explain()
    assert not UNSCALABLE_OPERATORS.search(capsys.readouterr().out)
    assert_rows_match_sql(
        result.columns, rows, REFERENCE_SQL[name], sample_data / "sf0.001"
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    awkward_results, awkward_dir, name
):
    result, rows = awkward_results[name].result()
    assert rows
    assert_rows_match_sql(result.columns, rows, REFERENCE_SQL[name], awkward_dir)
