"""Check that each job and report with a SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import stumpline
from stumpline.definitions import load_sql_definitions
from tests.comparing import assert_same_rows, run_sql

SQL_DEFINITIONS = load_sql_definitions()
DEFINED_FUNCTIONS = {
    name: function
    for module in pkgutil.walk_packages(stumpline.__path__, "stumpline.")
    for name, function in vars(importlib.import_module(module.name)).items()
    if name in SQL_DEFINITIONS and inspect.isfunction(function)
    if "data_dir" in inspect.signature(function).parameters
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return DEFINED_FUNCTIONS[name](spark, data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_result_matches_its_definition
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["archive", "awkward_data"])
@pytest.mark.parametrize("name", sorted(DEFINED_FUNCTIONS))
def test_result_matches_its_definition(results, request, name, folder):
    expected = run_sql(SQL_DEFINITIONS[name], request.getfixturevalue(folder))
    assert expected.num_rows, "the data does not exercise this query"
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "dashboard_delivery_export",
        "delivery_fact_as_written",
        "delivery_fact_build",
        "match_revision_upsert",
        "resent_match_diff",
        "batter_rolling_form",
        "event_standings",
        "lineup_changes",
        "team_win_streaks",
    ],
)
def test_large_table_plan_matches_sql_definition(spark, awkward_data, name):
    assert_same_rows(
        DEFINED_FUNCTIONS[name](spark, awkward_data),
        run_sql(SQL_DEFINITIONS[name], awkward_data),
    )
