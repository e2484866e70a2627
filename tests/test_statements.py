"""Check that every job with a reference SQL query matches it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.registry import discover_jobs
from starloom.statements import has_statement
from tests.support import run_reference_query, ordered_rows, rows

JOBS_WITH_SQL = [name for name in discover_jobs() if has_statement(name)]
JOBS_WITHOUT_SQL = [name for name in discover_jobs() if not has_statement(name)]
DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def outcome(request, spark):
    """Yield a function that returns a job's result for a data directory fixture.

    Jobs this small spend most of their time waiting, so all selected cases are submitted up front to run concurrently.
    """
    data_dirs = {
        folder: request.getfixturevalue(folder) for folder in DATA_DIR_FIXTURES
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            case: pool.submit(
                lambda name, folder: discover_jobs()[name](
                    spark, data_dirs[folder]
                ).toArrow(),
                *case
            )
            for case in dict.fromkeys((case["name"], case["folder"]) for case in cases)
        }
        yield lambda name, folder: futures[name, folder].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_query(request, outcome, name, folder):
    actual = outcome(name, folder)
    expected = run_reference_query(request.getfixturevalue(folder), name)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert rows(actual) == rows(expected)


@pytest.mark.parametrize("folder", ["awkward_dir"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name != "check_unmatched_keys"]
)
def test_job_returns_rows_for_edge_case_tables(outcome, name, folder):
    assert outcome(name, folder).num_rows > 0


@pytest.mark.parametrize("folder", ["awkward_dir"])
@pytest.mark.parametrize(
    "name, columns",
    [
        ("check_measures", ["sls_sales", "sls_quantity", "sls_price"]),
        ("preview_repair", ["sls_sales", "sls_quantity", "sls_price"]),
        ("reconcile_sources", ["crm_gender", "erp_gender"]),
    ],
)
def test_sort_order_matches_reference_query(
    outcome, awkward_dir, name, columns, folder
):
    expected = run_reference_query(awkward_dir, name)
    assert ordered_rows(outcome(name, folder).select(columns)) == ordered_rows(
        expected.select(columns)
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_handle_empty_tables(outcome, name, folder):
    fixed_row_counts = {
        "load_bronze": 6,
        "publish_gold": 30,
        "approx_column_profile": 32,
        "enforce_text_width": 28,
    }
    assert outcome(name, folder).num_rows == fixed_row_counts.get(name, 0)
