"""Check that every streaming job matches its reference query regardless of arrival order, batching and restarts."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starloom import schemas
from starloom.sources.tables import BATCH_SIZE_SETTING
from starloom.streaming import customers, jobs, sales
from tests.awkward import generate_edge_case_tables
from tests.support import add_file, run_reference_query, rows, write_tables

STREAM_CASES = [
    (jobs.stream_bronze_sales, sales.RAW_LINES, [schemas.EXTRACT_LINES]),
    (jobs.stream_dedup_sales, sales.DISTINCT_LINES, [schemas.SALES_INCREMENTS]),
    (jobs.stream_fact_sales, sales.FACT, [schemas.SALES_INCREMENTS]),
    (jobs.stream_daily_sales, sales.DAILY_SALES, [schemas.SALES]),
    (jobs.stream_quality_monitor, sales.FEED_QUALITY, [schemas.SALES_INCREMENTS]),
    (jobs.stream_latest_customers, customers.LATEST_CUSTOMERS, [schemas.CUSTOMERS]),
    (
        jobs.stream_late_customer_match,
        customers.LATE_MATCHES,
        [schemas.SALES_INCREMENTS, schemas.CUSTOMER_INCREMENTS],
    ),
]


def delete_last_commit(warehouse, table):
    """Delete the latest checkpoint commit and return its batch ID.

    This simulates a stream that fails after writing a batch but before committing it.
    """
    commits_dir = (
        Path(urlparse(warehouse.folder(table)).path) / "_checkpoint" / "commits"
    )
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in commits_dir.iterdir():
        if entry.name.lstrip(".").split(".")[0] == str(last_batch_id):
            entry.unlink()
    return last_batch_id


@pytest.mark.parametrize(
    "job, table, sources",
    STREAM_CASES,
    ids=[job.__name__ for job, _, _ in STREAM_CASES],
)
def test_stream_handles_out_of_order_data_and_batch_replay(
    spark, warehouse, settings, tmp_path, job, table, sources
):
    settings({BATCH_SIZE_SETTING: "1"})
    tables = generate_edge_case_tables(seed=4)
    for source in sources:
        random.Random(0).shuffle(tables[source])
    data_dir = write_tables(
        tmp_path / "data",
        {**tables, **{source: tables[source][0::3] for source in sources}},
    )
    for source in sources:
        add_file(data_dir, source, tables[source][1::3])
    assert rows(job(spark, data_dir, warehouse)) == rows(
        run_reference_query(data_dir, job.__name__)
    )

    assert delete_last_commit(warehouse, table) == 1
    for source in sources:
        add_file(data_dir, source, tables[source][2::3])
    result = job(spark, data_dir, warehouse)
    assert rows(result) == rows(run_reference_query(data_dir, job.__name__))
    assert rows(spark.table(warehouse.sql_name(table)).select(result.columns)) == rows(
        result
    )


def test_stream_quarantines_malformed_lines(spark, warehouse, awkward_dir):
    jobs.stream_bronze_sales(spark, awkward_dir, warehouse)
    sales_file = schemas.EXTRACT_FILES[schemas.SALES]
    rejects = {
        row
        for row in rows(run_reference_query(awkward_dir, "csv_rejects"))
        if row[0] == sales_file
    }
    assert (
        rejects
        and set(rows(warehouse.table_scan(sales.REJECTED_LINES).drop("batch_no")))
        == rejects
    )


def test_surrogate_keys_are_stable_when_snapshot_changes_between_runs(
    spark, warehouse, tmp_path
):
    tables = generate_edge_case_tables(seed=4)
    data_dir = write_tables(tmp_path / "data", tables)
    first_run_rows = rows(jobs.stream_fact_sales(spark, data_dir, warehouse))
    add_file(data_dir, schemas.CUSTOMERS, [(-99, "CU99", "Zoe", "Ash", "S", "F", None)])
    add_file(data_dir, schemas.SALES_INCREMENTS, tables[schemas.SALES_INCREMENTS])
    assert (
        rows(jobs.stream_fact_sales(spark, data_dir, warehouse))
        == first_run_rows + first_run_rows
    )
