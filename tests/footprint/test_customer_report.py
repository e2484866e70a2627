from collections import Counter
from datetime import date

import pytest

from starloom.analytics import customers
from starloom.sources.scratch import materialize
from starloom.sources.sizing import (
    HASH_TABLE_BYTES_SETTING,
    estimate_bytes,
    scale_hash_tasks,
)
from tests.support import get_executed_plan, create_df, largest_task_share, rows

SALES_LINE_SCHEMA = "member int, order_number string, product_key bigint, sales_quantity int, sales_amount bigint, order_date date"
EARLY = date(2024, 1, 1)
LATE = date(2024, 2, 1)
TODAY = date(2024, 2, 11)
EMPTY_METRICS = (0, 0, 0, 0, None, None, None, None)


@pytest.fixture
def members(plain):
    customer_rows = [
        (1, 10, 1, "France"),
        (1, 11, 1, None),
        (2, 12, 2, "Spain"),
        (3, 13, 3, "Spain"),
    ]
    return create_df(
        plain,
        "member int, customer_key bigint, customer_id bigint, country string",
        customer_rows,
    )


def test_distinct_count_parallelism_scales_with_input_size(plain, members, watch):
    sales_rows = [
        (1, "so1 ", 7, 1, 10, EARLY),
        (1, "SO1", 8, 2, 20, None),
        (1, " SO1", 7, None, None, EARLY),
        (1, "", 7, 0, 0, None),
        *[(1, None, 9, 3, 30, LATE)] * 2,
        (2, None, None, None, None, None),
        (None, "SO3", 7, 1, 10, LATE),
    ]
    sales_df = materialize(create_df(plain, SALES_LINE_SCHEMA, sales_rows))
    bytes_per_task = estimate_bytes(sales_df) // (
        plain.sparkContext.defaultParallelism + 3
    )
    plain.conf.set(HASH_TABLE_BYTES_SETTING, bytes_per_task)
    materialized_dfs = watch(customers, "materialize")
    metrics = (3, 3, 9, 90, EARLY, LATE, 10, 30.0)
    assert rows(customers.customer_report(sales_df, members, TODAY)) == Counter(
        [
            (10, 1, "France", *metrics),
            (11, 1, None, *metrics),
            (12, 2, "Spain", *EMPTY_METRICS),
            (13, 3, "Spain", *EMPTY_METRICS),
        ]
    )
    num_tasks = 4 * (estimate_bytes(sales_df) // bytes_per_task)
    downstream, repartition, upstream = get_executed_plan(
        materialized_dfs[0]
    ).partition(f", {num_tasks}), REPARTITION_BY_NUM")
    assert (
        repartition
        and "Aggregate" not in upstream
        and "Expand" not in downstream
        and downstream.count("ENSURE_REQUIREMENTS") == 1
    )


def test_skewed_customer_is_aggregated_across_tasks(plain, members, watch):
    columns = ["1", "string(id div 2)", "id % 1500", "1", "2L", "DATE '2024-02-01'"]
    sales_df = materialize(
        plain.range(4000)
        .selectExpr(*columns)
        .toDF(*create_df(plain, SALES_LINE_SCHEMA, []).columns)
    )
    plain.conf.set(HASH_TABLE_BYTES_SETTING, estimate_bytes(sales_df) // 16)
    group_by_inputs = watch(type(sales_df), "groupBy")
    report = customers.customer_report(sales_df, members, TODAY)
    assert (10, 1, "France", 2000, 1500, 4000, 8000, LATE, LATE, 10, 4.0) in rows(
        report
    )
    assert largest_task_share(group_by_inputs[0]) < 0.3


@pytest.mark.parametrize("needed, tasks", [(40, 160), (100, 200), (500, 500)])
def test_task_count_exceeds_shuffle_bypass_threshold_only_for_large_input(
    plain, needed, tasks
):
    df = plain.range(1_000_000)
    plain.conf.set(HASH_TABLE_BYTES_SETTING, estimate_bytes(df) // needed)
    assert scale_hash_tasks(df, 4) == tasks


def test_empty_sales_returns_empty_metrics_for_every_customer(plain, members):
    report = customers.customer_report(
        create_df(plain, SALES_LINE_SCHEMA, []), members, TODAY
    )
    assert rows(report.drop("customer_key", "customer_id", "country")) == {
        EMPTY_METRICS: 4
    }
