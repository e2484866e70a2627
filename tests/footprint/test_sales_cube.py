from itertools import product

from pyspark.sql import functions as F

from starloom.analytics.sales import sales_cube
from starloom.functions.measures import total
from tests.support import get_executed_plan, create_df, rows

MART_SCHEMA = "order_year int, country string, category string, customer_id bigint, sales_quantity int, sales_amount bigint"


def test_subtotals_are_partially_aggregated_before_shuffle(plain):
    plan = get_executed_plan(
        sales_cube(
            create_df(
                plain,
                MART_SCHEMA,
                [(2024, "Spain", "Bikes", n * 50, 1, 10) for n in range(20)],
            )
        )
    )
    downstream, repartition, upstream = plan.partition("REPARTITION_BY_NUM")
    assert repartition and "rolled_up" not in upstream and "Expand" not in plan
    assert downstream.count("ENSURE_REQUIREMENTS") == 1


def test_matches_builtin_cube_with_nulls_duplicates_and_extreme_ids(plain):
    customer_ids = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    cells = product(
        [2023, 2024, None], ["Spain", "Spain ", None], ["Bikes", "", None], customer_ids
    )
    sales_rows = [
        (*cell, n % 4 or None, n % 3 - 1 or None)
        for n, cell in enumerate(cells)
        if n % 5
    ]
    mart_df = create_df(
        plain,
        MART_SCHEMA,
        [*sales_rows, *sales_rows[::7], (1999, None, None, None, None, None)],
    )
    dimensions = ["order_year", "country", "category"]
    measures = [
        F.count("*"),
        F.count_distinct("customer_id"),
        total("sales_quantity"),
        total("sales_amount"),
    ]
    expected_df = mart_df.cube(*dimensions).agg(
        *measures, F.grouping_id().alias("rolled_up")
    )
    assert rows(sales_cube(mart_df)) == {
        (row[-1], *row[:-1]): count for row, count in rows(expected_df).items()
    }


def test_empty_input_returns_no_rows(plain):
    assert not rows(sales_cube(create_df(plain, MART_SCHEMA, [])))
