from collections import Counter
from datetime import date

from starloom.analytics import products
from starloom.sources.scratch import materialize
from starloom.sources.sizing import estimate_bytes
from tests.support import get_executed_plan, create_df, rows

SALES_LINE_SCHEMA = "member int, order_number string, customer_key bigint, sales_quantity int, sales_amount bigint, order_date date"


def test_distinct_count_parallelism_scales_with_input_size(plain, watch):
    early, late = date(2024, 1, 1), date(2024, 2, 1)
    sales_rows = [
        (1, "so1 ", 7, 1, 10, early),
        (1, "SO1", 8, 2, 20, None),
        (1, "SO2", 7, None, None, early),
        *[(1, None, None, 3, 30, late)] * 2,
        (2, None, None, None, None, None),
    ]
    sales_df = materialize(create_df(plain, SALES_LINE_SCHEMA, sales_rows))
    product_rows = [(n, n, f"P{n}", "Bikes") for n in (1, 2, 3)]
    products_df = create_df(
        plain,
        "member int, product_key bigint, product_number string, category string",
        product_rows,
    )
    bytes_per_task = estimate_bytes(sales_df) // (
        plain.sparkContext.defaultParallelism + 3
    )
    plain.conf.set("spark.starloom.fileBytesPerHashTable", bytes_per_task)
    materialized_dfs = watch(products, "materialize")
    assert rows(products.product_report(sales_df, products_df)) == Counter(
        [
            (1, "P1", "Bikes", 2, 2, 9, 90, late, 10.0, 1),
            (2, "P2", "Bikes", 0, 0, 0, 0, None, None, 2),
            (3, "P3", "Bikes", 0, 0, 0, 0, None, None, 2),
        ]
    )
    downstream, repartition, upstream = get_executed_plan(
        materialized_dfs[0]
    ).partition(f"{estimate_bytes(sales_df) // bytes_per_task}), REPARTITION_BY_NUM")
    assert (
        repartition
        and "Aggregate" not in upstream
        and downstream.count("ENSURE_REQUIREMENTS") == 1
    )
