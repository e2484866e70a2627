"""Verify the physical plan properties that jobs need in order to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from starloom import schemas
from starloom.plans.layers import Layers
from starloom.registry import discover_jobs
from tests.support import add_file, get_executed_plan, write_tables

ROW_WISE_JOBS = [
    "silver_sales",
    "silver_demographics",
    "silver_locations",
    "silver_categories",
    "csv_ingest",
    "check_date_order",
    "check_int_date",
    "sample_customer_sales",
]
DATE_BASED_JOBS = [
    "cohort_retention",
    "rolling_category_sales",
    "top_customers_by_country",
    "historical_margin",
]
# The JVM does not JIT-compile methods larger than this; it interprets them, which is many times slower.
JIT_METHOD_LIMIT_BYTES = 8000


@pytest.mark.parametrize("name", ROW_WISE_JOBS)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(discover_jobs()[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        *ROW_WISE_JOBS,
        "fact_sales",
        "shipping_lead_times",
        "open_order_backlog",
        *DATE_BASED_JOBS,
    ],
)
def test_generated_methods_stay_below_jit_limit(spark, small_dir, settings, name):
    settings({"spark.sql.adaptive.enabled": "false"})
    with redirect_stdout(io.StringIO()) as codegen_output:
        discover_jobs()[name](spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())))
        < JIT_METHOD_LIMIT_BYTES
    )


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "customer_report",
        "customer_rfm_scores",
        "product_report",
        "product_abc_classes",
        "top_customers_by_country",
        "historical_margin",
        "products_bought_together",
        "match_duplicate_customers",
        "recommend_products",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_single_partition(
    spark, small_dir, as_on_a_cluster, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition",
        get_executed_plan(discover_jobs()[name](spark, small_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "PushedFilters: [IsNotNull(cst_id)]" in get_executed_plan(
        discover_jobs()["silver_customers"](spark, small_dir)
    )
    gaps = discover_jobs()["repeat_purchase_gaps"](spark, small_dir)
    assert (
        "ReadSchema: struct<sls_cust_id:bigint,sls_order_dt:int>"
        in get_executed_plan(gaps)
    )


@pytest.fixture
def lopsided(spark, settings, as_on_a_cluster, tmp_path):
    """Return layers with skewed join keys.

    Half the customers share a customer number. Half the sales lines share a customer ID, and half share a product.
    """
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    data_dir = write_tables(
        tmp_path,
        {
            schemas.PRODUCTS: [(1, "AA-BB-P0", None, None, None, None, None)],
            schemas.DEMOGRAPHICS: [("CU1", None, None)],
            schemas.LOCATIONS: [("CU1", None)],
        },
    )
    for start in range(0, 20_000, 5_000):
        ids = range(start, start + 5_000)
        add_file(data_dir, schemas.CUSTOMERS, [(n, f"CU{n % 2 * n}") for n in ids])
        add_file(
            data_dir,
            schemas.SALES,
            [(f"SO{n}", f"P{n % 2 * n}", n // 2 % 2 * n) for n in ids],
        )
    return Layers.open(spark, data_dir)


def test_both_fact_joins_split_skewed_keys(lopsided):
    assert get_executed_plan(lopsided.gold(schemas.FACT_SALES)).count("skew=true") == 2


def test_both_erp_joins_split_skewed_customer_number(lopsided):
    assert (
        get_executed_plan(lopsided.members(schemas.DIM_CUSTOMERS)).count("skew=true")
        == 2
    )
