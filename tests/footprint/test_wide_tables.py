from collections import Counter

import pyarrow.parquet
import pytest

from starloom.operators.joins import lookup_join
from starloom.operators.spreading import PAIRS_PER_TILE_SETTING
from starloom.plans import gold
from starloom.sources.scratch import materialize
from starloom.sources.sizing import estimate_bytes
from tests.support import get_executed_plan, create_df, rows


def test_lookup_join_uses_sort_merge_only_when_table_is_too_large_to_hash(plain):
    sales_df = create_df(plain, "product string", [("p",), ("q",), (None,)])
    lookup_df = create_df(
        plain, "number string, cost int", [("P", 1), ("P ", 2), (None, 3)]
    )
    expected = Counter(
        [("p", "P", 1), ("p", "P ", 2), ("q", None, None), (None, None, None)]
    )
    hash_join_df = lookup_join(sales_df, lookup_df, "product", "number")
    assert (
        "Sort" not in get_executed_plan(hash_join_df) and rows(hash_join_df) == expected
    )
    plain.conf.set("spark.starloom.fileBytesPerHashTable", "1")
    sort_merge_df = lookup_join(sales_df, lookup_df, "product", "number")
    assert (
        "SortMergeJoin" in get_executed_plan(sort_merge_df)
        and rows(sort_merge_df) == expected
    )


def test_only_sales_of_rare_products_join_full_product_table(plain, watch):
    product_rows = [(None, 0), ("p1 ", -1), *((f"P{n}", n) for n in range(2000))]
    sales_rows = [("p1", 7)] * 900 + [("P2 ", None)] * 100 + [("GONE", 7), (None, 8)]
    products_df = materialize(
        create_df(plain, "product_number string, product_cost int", product_rows)
    )
    sales_df = create_df(plain, "sls_prd_key string, sls_cust_id bigint", sales_rows)
    plain.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_bytes(products_df) - 1
    )
    join_inputs = watch(gold, "with_products")
    wide_df = gold.denormalize_sales(
        sales_df, products_df, create_df(plain, "customer_id bigint", [(7,), (8,)])
    )
    expected = {
        ("P1", 1, 7): 900,
        ("p1 ", -1, 7): 900,
        ("P2", 2, None): 100,
        (None, None, 7): 1,
        (None, None, 8): 1,
    }
    assert rows(wide_df) == Counter(expected)
    assert [df.count() for df in join_inputs] == [1000, 2]


@pytest.fixture
def star(plain):
    """Return sales, products and customers. Products is too large to broadcast and has a duplicated, rarely sold blank key."""
    product_rows = [(None, 0), *[(" ", -1)] * 40, *((f"P{n}", n) for n in range(200))]
    sales_rows = [(f"p{n}", 7) for n in range(200) for _ in range(5 + n // 10)]
    sales_rows += [("", 8), ("", 8), ("  ", None), ("GONE", 9), (None, 7)]
    products_df = materialize(
        create_df(plain, "product_number string, product_cost int", product_rows)
    )
    plain.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_bytes(products_df) - 1
    )
    sales_df = create_df(plain, "sls_prd_key string, sls_cust_id bigint", sales_rows)
    return (
        sales_df,
        products_df,
        create_df(plain, "customer_id bigint", [(7,), (8,), (8,), (None,)]),
    )


WIDE_STAR = {
    **{(f"P{n}", n, 7): 5 + n // 10 for n in range(200)},
    **{
        (" ", -1, 8): 160,
        (" ", -1, None): 40,
        (None, None, None): 1,
        (None, None, 7): 1,
    },
}


def test_join_planning_scans_sales_and_customers_once(star, tally):
    sales_df, products_df, customers_df = star
    tracked_sales_df, sales_read = tally(sales_df, "sls_prd_key")
    tracked_customers_df, customers_read = tally(customers_df, "customer_id")
    wide_df = gold.denormalize_sales(
        tracked_sales_df, products_df, tracked_customers_df
    )
    assert (sales_read.value, customers_read.value) == (
        sales_df.count(),
        customers_df.count(),
    )
    assert rows(wide_df) == WIDE_STAR


def test_rare_product_with_high_fanout_uses_tiled_join(plain, star):
    plain.conf.set(PAIRS_PER_TILE_SETTING, "50")
    wide_df = gold.denormalize_sales(*star)
    assert (
        "12), REPARTITION_BY_NUM" in get_executed_plan(wide_df)
        and rows(wide_df) == WIDE_STAR
    )


def test_skewed_customer_uses_tiled_join_regardless_of_product(plain, star):
    sales_df, products_df, _ = star
    plain.conf.set(PAIRS_PER_TILE_SETTING, "20000")
    wide_df = gold.denormalize_sales(
        sales_df.filter("sls_cust_id = 7"),
        products_df,
        create_df(plain, "customer_id bigint", [(7,)] * 40),
    )
    assert get_executed_plan(wide_df).count("REPARTITION_BY_NUM") == 4
    assert rows(wide_df) == {
        row: 40 * count for row, count in WIDE_STAR.items() if row[-1] == 7
    }


def test_skewed_product_key_forces_sort_merge_join_even_if_never_sold(plain, star):
    sales_df, products_df, customers_df = star
    plain.conf.set("spark.sql.adaptive.enabled", "false")
    assert "SortMergeJoin" in get_executed_plan(
        gold.denormalize_sales(
            sales_df.filter("sls_cust_id = 7"), products_df, customers_df
        )
    )


def test_empty_sales_with_large_product_table_returns_no_rows(star):
    sales_df, products_df, customers_df = star
    assert not rows(
        gold.denormalize_sales(sales_df.limit(0), products_df, customers_df)
    )


def test_partitioned_tables_use_zstd_compression(spark, warehouse, tmp_path):
    warehouse.full_refresh(
        "mart.years", spark.range(4).selectExpr("id", "int(id % 2) AS year"), "year"
    )
    footers = [
        pyarrow.parquet.read_metadata(path) for path in tmp_path.rglob("*.parquet")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
