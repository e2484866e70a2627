from collections import Counter
from datetime import date, datetime

import pytest

from starloom import schemas
from starloom.plans import jobs, loads, merges
from starloom.plans.layers import Layers
from starloom.sources.warehouse import Warehouse
from starloom.statements import build_statement
from tests.awkward import DELIVERY_TIMES, generate_edge_case_tables
from tests.support import (
    add_file,
    run_reference_query,
    create_df,
    rows,
    run_sql,
    write_tables,
)
from tests.tidy import CLEAN_SNAPSHOT

MERGE_CASES = [
    (
        jobs.upsert_customers,
        schemas.CUSTOMER_INCREMENTS,
        "quarantine.customers_without_id",
    ),
    (
        jobs.merge_product_versions,
        schemas.PRODUCT_INCREMENTS,
        "quarantine.product_versions_without_id",
    ),
    (
        jobs.merge_sales_orders,
        schemas.SALES_INCREMENTS,
        "quarantine.sales_without_order_number",
    ),
    (jobs.stable_customer_keys, schemas.CUSTOMER_INCREMENTS, None),
]


@pytest.mark.parametrize(
    "job, increments, quarantine",
    MERGE_CASES,
    ids=[job.__name__ for job, _, _ in MERGE_CASES],
)
def test_incremental_merges_match_single_merge_and_are_idempotent(
    spark, warehouse, tmp_path, job, increments, quarantine
):
    tables = generate_edge_case_tables(seed=2)
    first_batch = [
        record for record in tables[increments] if record[-1] <= DELIVERY_TIMES[3]
    ]
    data_dir = write_tables(tmp_path / "data", {**tables, increments: first_batch})
    job(spark, data_dir, warehouse)
    add_file(
        data_dir,
        increments,
        [record for record in tables[increments] if record[-1] > DELIVERY_TIMES[3]],
    )

    for _ in range(2):
        merged_df = job(spark, data_dir, warehouse).drop("action")
        assert rows(merged_df) == rows(
            run_reference_query(data_dir, job.__name__).select(merged_df.columns)
        )
    if quarantine:
        null_key_rows = Counter(
            record for record in tables[increments] if record[0] is None
        )
        assert rows(warehouse.table_scan(quarantine).drop("batch_no")) == null_key_rows


def test_star_schema_reflects_increments_stored_separately_from_snapshot(
    spark, warehouse, tmp_path
):
    tables = generate_edge_case_tables(seed=2)
    all_tables_dir = write_tables(tmp_path / "everything", tables)
    increments_dir = write_tables(
        tmp_path / "increments", {table: tables[table] for _, table, _ in MERGE_CASES}
    )
    loads.import_bronze(warehouse, Layers.open(spark, all_tables_dir))
    sales_mart = jobs.refresh_from_increments(spark, increments_dir, warehouse)

    merged_mart_sql = build_statement(
        "sales_mart",
        silver_customers="""
            SELECT DISTINCT ON (cst_id) * FROM clean_customer_records
            ORDER BY cst_create_date DESC NULLS LAST, delivered_at DESC NULLS LAST, tie_place
        """,
        silver_products="SELECT * FROM merge_product_versions",
        silver_sales="SELECT * FROM merge_sales_orders",
    )
    assert rows(sales_mart) == rows(
        run_sql(all_tables_dir, merged_mart_sql).select(sales_mart.columns)
    )
    assert rows(sales_mart) != rows(
        run_reference_query(all_tables_dir, "sales_mart").select(sales_mart.columns)
    )


def test_reports_read_merged_sales_until_full_load_replaces_snapshot(
    spark, warehouse, tmp_path
):
    def get_order_numbers():
        return sorted(
            number
            for number, in rows(
                jobs.silver_sales(spark, warehouse.root).select("sls_ord_num")
            )
        )

    def load_snapshot(lines):
        snapshot_dir = write_tables(
            tmp_path / f"snapshot-{len(lines)}", {schemas.SALES: lines}
        )
        loads.import_bronze(warehouse, Layers.open(spark, snapshot_dir))

    late_order = ("SO9", "P1", 2, 20240309, 0, 0, 10, 1, 10, DELIVERY_TIMES[0])
    increments_dir = write_tables(
        tmp_path / "increments", {schemas.SALES_INCREMENTS: [late_order]}
    )
    load_snapshot(CLEAN_SNAPSHOT[schemas.SALES])
    jobs.merge_sales_orders(spark, increments_dir, warehouse)
    assert get_order_numbers() == ["SO1", "SO2", "SO3", "SO9"]

    load_snapshot(CLEAN_SNAPSHOT[schemas.SALES][:1])
    assert get_order_numbers() == ["SO1"]
    jobs.merge_sales_orders(spark, increments_dir, warehouse)
    assert get_order_numbers() == ["SO1", "SO9"]


@pytest.fixture
def stored_sales(spark, warehouse):
    """Initialize the live sales table with one order each in January, February and March."""
    merges.init_sales(
        warehouse, create_df(spark, schemas.SALES, CLEAN_SNAPSHOT[schemas.SALES])
    )


def create_second_order_increment(spark, order_date, delivered_on):
    line = (
        "so2 ",
        "P1",
        2,
        order_date,
        0,
        0,
        10,
        1,
        10,
        datetime(2025, 1, delivered_on),
    )
    return create_df(spark, schemas.SALES_INCREMENTS, [line])


def get_order_dates(warehouse):
    return sorted(
        day
        for day, in rows(
            merges.read_live_sales(warehouse).select("sls_order_dt")
        ).elements()
    )


def test_order_date_change_rewrites_only_old_and_new_month_partitions(
    spark, warehouse, stored_sales
):
    before = warehouse.contents(merges.LIVE_SALES).partitions
    merges.merge_sales_orders(
        warehouse, create_second_order_increment(spark, 20240309, delivered_on=2)
    )
    after = warehouse.contents(merges.LIVE_SALES).partitions
    assert {month: path == before[month] for month, path in after.items()} == {
        "202401": True,
        "202403": False,
    }
    assert get_order_dates(warehouse) == [
        date(2024, 1, 5),
        date(2024, 3, 5),
        date(2024, 3, 9),
    ]


def test_stale_increment_writes_nothing(spark, warehouse, stored_sales):
    merges.merge_sales_orders(
        warehouse, create_second_order_increment(spark, 20240309, delivered_on=2)
    )
    before = warehouse.contents(merges.LIVE_SALES)
    merges.merge_sales_orders(
        warehouse, create_second_order_increment(spark, 20240101, delivered_on=1)
    )
    assert warehouse.contents(merges.LIVE_SALES) == before


def test_interrupted_merge_is_atomic_and_can_be_retried(
    spark, warehouse, stored_sales, monkeypatch
):
    before = get_order_dates(warehouse)
    original_commit = Warehouse.commit

    def fail_on_sales_commit(self, *staged, label=None):
        if staged[0].table == merges.LIVE_SALES:
            raise InterruptedError
        original_commit(self, *staged, label=label)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "commit", fail_on_sales_commit)
        merges.merge_sales_orders(
            warehouse, create_second_order_increment(spark, 20240309, delivered_on=2)
        )
    assert get_order_dates(warehouse) == before
    merges.merge_sales_orders(
        warehouse, create_second_order_increment(spark, 20240309, delivered_on=2)
    )
    assert get_order_dates(warehouse) == [
        date(2024, 1, 5),
        date(2024, 3, 5),
        date(2024, 3, 9),
    ]


def test_product_merge_ignores_replayed_increment_and_writes_only_changed_products(
    spark, warehouse
):
    other_products = [
        (n, f"AA-BB-Q{n}", "Lamp", 1, "R", None, None) for n in range(2, 50)
    ]
    merges.init_product_versions(
        warehouse,
        create_df(
            spark, schemas.PRODUCTS, CLEAN_SNAPSHOT[schemas.PRODUCTS] + other_products
        ),
    )
    snapshot = warehouse.contents(merges.LIVE_PRODUCTS)
    costs = []
    for day, cost in [(2, 20), (3, 30), (2, 20)]:
        version = (
            1,
            "AA-BB-P1",
            "Bell",
            cost,
            "R",
            datetime(2020, 1, 1),
            None,
            datetime(2025, 1, day),
        )
        merges.merge_product_versions(
            warehouse, create_df(spark, schemas.PRODUCT_INCREMENTS, [version])
        )
        costs += [
            row.prd_cost
            for row in merges.live_product_versions(warehouse)
            .filter("prd_id = 1")
            .collect()
        ]
    assert costs == [20, 30, 30]
    assert warehouse.contents(merges.LIVE_PRODUCTS).extends(snapshot)
    changes = spark.table("test_live.product_versions_changes").filter("batch_no > 0")
    assert set(rows(changes.select("batch_no", "product"))) == {
        (1, "AA-BB-P1"),
        (2, "AA-BB-P1"),
    }


def test_upsert_writes_only_changed_customer(spark, warehouse, small_dir):
    merges.init_customers(
        warehouse, Layers.open(spark, small_dir).silver(schemas.CUSTOMERS)
    )
    snapshot = warehouse.contents(merges.LIVE_CUSTOMERS)
    existing_id = merges.live_customers(warehouse).first().cst_id
    record = (
        existing_id,
        "CU1",
        "Ada",
        "Oak",
        "S",
        "F",
        date(2025, 1, 1),
        datetime(2025, 1, 2),
    )
    merges.upsert_customers(
        warehouse, create_df(spark, schemas.CUSTOMER_INCREMENTS, [record])
    )
    assert warehouse.contents(merges.LIVE_CUSTOMERS).extends(snapshot)
    assert (
        spark.table("test_live.customers_changes").filter("batch_no > 0").count() == 1
    )
