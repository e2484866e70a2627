"""Tests for a persistent warehouse during and between gold publications. All test data is synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from starloom import schemas
from starloom.analytics import jobs as analytics
from starloom.plans import jobs, loads
from starloom.plans.layers import Layers
from starloom.quality import jobs as quality
from starloom.sources.history import History
from starloom.sources.warehouse import Warehouse
from tests.support import get_executed_plan, rows, write_tables
from tests.tidy import CLEAN_SNAPSHOT

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)
# Both sort before the snapshot's rows, so a full refresh that includes them changes every surrogate key.
EARLY_CUSTOMER = (0, "CU0", "Cy", "Ash", "S", "M", date(2019, 1, 1))
EARLY_PRODUCT = (2, "AA-BB-P0", "Horn", 3, "R", datetime(2019, 1, 1), None)
JANUARY_ORDER = ("SO4", "P0", 0, 20250105, 0, 0, None, 3, 5)
MONDAY_DELIVERY = {
    schemas.CUSTOMER_INCREMENTS: [(*EARLY_CUSTOMER, MONDAY)],
    schemas.PRODUCT_INCREMENTS: [(*EARLY_PRODUCT, MONDAY)],
    schemas.SALES_INCREMENTS: [
        (*JANUARY_ORDER, MONDAY),
        ("SO5", "P1", 9, 20250205, 0, 0, 10, 1, 10, MONDAY),
    ],
}
OLD_STAR = Counter(
    [("SO1", "Ada", "Bell"), ("SO2", "Ben", "Bell"), ("SO3", "Ben", "Bell")]
)


def query_star_schema(run_sql, namespace):
    return rows(
        run_sql(
            f"SELECT order_number, first_name, product_name FROM {namespace}fact_sales "
            f"LEFT JOIN {namespace}dim_customers USING (customer_key) "
            f"LEFT JOIN {namespace}dim_products USING (product_key)"
        )
    )


@pytest.fixture
def published(spark, warehouse, tmp_path):
    loads.import_bronze(
        warehouse,
        Layers.open(spark, write_tables(tmp_path / "snapshot", CLEAN_SNAPSHOT)),
    )
    jobs.publish_gold(spark, warehouse.root, warehouse)


def test_publish_gold_is_atomic_for_sql_readers(
    spark, warehouse, published, tmp_path, monkeypatch
):
    new_rows = {
        schemas.CUSTOMERS: [EARLY_CUSTOMER],
        schemas.PRODUCTS: [EARLY_PRODUCT],
        schemas.SALES: [JANUARY_ORDER],
    }
    updated_dir = write_tables(
        tmp_path / "grown",
        {
            name: old_rows + new_rows.get(name, [])
            for name, old_rows in CLEAN_SNAPSHOT.items()
        },
    )
    new_star = OLD_STAR + Counter([("SO4", "Cy", "Horn")])
    original_sql = spark.sql
    original_add = History.add
    observed_states = []

    def record_state(*namespaces):
        """Record whether readers would see the old (0) or new (1) star schema if the job failed now."""
        observed_states.extend(
            [OLD_STAR, new_star].index(query_star_schema(original_sql, namespace))
            for namespace in namespaces
        )

    def record_state_from_new_session():
        Warehouse(spark.newSession(), warehouse.root, "attached_").attach()
        record_state("attached_gold.")

    def sql_spy(statement):
        if statement.startswith(
            ("CREATE T", "CREATE OR", "CREATE VIEW", "ALTER", "DROP")
        ):
            record_state("test_gold.", "")
        return original_sql(statement)

    def commit_spy(history, version):
        record_state_from_new_session()
        original_add(history, version)

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", sql_spy)
        patch.setattr(History, "add", commit_spy)
        jobs.publish_gold(spark, updated_dir, warehouse)
    record_state("test_gold.", "")
    assert (
        len(observed_states) > 12
        and observed_states[0] == 0
        and observed_states[-2:] == [1, 1]
    )
    plan = get_executed_plan(
        spark.sql(
            "SELECT first_name FROM test_gold.dim_customers WHERE customer_id = 2"
        )
    )
    assert plan.count("FileScan") == 1 and "EqualTo(customer_id,2)" in plan


def test_unpublished_merge_keeps_layers_consistent_and_reports_gold_drift(
    spark, warehouse, published, tmp_path
):
    assert quality.check_gold_drift(spark, warehouse.root).isEmpty()
    for merge in jobs.MERGES:
        merge(
            spark, write_tables(tmp_path / merge.__name__, MONDAY_DELIVERY), warehouse
        )
    missing_keys = [
        ("dim_customers", "0"),
        ("dim_products", "P0"),
        ("fact_sales", "SO4"),
        ("fact_sales", "SO5"),
    ]
    assert rows(quality.check_gold_drift(spark, warehouse.root)) == Counter(
        (*key, 0, 1, 0, 1) for key in missing_keys
    )

    for is_current in (False, True):
        assert Layers.open(spark, warehouse.root).is_stored("gold") == is_current
        categories = analytics.sales_by_category(spark, warehouse.root)
        assert rows(categories.select("category", "line_count")) == {("Gear", 5): 1}
        assert rows(
            quality.reconcile_layers(spark, warehouse.root).filter(
                "order_month >= '2024-03-01'"
            )
        ) == Counter(
            [
                (date(2024, 3, 1), 1, 10, 10, 0, 0, 1, 10),
                (date(2025, 1, 1), 1, 0, 15, 1, 0, 1, 15),
                (date(2025, 2, 1), 1, 10, 10, 0, 0, 1, 10),
            ]
        )
        if not is_current:
            jobs.publish_gold(spark, warehouse.root, warehouse)


def test_incremental_refresh_preserves_surrogate_keys_and_rewrites_only_changed_partitions(
    spark, warehouse, tmp_path
):
    loads.import_bronze(
        warehouse,
        Layers.open(spark, write_tables(tmp_path / "snapshot", CLEAN_SNAPSHOT)),
    )
    jobs.refresh_from_increments(
        spark, write_tables(tmp_path / "monday", MONDAY_DELIVERY), warehouse
    )
    partitions_before = warehouse.contents("gold.fact_sales").partitions
    names = [(9, "Di"), (-1, "Eve"), (1, "Ida")]
    customers = [
        (n, f"CU{n}", name, "Oak", "S", "F", date(2025, 1, 7), TUESDAY)
        for n, name in names
    ]
    tuesday_delivery = {
        schemas.CUSTOMER_INCREMENTS: customers,
        schemas.SALES_INCREMENTS: [
            ("SO2", "P0", 2, 20240309, 0, 0, 10, 1, 10, TUESDAY)
        ],
    }
    jobs.refresh_from_increments(
        spark, write_tables(tmp_path / "tuesday", tuesday_delivery), warehouse
    )

    partitions_after = warehouse.contents("gold.fact_sales").partitions
    unchanged_by_month = {
        month: folder == partitions_before[month]
        for month, folder in partitions_after.items()
    }
    assert unchanged_by_month == {
        "202401": True,
        "202403": False,
        "202501": True,
        "202502": False,
    }
    keys = warehouse.table_scan("gold.dim_customers", ["customer_id", "customer_key"])
    assert dict(keys.collect()) == {0: 1, 1: 2, 2: 3, -1: 4, 9: 5}
    expected_rows = [
        "SO1 Ida Bell",
        "SO2 Ben Horn",
        "SO3 Ben Bell",
        "SO4 Cy Horn",
        "SO5 Di Bell",
    ]
    assert query_star_schema(spark.sql, "test_gold.") == Counter(
        tuple(row.split()) for row in expected_rows
    )
    assert Layers.open(spark, warehouse.root).is_stored("gold")
    assert quality.check_gold_drift(spark, warehouse.root).isEmpty()


def test_date_filter_is_pushed_down_for_raw_and_stored_sales(
    spark, warehouse, settings, tmp_path
):
    settings(
        {
            loads.SALES_PARTITION_THRESHOLD_SETTING: "0",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    raw = Layers.open(spark, write_tables(tmp_path / "snapshot", CLEAN_SNAPSHOT))
    loads.load_silver(warehouse, raw)
    stored = Layers.open(spark, warehouse.root)
    assert rows(stored.silver(schemas.SALES)) == rows(raw.silver(schemas.SALES))

    filtered_dfs = [layers.sales_before(date(2024, 2, 6)) for layers in (raw, stored)]
    assert (
        rows(filtered_dfs[0]) == rows(filtered_dfs[1]) and filtered_dfs[0].count() == 2
    )
    assert "LessThan(sls_order_dt,20240206)" in get_executed_plan(filtered_dfs[0])
    assert "LessThan(sls_order_dt,2024-02-06)" in get_executed_plan(
        filtered_dfs[1]
    ) and "<= 202402)]" in get_executed_plan(filtered_dfs[1])
