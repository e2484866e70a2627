"""Streaming job entry points. Each processes the available files in a data folder and returns its target table.

Given a warehouse, each call resumes from the last checkpoint. Otherwise, the job runs once in a temporary warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.operators.joins import get_distinct_keys
from starloom.plans.gold import DIMENSIONS
from starloom.plans.layers import Layers
from starloom.schemas import (
    CUSTOMER_INCREMENTS,
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    EXTRACT_LINES,
    SALES,
    SALES_INCREMENTS,
)
from starloom.sources.tables import stream_source
from starloom.sources.warehouse import BATCH_COLUMN, Warehouse
from starloom.streaming import customers, sales
from starloom.streaming.sinks import run_available_now, get_or_create_static_lookup


def stream_bronze_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest chunks of the sales extract into a bronze table as they land, and quarantine malformed lines."""
    warehouse = warehouse or Warehouse.trial(spark)
    run_available_now(
        sales.bronze_sales(stream_source(spark, data_dir, EXTRACT_LINES), warehouse)
    )
    return warehouse.table_scan(sales.RAW_LINES).drop(BATCH_COLUMN)


def stream_dedup_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate incoming order lines, since the CRM redelivers some of them."""
    warehouse = warehouse or Warehouse.trial(spark)
    run_available_now(
        sales.distinct_sales(
            stream_source(spark, data_dir, SALES_INCREMENTS), warehouse
        )
    )
    return warehouse.table_scan(sales.DISTINCT_LINES).drop(BATCH_COLUMN)


def stream_fact_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append incoming order lines to a fact table, with surrogate keys from the snapshot's dimensions."""
    warehouse = warehouse or Warehouse.trial(spark)
    layers = Layers.snapshot_for(warehouse, data_dir)

    def get_key_lookup(table: str) -> DataFrame:
        build_lookup = partial(
            layers.lookup_table, table, [DIMENSIONS[table].surrogate_key]
        )
        return get_or_create_static_lookup(
            warehouse, f"{sales.FACT}_{table}", build_lookup
        )

    lookups = run_concurrently(
        spark, {table: partial(get_key_lookup, table) for table in DIMENSIONS}
    )
    raw_sales = stream_source(spark, data_dir, SALES_INCREMENTS)
    run_available_now(
        sales.fact_sales(
            raw_sales, lookups[DIM_PRODUCTS], lookups[DIM_CUSTOMERS], warehouse
        )
    )
    spark.catalog.refreshTable(warehouse.sql_name(sales.FACT))
    return warehouse.table_scan(sales.FACT)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain daily sales totals per product category, including late-arriving order lines."""
    warehouse = warehouse or Warehouse.trial(spark)
    layers = Layers.snapshot_for(warehouse, data_dir)
    products = get_or_create_static_lookup(
        warehouse,
        f"{sales.DAILY_SALES}_products",
        lambda: layers.members(DIM_PRODUCTS).select("product_number", "category"),
    )
    run_available_now(
        sales.daily_sales(stream_source(spark, data_dir, SALES), products, warehouse)
    )
    return warehouse.table_scan(sales.DAILY_SALES)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track daily data quality metrics for the sales feed."""
    warehouse = warehouse or Warehouse.trial(spark)
    known_ids = _get_known_customers(warehouse, data_dir, sales.FEED_QUALITY)
    run_available_now(
        sales.feed_quality(
            stream_source(spark, data_dir, SALES_INCREMENTS), known_ids, warehouse
        )
    )
    return warehouse.table_scan(sales.FEED_QUALITY)


def stream_latest_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the latest cleaned record for each customer, handling out-of-order CRM records."""
    warehouse = warehouse or Warehouse.trial(spark)
    run_available_now(
        customers.latest_customers(stream_source(spark, data_dir, CUSTOMERS), warehouse)
    )
    return warehouse.table_scan(customers.LATEST_CUSTOMERS)


def stream_late_customer_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match the sales of unknown customers with customer records that arrive up to a week before or after them."""
    warehouse = warehouse or Warehouse.trial(spark)
    known_ids = _get_known_customers(warehouse, data_dir, customers.LATE_MATCHES)
    raw_sales, raw_customers = (
        stream_source(spark, data_dir, table)
        for table in (SALES_INCREMENTS, CUSTOMER_INCREMENTS)
    )
    run_available_now(
        customers.stream_late_customer_matches(
            raw_sales, raw_customers, known_ids, warehouse
        )
    )
    return warehouse.table_scan(customers.LATE_MATCHES).drop("week")


def _get_known_customers(warehouse: Warehouse, data_dir: str, table: str) -> DataFrame:
    snapshot = Layers.snapshot_for(warehouse, data_dir).bronze(CUSTOMERS)
    return get_or_create_static_lookup(
        warehouse, f"{table}_customers", lambda: get_distinct_keys(snapshot, "cst_id")
    )
