"""Incremental merges of CRM deliveries that keep the silver data current without a full reload.

Merged tables are stored in the `live` namespace. Each live table is labelled with its base snapshot and overrides
its silver table until a full load replaces that snapshot. Every merge is atomic and idempotent, so an interrupted
merge can be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.measures import is_distinct_from
from starloom.functions.text import fold
from starloom.operators.joins import join_null_safe
from starloom.operators.ordering import surrogate_key
from starloom.operators.screening import screen
from starloom.operators.shaping import drop_null_keys
from starloom.operators.versions import get_latest_per_key
from starloom.plans import silver
from starloom.schemas import BRONZE_SCHEMAS, CUSTOMERS, PRODUCTS, SALES, TIMESTAMP
from starloom.sources.partitions import (
    ORDER_MONTH,
    partition_by_order_month,
    to_year_month,
    collect_partition_values,
)
from starloom.sources.scratch import materialize
from starloom.sources.sizing import estimate_bytes
from starloom.sources.warehouse import BATCH_COLUMN, Warehouse

LIVE_CUSTOMERS = "live.customers"
LIVE_PRODUCTS = "live.product_versions"
LIVE_SALES = "live.sales"
CUSTOMER_KEYS = "live.customer_keys"
_LIVE_TABLES = {CUSTOMERS: LIVE_CUSTOMERS, PRODUCTS: LIVE_PRODUCTS, SALES: LIVE_SALES}


def is_initialized(warehouse: Warehouse, table: str) -> bool:
    """Return whether a CRM table has a live table based on the warehouse's current snapshot."""
    live_table = _LIVE_TABLES[table]
    return warehouse.exists(live_table) and warehouse.label(
        live_table
    ) == _get_snapshot_id(warehouse, table)


def get_live_table_names(warehouse: Warehouse) -> dict[str, str]:
    """Return the current snapshot's live table names, keyed by silver table name."""
    return {
        table: live_table
        for table, live_table in _LIVE_TABLES.items()
        if is_initialized(warehouse, table)
    }


def read_live_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the tables listed by `get_live_table_names`. Sales has the schema of `silver.sales_with_repairs`."""

    def read_sales(_: Warehouse) -> DataFrame:
        return warehouse.table_scan(LIVE_SALES)

    readers = {
        CUSTOMERS: live_customers,
        PRODUCTS: live_product_versions,
        SALES: read_sales,
    }
    return {
        table: readers[table](warehouse) for table in get_live_table_names(warehouse)
    }


def _get_snapshot_id(warehouse: Warehouse, table: str) -> str | None:
    bronze_table = f"bronze.{table}"
    return (
        warehouse.contents(bronze_table).folder
        if warehouse.exists(bronze_table)
        else None
    )


def init_customers(warehouse: Warehouse, clean_customers_df: DataFrame) -> None:
    """Initialize the live table maintained by `upsert_customers`."""
    warehouse.start_keyed(
        LIVE_CUSTOMERS,
        clean_customers_df,
        ["cst_id"],
        _get_snapshot_id(warehouse, CUSTOMERS),
    )


def live_customers(warehouse: Warehouse) -> DataFrame:
    """Read the cleaned customers, including all merged increments."""
    return warehouse.table_scan(LIVE_CUSTOMERS)


def upsert_customers(warehouse: Warehouse, increments_df: DataFrame) -> DataFrame:
    """Upsert raw customer records, skipping any older than the stored record. Return each changed id's `action`."""
    latest_df = get_latest_per_key(
        drop_null_keys(increments_df, ["cst_id"]),
        ["cst_id"],
        ["cst_create_date", "delivered_at"],
    )
    candidates_df = silver.clean_customer_records(latest_df.drop("delivered_at"))
    record_struct = F.struct(*silver.CUSTOMER_ATTRIBUTES, "cst_create_date")
    stored_df = (
        live_customers(warehouse)
        .join(increments_df, "cst_id", "left_semi")
        .select("cst_id", record_struct.alias("stored"))
    )

    stored_date = F.col("stored.cst_create_date")
    is_not_older = stored_date.isNull() | (F.col("cst_create_date") >= stored_date)
    changes_df = (
        candidates_df.join(stored_df, "cst_id", "left")
        .filter(is_not_older & is_distinct_from(record_struct, "stored"))
        .select(
            *candidates_df.columns,
            F.when(F.isnull("stored"), "inserted").otherwise("updated").alias("action"),
        )
    )
    changes_df = _stage_and_quarantine(
        warehouse,
        changes_df,
        "quarantine.customers_without_id",
        increments_df.filter(F.isnull("cst_id")),
    )
    warehouse.upsert(LIVE_CUSTOMERS, changes_df.drop("action"), ["cst_id"])
    return changes_df.select("cst_id", "action")


def init_product_versions(warehouse: Warehouse, raw_products_df: DataFrame) -> None:
    """Store the table that `merge_product_versions` maintains."""
    versions_df = _clean_versions_with_source(_with_null_delivered_at(raw_products_df))
    warehouse.start_keyed(
        LIVE_PRODUCTS, versions_df, ["product"], _get_snapshot_id(warehouse, PRODUCTS)
    )


def live_product_versions(warehouse: Warehouse) -> DataFrame:
    """Read the cleaned product versions, including all merged increments."""
    return (
        warehouse.table_scan(LIVE_PRODUCTS)
        .filter("source IS NOT NULL")
        .drop("product", "source")
    )


def merge_product_versions(warehouse: Warehouse, increments_df: DataFrame) -> None:
    """Upsert product versions by id and recompute the validity ranges of the affected products.

    Stored and incoming versions are deduplicated together, so replaying an old delivery is a no-op. A backdated or
    re-keyed version changes the end dates of its old and new adjacent versions. Only affected products are written.
    """
    stored_df = warehouse.table_scan(LIVE_PRODUCTS).filter("source IS NOT NULL")
    incoming_df = drop_null_keys(increments_df, ["prd_id"])
    matched_df = materialize(
        stored_df.select("source.*").join(incoming_df, "prd_id", "left_semi")
    )
    candidates_df = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
        matched_df.withColumn("is_new", F.lit(False))
    )
    latest_df = (
        get_latest_per_key(candidates_df, ["prd_id"], ["delivered_at"])
        .filter("is_new")
        .drop("is_new")
    )
    latest_df = _stage_and_quarantine(
        warehouse,
        latest_df,
        "quarantine.product_versions_without_id",
        increments_df.filter(F.isnull("prd_id")),
    )
    replaced_df = matched_df.join(latest_df, "prd_id", "left_semi")
    affected_products_df = materialize(
        replaced_df.unionByName(latest_df)
        .select(fold("prd_key").alias("product"))
        .distinct()
    )

    affected_versions_df = join_null_safe(
        stored_df, affected_products_df, ["product"], "left_semi"
    ).select("source.*")
    rebuilt_df = _clean_versions_with_source(
        affected_versions_df.join(latest_df, "prd_id", "left_anti").unionByName(
            latest_df
        )
    )
    # Each product also gets a row with a null source, which acts as a tombstone if it has no versions left.
    warehouse.upsert(
        LIVE_PRODUCTS,
        rebuilt_df.unionByName(affected_products_df, allowMissingColumns=True),
        ["product"],
    )


def _clean_versions_with_source(raw_df: DataFrame) -> DataFrame:
    """Clean product versions, keeping the raw row in `source` because ordering depends on values lost in cleaning."""
    source_struct = F.struct(*BRONZE_SCHEMAS[PRODUCTS].names, "delivered_at").alias(
        "source"
    )
    product_key = fold("prd_key").alias("product")
    return silver.with_rebuilt_end(raw_df).select(
        *silver.clean_product_columns(), product_key, source_struct
    )


def _with_null_delivered_at(snapshot_df: DataFrame) -> DataFrame:
    return snapshot_df.withColumn("delivered_at", F.lit(None).cast(TIMESTAMP))


def init_sales(warehouse: Warehouse, raw_sales_df: DataFrame) -> None:
    """Store the table that `merge_sales_orders` maintains, by order month. Each line remembers its repairs."""
    cleaned_df = silver.sales_with_repairs(_with_null_delivered_at(raw_sales_df))
    partitioned_df = partition_by_order_month(
        cleaned_df, "sls_order_dt", estimate_bytes(raw_sales_df)
    )
    warehouse.full_refresh(
        LIVE_SALES, partitioned_df, ORDER_MONTH, _get_snapshot_id(warehouse, SALES)
    )


def read_live_sales(warehouse: Warehouse) -> DataFrame:
    """Read the cleaned order lines, including all merged increments. `delivered_at` is null for snapshot rows."""
    return warehouse.table_scan(
        LIVE_SALES, [*BRONZE_SCHEMAS[SALES].names, "delivered_at"]
    )


def merge_sales_orders(warehouse: Warehouse, increments_df: DataFrame) -> None:
    """Upsert whole orders from their latest delivery, rewriting only the month partitions that gain or lose lines.

    An order may have moved from any month, so the stored order numbers are scanned once. A delivery that is no
    newer than an order's stored lines is ignored. For a large table, only lines that may match an incoming order
    are shuffled.
    """
    order_key = fold("sls_ord_num")
    latest_df = (
        increments_df.groupBy(order_key.alias("order_id"))
        .agg(F.max("delivered_at").alias("latest_at"))
        .dropna()
    )
    null_key_df = increments_df.filter(F.isnull("sls_ord_num"))
    latest_df = _stage_and_quarantine(
        warehouse, latest_df, "quarantine.sales_without_order_number", null_key_df
    )

    stored_df, _ = screen(
        warehouse.table_scan(LIVE_SALES), order_key, latest_df, F.col("order_id")
    )
    stored_orders_df = (
        stored_df.join(latest_df, order_key == F.col("order_id"), "left_semi")
        .groupBy("sls_ord_num", ORDER_MONTH)
        .agg(F.max("delivered_at").alias("stored_at"))
    )
    is_newer = F.isnull("stored_at") | (F.col("stored_at") < F.col("latest_at"))
    changed_orders_df = materialize(
        latest_df.join(stored_orders_df, order_key == F.col("order_id"), "left")
        .filter(is_newer)
        .select(
            "order_id",
            "latest_at",
            F.isnotnull("sls_ord_num").alias("is_stored"),
            ORDER_MONTH,
        )
    )

    matches_order = order_key == F.col("order_id")
    incoming_df = increments_df.join(
        changed_orders_df,
        matches_order & (F.col("delivered_at") == F.col("latest_at")),
        "left_semi",
    )
    incoming_df = silver.sales_with_repairs(incoming_df).withColumn(
        ORDER_MONTH, to_year_month("sls_order_dt")
    )
    months_df = incoming_df.select(ORDER_MONTH).union(
        changed_orders_df.filter("is_stored").select(ORDER_MONTH)
    )
    if affected_months := collect_partition_values(months_df, ORDER_MONTH):
        affected_df = warehouse.table_scan(LIVE_SALES, partitions=affected_months)
        candidates_df, unchanged_df = screen(
            affected_df, order_key, changed_orders_df, F.col("order_id")
        )
        retained_df = unchanged_df.unionByName(
            candidates_df.join(changed_orders_df, matches_order, "left_anti")
        )
        merged_df = partition_by_order_month(
            retained_df.unionByName(incoming_df),
            "sls_order_dt",
            estimate_bytes(affected_df),
        )
        warehouse.replace_partitions(
            LIVE_SALES, merged_df, ORDER_MONTH, affected_months
        )


def read_customer_keys(warehouse: Warehouse) -> DataFrame:
    """Read the mapping from customer id to stable surrogate key."""
    return warehouse.table_scan(CUSTOMER_KEYS).drop(BATCH_COLUMN)


def extend_customer_keys(warehouse: Warehouse, raw_customers_df: DataFrame) -> None:
    """Assign the next available surrogate keys to new customer ids, ordered by first delivery time and then id.

    The mapping is append-only, so keys never change. Snapshot records do not need a `delivered_at` column.
    """
    delivered_at = (
        F.col("delivered_at")
        if "delivered_at" in raw_customers_df.columns
        else F.lit(None).cast(TIMESTAMP)
    )
    ids_df = (
        drop_null_keys(raw_customers_df, ["cst_id"])
        .groupBy(F.col("cst_id").alias("customer_id"))
        .agg(F.min(delivered_at).alias("first_delivered_at"))
    )
    stored_key_count = 0
    if warehouse.exists(CUSTOMER_KEYS):
        stored_keys_df = read_customer_keys(warehouse)
        ids_df = ids_df.join(stored_keys_df, "customer_id", "left_anti")
        stored_key_count = stored_keys_df.count()
    new_keys_df = surrogate_key(
        ids_df,
        ["first_delivered_at", "customer_id"],
        "customer_key",
        start=stored_key_count + 1,
    )
    warehouse.append(
        CUSTOMER_KEYS,
        new_keys_df.select("customer_id", "customer_key", "first_delivered_at"),
    )


def _stage_and_quarantine(
    warehouse: Warehouse,
    valid_df: DataFrame,
    quarantine_table: str,
    invalid_df: DataFrame,
) -> DataFrame:
    """Materialize and return the merge input while concurrently appending null-key rows to a quarantine table."""

    def quarantine_invalid_rows() -> None:
        new_rejects_df = invalid_df
        if warehouse.exists(quarantine_table):
            new_rejects_df = new_rejects_df.exceptAll(
                warehouse.table_scan(quarantine_table, new_rejects_df.columns)
            )
        warehouse.append(quarantine_table, new_rejects_df)

    return run_concurrently(
        warehouse.spark,
        {"usable": lambda: materialize(valid_df), "unusable": quarantine_invalid_rows},
    )["usable"]
