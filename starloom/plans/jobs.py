"""Entry points for building, loading and maintaining the warehouse.

Each job takes a Spark session and an input directory. Jobs that write tables also take a target warehouse; if it is
omitted, they use a temporary warehouse that lasts for the lifetime of the application.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.operators.shaping import union_all
from starloom.plans import gold, loads, merges, refresh, silver
from starloom.plans.layers import Layers
from starloom.plans.load_report import LoadFailed
from starloom.plans.star_updates import update_star
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMER_INCREMENTS,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD_SCHEMAS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCT_INCREMENTS,
    PRODUCTS,
    SALES,
    SALES_INCREMENTS,
)
from starloom.sources.extracts import (
    MAX_REJECTS_PER_CHUNK,
    MissingExtract,
    get_accepted_lines,
    get_table_lines,
    read_delivery,
    get_rejected_lines,
)
from starloom.sources.tables import read_source, create_small_df
from starloom.sources.warehouse import Warehouse

STAR_ATTRIBUTES = (
    "customer_id",
    "country",
    "gender",
    "birthdate",
    "product_number",
    "category",
    "product_cost",
)
MART_CUSTOMER_ATTRIBUTES = (
    "customer_id",
    "country",
    "marital_status",
    "gender",
    "birthdate",
)
MART_PRODUCT_ATTRIBUTES = (
    "product_number",
    "product_name",
    "category",
    "sub_category",
    "product_line",
    "product_cost",
)
MART_ATTRIBUTES = MART_CUSTOMER_ATTRIBUTES + MART_PRODUCT_ATTRIBUTES
STRICT_REJECT_LIMIT = 5


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CRM record for each customer, trimmed and decoded."""
    return Layers.open(spark, data_dir).silver(CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version, with its key split, product line decoded and validity range recomputed."""
    return Layers.open(spark, data_dir).silver(PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line, with parsed dates and repaired amounts and prices."""
    return Layers.open(spark, data_dir).silver(SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP birth dates and genders, keyed by CRM customer number."""
    return Layers.open(spark, data_dir).silver(DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP countries, keyed by CRM customer number."""
    return Layers.open(spark, data_dir).silver(LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP product categories, with a normalized maintenance flag."""
    return Layers.open(spark, data_dir).silver(CATEGORIES)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer."""
    return silver.build_customer_history(Layers.open(spark, data_dir).bronze(CUSTOMERS))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, built from the CRM and both ERP tables."""
    return Layers.open(spark, data_dir).gold(DIM_CUSTOMERS)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension of current products, with their categories."""
    return Layers.open(spark, data_dir).gold(DIM_PRODUCTS)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact: silver order lines with the surrogate keys of both dimensions."""
    return Layers.open(spark, data_dir).gold(FACT_SALES)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of a delivery's customer extract into typed rows, each with its chunk and line number."""
    return get_accepted_lines(
        get_table_lines(read_delivery(spark, data_dir), CUSTOMERS),
        BRONZE_SCHEMAS[CUSTOMERS],
    )


def csv_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine every line of a delivery that doesn't match its table's schema, without loading anything."""
    warehouse = warehouse or Warehouse.trial(spark)
    delivery = read_delivery(spark, data_dir)
    rejects = union_all(
        get_rejected_lines(get_table_lines(delivery, table), schema)
        for table, schema in BRONZE_SCHEMAS.items()
    )
    warehouse.full_refresh("quarantine.extract_lines", rejects)
    return warehouse.table_scan("quarantine.extract_lines")


def table_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write only the silver sales table, then read its main columns back by table name."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = f"silver.{SALES}"
    warehouse.full_refresh(
        table, loads.prepare_silver_table(Layers.open(spark, data_dir), SALES)
    )
    return warehouse.table_scan(
        table,
        [
            "sls_ord_num",
            "sls_prd_key",
            "sls_order_dt",
            "sls_sales",
            LOAD_TIMESTAMP_COLUMN,
        ],
    )


def load_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the six bronze tables from a delivery, and return a per-table load report."""
    report = loads.load_bronze(
        warehouse or Warehouse.trial(spark), read_delivery(spark, data_dir)
    )
    return report.to_frame(spark).select(
        "load_order", "table_name", "status", "rows_loaded", "rows_rejected", "error"
    )


def load_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the six silver tables from bronze, and return a per-table load report."""
    layers = Layers.open(spark, data_dir, through="bronze")
    report = (
        loads.load_silver(warehouse or Warehouse.trial(spark), layers)
        .raise_on_failure()
        .to_frame(spark)
    )
    return report.select(
        "load_order",
        "table_name",
        "rows_read",
        "rows_loaded",
        "null_cells",
        LOAD_TIMESTAMP_COLUMN,
    )


def publish_gold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the star schema for SQL users, and return its column catalog."""
    return loads.publish_gold(
        warehouse or Warehouse.trial(spark),
        Layers.open(spark, data_dir, through="silver"),
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and validate all three layers from a delivery, with no reject limit, and return the denormalized sales.

    An incomplete delivery publishes nothing and returns an empty DataFrame.
    """
    delivery = read_delivery(spark, data_dir)
    try:
        layers = refresh.refresh_warehouse(
            warehouse or Warehouse.trial(spark), delivery, max_rejects=None
        )
    except LoadFailed as exc:
        if not isinstance(exc.__cause__, MissingExtract):
            raise
        fields = {
            field.name: field for schema in GOLD_SCHEMAS.values() for field in schema
        }
        return create_small_df(
            spark,
            [],
            StructType(
                [fields[name] for name in (*gold.FACT_COLUMNS, *STAR_ATTRIBUTES)]
            ),
        )
    return _select_star_columns(layers)


def resume_failed_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load a delivery over existing bronze tables with a strict reject limit, then resume with the default limit.

    Returns each table's status and the row count visible to readers after each of the two runs.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    loads.import_bronze(warehouse, Layers.open(spark, data_dir)).raise_on_failure()
    delivery = read_delivery(spark, data_dir)
    delivery_id = uuid.uuid4().hex
    results = []
    for run_no, reject_limit in enumerate(
        [STRICT_REJECT_LIMIT, MAX_REJECTS_PER_CHUNK], start=1
    ):
        report = loads.load_bronze(warehouse, delivery, reject_limit, delivery_id)
        results += [
            warehouse.table_scan(f"bronze.{table}").select(
                F.lit(run_no).alias("run_no"),
                F.lit(table).alias("table_name"),
                F.lit(load.status).alias("status"),
                F.count("*").alias("rows_visible"),
            )
            for table, load in report.tables.items()
        ]
    return union_all(results)


def sales_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the star schema as one denormalized table for reporting tools, partitioned by order year."""
    warehouse = warehouse or Warehouse.trial(spark)
    mart = Layers.open(spark, data_dir).mart(
        "product_key", "customer_key", *MART_ATTRIBUTES
    )
    warehouse.full_refresh(
        "mart.sales",
        mart.select(*gold.FACT_COLUMNS, "order_year", *MART_ATTRIBUTES),
        "order_year",
    )
    return warehouse.table_scan("mart.sales")


def upsert_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert customer increments into the silver table, initializing it from the snapshot if needed."""
    warehouse = warehouse or Warehouse.trial(spark)
    if not merges.is_initialized(warehouse, CUSTOMERS):
        merges.init_customers(
            warehouse, _get_bronze_snapshot(warehouse, data_dir).silver(CUSTOMERS)
        )
    actions = merges.upsert_customers(
        warehouse, read_source(spark, data_dir, CUSTOMER_INCREMENTS)
    )
    return (
        merges.live_customers(warehouse)
        .join(actions, "cst_id", "left")
        .fillna({"action": "unchanged"})
    )


def merge_product_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge new, corrected and backdated product versions into the stored history, initialized from the snapshot."""
    warehouse = warehouse or Warehouse.trial(spark)
    if not merges.is_initialized(warehouse, PRODUCTS):
        merges.init_product_versions(
            warehouse, _get_bronze_snapshot(warehouse, data_dir).bronze(PRODUCTS)
        )
    merges.merge_product_versions(
        warehouse, read_source(spark, data_dir, PRODUCT_INCREMENTS)
    )
    return merges.live_product_versions(warehouse)


def merge_sales_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge new, late-arriving and corrected orders into the silver sales table, initialized from the snapshot."""
    warehouse = warehouse or Warehouse.trial(spark)
    if not merges.is_initialized(warehouse, SALES):
        merges.init_sales(
            warehouse, _get_bronze_snapshot(warehouse, data_dir).bronze(SALES)
        )
    merges.merge_sales_orders(warehouse, read_source(spark, data_dir, SALES_INCREMENTS))
    return merges.read_live_sales(warehouse)


def stable_customer_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain one stable surrogate key per customer id, assigning the next available keys to new ids."""
    warehouse = warehouse or Warehouse.trial(spark)
    if not warehouse.exists(merges.CUSTOMER_KEYS):
        merges.extend_customer_keys(
            warehouse, _get_bronze_snapshot(warehouse, data_dir).bronze(CUSTOMERS)
        )
    merges.extend_customer_keys(
        warehouse, read_source(spark, data_dir, CUSTOMER_INCREMENTS)
    )
    return merges.read_customer_keys(warehouse)


MERGES = (upsert_customers, merge_product_versions, merge_sales_orders)


def refresh_from_increments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all CRM increments, publish the star schema without a full reload, and return the denormalized sales.

    On subsequent runs, dimension rows keep their surrogate keys, and only changed months of the fact are rewritten.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    run_concurrently(
        spark, {merge: partial(merge, spark, data_dir, warehouse) for merge in MERGES}
    )
    update_star(
        warehouse,
        Layers.snapshot_for(warehouse, data_dir, through="silver").with_merges_of(
            warehouse
        ),
    )
    return _select_star_columns(Layers.stored_in(warehouse))


def _get_bronze_snapshot(warehouse: Warehouse, data_dir: str) -> Layers:
    return Layers.snapshot_for(warehouse, data_dir, through="bronze")


def _select_star_columns(layers: Layers) -> DataFrame:
    return layers.mart("product_key", "customer_key", *STAR_ATTRIBUTES).select(
        *gold.FACT_COLUMNS, *STAR_ATTRIBUTES
    )
