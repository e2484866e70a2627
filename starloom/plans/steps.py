"""Entry points that run a single pipeline step in isolation on a full table.

Use these to debug an unexpected value in the star schema by inspecting each rule's output per row. Column-level
rules return the row identifier, the raw value, and the transformed value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import codes, dates, measures, text
from starloom.operators import joins, ordering, shaping, versions
from starloom.plans import gold, loads, rules, silver
from starloom.plans.layers import Layers
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_PRODUCTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TEXT_WIDTH,
)
from starloom.session import load_time
from starloom.sources import catalog
from starloom.sources.warehouse import Warehouse


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the silver product versions to the target table's columns, types and text width.

    Oversized strings fail the job instead of being truncated; `enforce_text_width` quarantines such rows upstream.
    """
    return loads.prepare_silver_table(
        Layers.open(spark, data_dir), PRODUCTS, TEXT_WIDTH
    )


def audit_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp audit column to the silver locations."""
    return shaping.add_audit_column(
        Layers.open(spark, data_dir).silver(LOCATIONS), load_time(spark)
    )


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite only the silver demographics table and return it."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = f"silver.{DEMOGRAPHICS}"
    warehouse.full_refresh(
        table, loads.prepare_silver_table(Layers.open(spark, data_dir), DEMOGRAPHICS)
    )
    return warehouse.table_scan(table)


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the current products as the session-scoped view `current_products`, without writing them."""
    catalog.publish_view(
        Layers.open(spark, data_dir).members(DIM_PRODUCTS), "current_products"
    )
    return spark.table("current_products")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the first and last names of the bronze customer records."""
    return shaping.trim_text(
        _raw(spark, data_dir, CUSTOMERS), ["cst_firstname", "cst_lastname"]
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze customer records with a non-null ID."""
    return shaping.drop_null_keys(_raw(spark, data_dir, CUSTOMERS), ["cst_id"])


def decode_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer record's marital status code and decoded label."""
    label = rules.decode_marital_status("cst_material_status")
    return _raw(spark, data_dir, CUSTOMERS).select(
        "cst_id", "cst_material_status", label.alias("marital_status")
    )


def decode_crm_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer record's gender code and decoded label."""
    label = rules.decode_crm_gender("cst_gndr")
    return _raw(spark, data_dir, CUSTOMERS).select(
        "cst_id", "cst_gndr", label.alias("gender")
    )


def split_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product version's key into a category ID and a product number."""
    key_parts = dict(
        zip(("category_id", "product_number"), rules.split_product_key("prd_key"))
    )
    return (
        _raw(spark, data_dir, PRODUCTS)
        .select("prd_id", "prd_key")
        .withColumns(key_parts)
    )


def default_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product version's cost before and after filling nulls with 0."""
    cost = codes.fill_null("prd_cost", 0)
    return _raw(spark, data_dir, PRODUCTS).select(
        "prd_id", "prd_cost", cost.alias("product_cost")
    )


def decode_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product version's product line code and decoded label."""
    label = rules.decode_product_line("prd_line")
    return _raw(spark, data_dir, PRODUCTS).select(
        "prd_id", "prd_line", label.alias("product_line")
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product version's start timestamp to a date."""
    start_date = dates.timestamp_to_date(F.col("prd_start_dt"))
    return _raw(spark, data_dir, PRODUCTS).select(
        "prd_id", "prd_start_dt", start_date.alias("start_date")
    )


def parse_int_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's three integer-encoded dates and their parsed values."""
    parsed_dates = {
        gold.SALES_COLUMN_MAP[name]: dates.parse_int_date(F.col(name))
        for name in silver.SALES_DATES
    }
    return (
        _raw(spark, data_dir, SALES)
        .select("sls_ord_num", *silver.SALES_DATES)
        .withColumns(parsed_dates)
    )


def repair_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's raw measures and repaired amount."""
    return _measures(spark, data_dir).withColumn(
        "sales_amount", measures.repair_amount(*_measure_columns())
    )


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's raw measures and repaired price."""
    return _measures(spark, data_dir).withColumn(
        "sales_price", measures.repair_price(*_measure_columns())
    )


def strip_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the prefix from each demographics ID to get the customer number."""
    customer_number = rules.demographics_customer_number(F.col("cid"))
    return _raw(spark, data_dir, DEMOGRAPHICS).select(
        "cid", customer_number.alias("customer_number")
    )


def null_future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw birth date and its cleaned value, which is null if it falls after the load date."""
    birthdate = dates.null_future_date(F.col("bdate"), load_time(spark))
    return _raw(spark, data_dir, DEMOGRAPHICS).select(
        "cid", "bdate", birthdate.alias("birthdate")
    )


def strip_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country before and after stripping line breaks and surrounding spaces."""
    return _raw(spark, data_dir, LOCATIONS).select(
        "cid", "cntry", text.strip_line_breaks("cntry").alias("stripped")
    )


def decode_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ERP gender value and its decoded label."""
    return _raw(spark, data_dir, DEMOGRAPHICS).select(
        "cid", "gen", rules.decode_erp_gender("gen").alias("gender")
    )


def strip_key_separator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the hyphens from each location ID to get the customer number."""
    customer_number = rules.location_customer_number(F.col("cid"))
    return _raw(spark, data_dir, LOCATIONS).select(
        "cid", customer_number.alias("customer_number")
    )


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country before and after standardization."""
    return _raw(spark, data_dir, LOCATIONS).select(
        "cid", "cntry", rules.standardize_country("cntry").alias("country")
    )


def standardize_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardized maintenance flag of each product version's category."""
    layers = Layers.open(spark, data_dir)
    enriched = gold.enrich_products(layers.silver(PRODUCTS), layers.bronze(CATEGORIES))
    return enriched.select(
        "prd_id", "maintenance", rules.standardize_flag("maintenance").alias("flag")
    )


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (open-ended) silver product versions."""
    return shaping.filter_current_rows(
        Layers.open(spark, data_dir).silver(PRODUCTS), "prd_end_dt"
    )


def source_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CRM gender, ERP gender, and the resolved value used in the gold layer."""
    layers = Layers.open(spark, data_dir)
    joined = gold.with_demographics(
        layers.silver(CUSTOMERS), layers.silver(DEMOGRAPHICS)
    )
    return joined.select(
        "cst_id",
        "cst_gndr",
        "gen",
        codes.coalesce_sources("cst_gndr", "gen").alias("gender"),
    )


def business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver order lines with gold column names, before the surrogate key lookup."""
    return shaping.select_and_rename(
        Layers.open(spark, data_dir).silver(SALES), gold.SALES_COLUMN_MAP
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze record for each customer ID."""
    return versions.get_latest_per_key(
        drop_null_keys(spark, data_dir), ["cst_id"], ["cst_create_date"]
    )


def validity_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze product version with an end date derived from the next version."""
    return silver.with_rebuilt_end(_raw(spark, data_dir, PRODUCTS))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the silver customers in ID order. They match gold if the ERP has no duplicates."""
    return ordering.surrogate_key(
        Layers.open(spark, data_dir).silver(CUSTOMERS), ["cst_id"], "customer_key"
    )


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customers joined with their ERP attributes, before source reconciliation."""
    return gold.enrich_customers(
        *map(Layers.open(spark, data_dir).silver, (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
    )


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all silver product versions, current and historical, with their categories."""
    return gold.enrich_products(
        *map(Layers.open(spark, data_dir).silver, (PRODUCTS, CATEGORIES))
    )


def lookup_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace both natural keys in the silver sales with surrogate keys. Other columns keep their source names."""
    layers = Layers.open(spark, data_dir)
    lookups = [
        joins.KeyLookup(
            layers.gold(table),
            dimension.sales_key,
            dimension.natural_key,
            dimension.surrogate_key,
        )
        for table, dimension in gold.DIMENSIONS.items()
    ]
    return joins.lookup_surrogate_keys(layers.silver(SALES), lookups)


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Layers.open(spark, data_dir).bronze(table)


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir, SALES).select("sls_ord_num", *silver.SALES_MEASURES)


def _measure_columns() -> list[Column]:
    return [F.col(name) for name in silver.SALES_MEASURES]
