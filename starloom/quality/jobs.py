"""Data quality entry points. Each takes a Spark session and a directory of raw tables or a warehouse root.

Checks return violations, so an empty result means the check passed. Jobs that write tables also accept a target
warehouse and fall back to a trial warehouse if none is given.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators import checks, profiles
from starloom.operators.shaping import union_with_label
from starloom.plans import jobs as plans
from starloom.plans.gold import DIMENSIONS
from starloom.plans.layers import Layers
from starloom.quality import audits, drift, outliers, suite, widths
from starloom.quality.reports import run_quality_report
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMER_INCREMENTS,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOCATIONS,
    PRODUCT_INCREMENTS,
    PRODUCTS,
    SALES,
    SALES_INCREMENTS,
)
from starloom.sources.extracts import get_accepted_lines, get_table_lines, read_delivery
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_source
from starloom.sources.warehouse import Warehouse


def bronze_quality_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all bronze checks, write the findings and profiles, and return a pass/fail report."""
    return run_quality_report(
        warehouse or Warehouse.trial(spark), Layers.open(spark, data_dir), "bronze"
    )


def silver_quality_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all silver checks to report issues that remain after cleansing."""
    return run_quality_report(
        warehouse or Warehouse.trial(spark), Layers.open(spark, data_dir), "silver"
    )


def gold_quality_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the gold layer for duplicate dimension members, orphan fact rows and source conflicts."""
    return run_quality_report(
        warehouse or Warehouse.trial(spark), Layers.open(spark, data_dir), "gold"
    ).drop("table_name")


def profile_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical columns in each layer."""
    return suite.union_results_by_target(
        suite.find_inspections(suite.profile_domain), Layers.open(spark, data_dir)
    )


def profile_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ERP gender value lengths before and after cleansing to detect padding and line breaks."""
    return suite.union_results_by_target(
        suite.find_inspections(suite.profile_lengths), Layers.open(spark, data_dir)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, maximum text length and approximate distinct count per bronze column, in one pass per table."""
    layers = Layers.open(spark, data_dir)
    return union_with_label(
        {
            table: profiles.profile_columns(layers.bronze(table))
            for table in BRONZE_SCHEMAS
        },
        "table_name",
    )


def preview_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each country and maintenance flag value is standardized, to review the mappings before a load."""
    return suite.union_results_by_target(
        suite.find_inspections(suite.preview_mapping), Layers.open(spark, data_dir)
    )


def preview_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid bronze amounts and prices alongside the repaired values a load would write."""
    return suite.get_single_inspection(suite.preview_repair).run(
        Layers.open(spark, data_dir)
    )


def preview_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Preview the rows a delivery would keep, remove and add in each bronze table, to catch truncated extracts."""
    layers = Layers.snapshot_for(warehouse or Warehouse.trial(spark), data_dir)
    delivery = read_delivery(spark, data_dir)
    changes = {
        table: profiles.preview_replacement(
            layers.bronze(table),
            get_accepted_lines(get_table_lines(delivery, table), schema),
        )
        for table, schema in BRONZE_SCHEMAS.items()
    }
    return union_with_label(changes, "table_name")


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CRM and ERP genders for the same customers and show the resolved value."""
    pair_counts = suite.count_gender_pairs(Layers.open(spark, data_dir))
    return profiles.reconcile_sources(
        pair_counts, *suite.GENDERS, "gender", rows=F.col("pairs")
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or null customer and product IDs."""
    return suite.union_results_by_target(
        suite.find_inspections(suite.check_primary_key), Layers.open(spark, data_dir)
    )


def check_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys, names and labels with a leading space."""
    layers = Layers.open(spark, data_dir)
    findings = {
        f"{check.layer}.{check.table}": check.run(layers).select("column_name", "value")
        for check in suite.find_inspections(suite.check_untrimmed)
    }
    return union_with_label(findings, "table").select(
        F.concat_ws(".", "table", "column_name").alias("target"), "value"
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with a negative or null cost after cleansing."""
    findings = suite.get_single_inspection(suite.check_non_negative).run(
        Layers.open(spark, data_dir)
    )
    return findings.select("prd_id", "prd_key", "prd_cost")


def check_int_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze sales dates that are zero, malformed or out of range."""
    return suite.get_single_inspection(suite.check_int_date).run(
        Layers.open(spark, data_dir)
    )


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver order lines whose order date is after the ship date or due date."""
    return suite.get_single_inspection(suite.check_date_order).run(
        Layers.open(spark, data_dir)
    )


def check_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combinations of amount, quantity and price that are still inconsistent after repair."""
    return suite.get_single_inspection(suite.check_measures).run(
        Layers.open(spark, data_dir)
    )


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range birth dates, before and after cleansing."""
    return suite.union_results_by_target(
        suite.find_inspections(suite.check_date_range), Layers.open(spark, data_dir)
    )


def check_hidden_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze countries and maintenance flags that contain line breaks or leading spaces."""
    return suite.union_results_by_target(
        suite.find_inspections(suite.check_hidden_characters),
        Layers.open(spark, data_dir),
    )


def check_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP rows with no CRM match, using NOT IN semantics: empty if any CRM customer number is null."""
    return _find_unmatched_erp_rows(Layers.open(spark, data_dir), null_aware=True)


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP rows with no matching customer, even if some CRM customer numbers are null."""
    return _find_unmatched_erp_rows(Layers.open(spark, data_dir), null_aware=False)


def _find_unmatched_erp_rows(layers: Layers, null_aware: bool) -> DataFrame:
    erp_keys = {
        table: suite.normalize_erp_customer_numbers(layers.bronze(table), table).select(
            "raw_cid", "cid"
        )
        for table in (DEMOGRAPHICS, LOCATIONS)
    }
    customers = layers.silver(CUSTOMERS)
    return checks.check_unmatched_keys(
        union_with_label(erp_keys, "table_name"),
        "cid",
        customers,
        "cst_key",
        null_aware,
    )


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and products with duplicate dimension rows, which cause fan-out when joined to sales."""
    layers = Layers.open(spark, data_dir)
    duplicates = {
        table: checks.check_join_fanout(
            layers.members(table), [dimension.natural_key]
        ).select(
            F.col(dimension.natural_key).cast("string").alias("key_value"), "row_count"
        )
        for table, dimension in DIMENSIONS.items()
    }
    return union_with_label(duplicates, "dimension")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with no matching product or no matching customer."""
    layers = Layers.open(spark, data_dir)
    fact = layers.gold(FACT_SALES)
    if not layers.is_stored("gold"):
        # Keys that were just looked up always match a dimension row, so only rows with a null key need rejoining.
        fact = materialize(fact.filter(suite.lacks_a_key()))
    products = layers.gold(DIM_PRODUCTS).select(
        "product_key", "product_number", "product_name"
    )
    customers = layers.gold(DIM_CUSTOMERS).select(
        "customer_key", "customer_id", "customer_number"
    )
    dimensions = {
        "product": (products, "product_key"),
        "customer": (customers, "customer_key"),
    }
    return checks.check_foreign_keys(fact, dimensions)


def unknown_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue for each customer and product key missing from the dimensions, to prioritize fixes."""
    layers = Layers.open(spark, data_dir)
    sales = layers.silver(SALES)
    impacts = {
        table: audits.summarize_unknown_key_impact(
            sales, dimension.sales_key, layers.members(table), dimension.natural_key
        )
        for table, dimension in DIMENSIONS.items()
    }
    return union_with_label(impacts, "dimension")


def check_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lines have conflicting customers or order dates, or duplicate products."""
    return audits.check_order_consistency(Layers.open(spark, data_dir).silver(SALES))


def check_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose CRM validity range is inverted, overlaps, has a gap or is wrongly open/closed."""
    return audits.check_version_ranges(Layers.open(spark, data_dir).bronze(PRODUCTS))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales row counts and amounts across the bronze, silver and gold layers."""
    layers = Layers.open(spark, data_dir)
    return audits.reconcile_layers(layers.sales_with_repairs(), layers.mart())


def check_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose quantity or price is an outlier relative to the product's median."""
    return outliers.check_sales_outliers(Layers.open(spark, data_dir).silver(SALES))


def check_gold_drift(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return customers, products and orders that differ between the published gold and current silver tables.

    A warehouse passed as `warehouse` or `data_dir` is never modified. For a directory of raw tables, the job publishes
    the snapshot to a trial warehouse and merges the increments, showing how much drift they would cause.
    """
    warehouse = warehouse or Warehouse(spark, data_dir)
    if not warehouse.publication("gold"):
        warehouse = Warehouse.trial(spark)
        steps = (plans.publish_gold, *plans.MERGES)
        run_concurrently(
            spark, {step: partial(step, spark, data_dir, warehouse) for step in steps}
        )
    current_layers = Layers.snapshot_for(
        warehouse, data_dir, through="silver"
    ).with_merges_of(warehouse)
    return drift.check_gold_drift(Layers.published_in(warehouse), current_layers)


def enforce_text_width(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write bronze and incremental rows that fit the declared text width, and quarantine the rest untruncated."""
    layers = Layers.open(spark, data_dir)
    increment_tables = (CUSTOMER_INCREMENTS, PRODUCT_INCREMENTS, SALES_INCREMENTS)
    tables = {table: layers.bronze(table) for table in BRONZE_SCHEMAS}
    tables |= {table: read_source(spark, data_dir, table) for table in increment_tables}
    return widths.enforce_text_width(warehouse or Warehouse.trial(spark), tables)


def quarantine_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the valid order lines, quarantine the rest, and return the quarantined lines with all their reasons."""
    warehouse = warehouse or Warehouse.trial(spark)
    layers = Layers.open(spark, data_dir)
    audits.quarantine_sales(
        warehouse,
        layers.silver(SALES),
        layers.silver(PRODUCTS),
        layers.silver(CUSTOMERS),
    )
    return warehouse.table_scan(audits.QUARANTINED_SALES)


def relink_orphan_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return orphan sales and whether late-arriving customers or products resolve them."""
    layers = Layers.snapshot_for(warehouse or Warehouse.trial(spark), data_dir)
    snapshot = (layers.bronze(table) for table in (SALES, CUSTOMERS, PRODUCTS))
    increments = (
        read_source(spark, data_dir, table)
        for table in (CUSTOMER_INCREMENTS, PRODUCT_INCREMENTS)
    )
    return audits.relink_orphan_sales(*snapshot, *increments)
