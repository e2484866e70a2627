"""Bronze-to-silver transformations, one per table. Only customers and products require a shuffle."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import fill_null
from starloom.functions.dates import null_future_date, parse_int_date, timestamp_to_date
from starloom.functions.measures import is_distinct_from, repair_amount, repair_price
from starloom.operators.shaping import drop_null_keys, trim_text
from starloom.operators.versions import (
    build_scd2_history,
    get_latest_per_key,
    add_validity_end_date,
)
from starloom.plans import rules
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_material_status",
    "cst_gndr",
)
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def clean_table(table: str, raw: DataFrame, as_of: date) -> DataFrame:
    """Apply the matching silver transformation to any of the six bronze tables."""
    transforms = {
        CUSTOMERS: silver_customers,
        PRODUCTS: silver_products,
        SALES: silver_sales,
        DEMOGRAPHICS: partial(silver_demographics, as_of=as_of),
        LOCATIONS: silver_locations,
        CATEGORIES: silver_categories,
    }
    return transforms[table](raw)


def silver_customers(raw: DataFrame) -> DataFrame:
    """Return the latest record per customer id, trimmed and decoded. Ties are broken on the raw values."""
    return clean_customer_records(
        get_latest_per_key(
            drop_null_keys(raw, ["cst_id"]), ["cst_id"], ["cst_create_date"]
        )
    )


def clean_customer_records(customers_df: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender in each CRM customer record."""
    return trim_text(customers_df, ["cst_firstname", "cst_lastname"]).withColumns(
        {
            "cst_material_status": rules.decode_marital_status("cst_material_status"),
            "cst_gndr": rules.decode_crm_gender("cst_gndr"),
        }
    )


def build_customer_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's attributes."""
    dedup_keys = ["cst_id", "cst_create_date"]
    daily_df = clean_customer_records(
        get_latest_per_key(drop_null_keys(raw, dedup_keys), dedup_keys, order_by=[])
    )
    return build_scd2_history(
        daily_df, ["cst_id"], "cst_create_date", CUSTOMER_ATTRIBUTES
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Return all product versions with the key split, the product line decoded and the validity ranges rebuilt."""
    return with_rebuilt_end(raw).select(*clean_product_columns())


def with_rebuilt_end(raw: DataFrame) -> DataFrame:
    """Add the `rebuilt_end` date to raw product rows. Versions are grouped by the full key, including the category."""
    return add_validity_end_date(raw, ["prd_key"], "prd_start_dt", "rebuilt_end")


def clean_product_columns() -> list[Column]:
    """Return the silver product column expressions to select from the output of `with_rebuilt_end`."""
    category_id, short_key = rules.split_product_key("prd_key")
    return [
        F.col("prd_id"),
        category_id.alias("cat_id"),
        short_key.alias("prd_key"),
        F.col("prd_nm"),
        fill_null("prd_cost", 0).alias("prd_cost"),
        rules.decode_product_line("prd_line").alias("prd_line"),
        timestamp_to_date(F.col("prd_start_dt")).alias("prd_start_dt"),
        F.col("rebuilt_end").alias("prd_end_dt"),
    ]


def silver_sales(raw: DataFrame) -> DataFrame:
    """Parse dates and repair measures on every order line. Preserves extra columns and supports streaming input."""
    measures = [F.col(name) for name in SALES_MEASURES]
    parsed_dates = {name: parse_int_date(F.col(name)) for name in SALES_DATES}
    return raw.withColumns(
        {
            **parsed_dates,
            "sls_sales": repair_amount(*measures),
            "sls_price": repair_price(*measures),
        }
    )


def sales_with_repairs(raw: DataFrame) -> DataFrame:
    """Apply `silver_sales`, adding `raw_amount` and the `amount_repaired` and `price_repaired` flags."""
    sales_df = silver_sales(
        raw.withColumns(
            {"raw_amount": F.col("sls_sales"), "raw_price": F.col("sls_price")}
        )
    )
    repair_flags = {
        "amount_repaired": is_distinct_from("raw_amount", "sls_sales"),
        "price_repaired": is_distinct_from("raw_price", "sls_price"),
    }
    return sales_df.withColumns(repair_flags).drop("raw_price")


def silver_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Clean ERP birth dates and genders, and convert ids to CRM customer numbers. Duplicate ids are kept."""
    return raw.withColumns(
        {
            "cid": rules.demographics_customer_number(F.col("cid")),
            "bdate": null_future_date(F.col("bdate"), as_of),
            "gen": rules.decode_erp_gender("gen"),
        }
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Standardize ERP countries and convert ids to CRM customer numbers. Duplicate ids are kept."""
    return raw.withColumns(
        {
            "cid": rules.location_customer_number(F.col("cid")),
            "cntry": rules.standardize_country("cntry"),
        }
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """Standardize the maintenance flag of the ERP product categories."""
    return raw.withColumn("maintenance", rules.standardize_flag("maintenance"))
