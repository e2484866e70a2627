"""The gold star schema, built from silver tables: two dimensions with gap-free surrogate keys, and the sales fact."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import coalesce_sources
from starloom.functions.text import fold
from starloom.operators.joins import (
    KeyLookup,
    normalize_key,
    lookup_join,
    lookup_surrogate_keys,
    get_hot_key_rows,
)
from starloom.operators.ordering import surrogate_key
from starloom.operators.shaping import select_and_rename, filter_current_rows
from starloom.operators.spreading import find_skewed_keys
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD_SCHEMAS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
)

# Map source column names to star schema column names.
CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_material_status": "marital_status",
    "cst_gndr": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "sub_category",
    "maintenance": "maintenance",
    "prd_cost": "product_cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "sales_quantity",
    "sls_price": "sales_price",
}

FACT_COLUMNS = tuple(GOLD_SCHEMAS[FACT_SALES].names)


def with_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add the ERP's `bdate` and `gen` to silver customers."""
    return lookup_join(
        customers, demographics.select("cid", "bdate", "gen"), "cst_key", "cid"
    ).drop("cid")


def enrich_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add the ERP's `bdate`, `gen` and `cntry` to silver customers."""
    # The trimmed join key matches the same rows but forces a separate shuffle for the second join. With a shared
    # shuffle, AQE would split skewed partitions in neither join, sending all blank customer numbers to one task.
    enriched = with_demographics(customers, demographics).withColumn(
        "number", F.rtrim("cst_key")
    )
    return lookup_join(
        enriched, locations.select("cid", "cntry"), "number", "cid"
    ).drop("number", "cid")


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the ERP's `cat`, `subcat` and `maintenance` to silver product versions."""
    return lookup_join(
        products,
        categories.select("id", "cat", "subcat", "maintenance"),
        "cat_id",
        "id",
    ).drop("id")


def customer_members(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension rows without surrogate keys. The CRM takes precedence for gender."""
    enriched = enrich_customers(customers, demographics, locations)
    return select_and_rename(
        enriched.withColumn("cst_gndr", coalesce_sources("cst_gndr", "gen")),
        CUSTOMER_COLUMN_MAP,
    )


def product_members(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension rows without surrogate keys, from current versions only."""
    return select_and_rename(
        enrich_products(filter_current_rows(products, "prd_end_dt"), categories),
        PRODUCT_COLUMN_MAP,
    )


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension, with surrogate keys ordered by customer id."""
    return surrogate_key(
        customer_members(customers, demographics, locations),
        ["customer_id"],
        "customer_key",
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the dimension of current products, with surrogate keys ordered by start date and product number."""
    return surrogate_key(
        product_members(products, categories),
        ["start_date", fold("product_number")],
        "product_key",
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension's key columns, silver source tables, and builder functions with and without surrogate keys."""

    sales_key: str
    natural_key: str
    surrogate_key: str
    sources: tuple[str, ...]
    members: Callable[..., DataFrame]
    numbered: Callable[..., DataFrame]


DIMENSIONS = {
    DIM_PRODUCTS: Dimension(
        sales_key="sls_prd_key",
        natural_key="product_number",
        surrogate_key="product_key",
        sources=(PRODUCTS, CATEGORIES),
        members=product_members,
        numbered=dim_products,
    ),
    DIM_CUSTOMERS: Dimension(
        sales_key="sls_cust_id",
        natural_key="customer_id",
        surrogate_key="customer_key",
        sources=(CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
        members=customer_members,
        numbered=dim_customers,
    ),
}


def with_surrogate_keys(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the given dimensions' surrogate keys to silver order lines and apply the star schema column names."""
    lookups = [
        KeyLookup(
            dimensions[table],
            dimension.sales_key,
            dimension.natural_key,
            dimension.surrogate_key,
        )
        for table, dimension in DIMENSIONS.items()
        if table in dimensions
    ]
    return lookup_surrogate_keys(
        sales.drop(LOAD_TIMESTAMP_COLUMN), lookups
    ).withColumnsRenamed(SALES_COLUMN_MAP)


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the sales fact from silver order lines and the surrogate keys of both dimensions.

    Each line references the current version of its product, regardless of order date. No lines are dropped.
    Extra columns are kept after the fact columns. Streaming input is supported.
    """
    fact = with_surrogate_keys(
        sales, {DIM_PRODUCTS: products, DIM_CUSTOMERS: customers}
    )
    return fact.select(
        *FACT_COLUMNS, *(name for name in fact.columns if name not in FACT_COLUMNS)
    )


def with_products(
    sales: DataFrame, products: DataFrame, crowded: DataFrame | None = None
) -> DataFrame:
    """Join each row to every product dimension row whose product number matches its `sls_prd_key`."""
    return lookup_join(sales, products, "sls_prd_key", "product_number", crowded)


def denormalize_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the fact rows with all given dimension columns, using two joins instead of four.

    If the product dimension is too large to broadcast, its hot-key rows can still be broadcast. The matching order
    lines are then shuffled only for the customer join, before the product columns are added.
    """
    skewed_customer_keys = find_skewed_keys(
        customers, [normalize_key(customers, "customer_id")]
    )

    def with_customers(order_lines: DataFrame) -> DataFrame:
        return lookup_join(
            order_lines, customers, "sls_cust_id", "customer_id", skewed_customer_keys
        )

    hot_key_info = get_hot_key_rows(sales, products, "sls_prd_key", "product_number")
    if hot_key_info is None:
        joined = with_customers(with_products(sales, products))
    else:
        hot_products, skewed_product_keys = hot_key_info
        join_condition = fold("sls_prd_key") == fold("product_number")
        hot_sales, other_sales = (
            sales.join(hot_products, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        hot_sales = with_products(with_customers(hot_sales), hot_products)
        joined = with_customers(
            with_products(other_sales, products, skewed_product_keys)
        ).unionByName(hot_sales)
    return joined.drop(
        "sls_prd_key", "sls_cust_id", LOAD_TIMESTAMP_COLUMN
    ).withColumnsRenamed(SALES_COLUMN_MAP)
