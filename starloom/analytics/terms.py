"""Metric definitions and filters shared across reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.functions.text import fold
from starloom.operators.shaping import drop_null_keys, filter_without_pushdown


def count_distinct_orders(order_number_col: str) -> Column:
    """Return an aggregate expression that counts distinct order numbers, ignoring case and padding."""
    return F.count_distinct(fold(order_number_col))


def filter_valid_purchases(sales: DataFrame, before: date | None = None) -> DataFrame:
    """Return cleaned lines with a customer ID and order date, even if the customer or product is not in the CRM."""
    order_lines = drop_null_keys(sales, ["sls_cust_id"]).select(
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        fold("sls_ord_num").alias("order_number"),
        fold("sls_prd_key").alias("product_number"),
        F.col("sls_sales").alias("amount"),
    )
    order_date = F.col("order_date")
    return filter_without_pushdown(
        order_lines,
        order_date < date_literal(before) if before else order_date.isNotNull(),
    )
