"""Market basket analysis. Each order is treated as a set of products, ignoring quantities, dates and amounts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.itemsets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)

MIN_SHARED_ORDERS = 3
MIN_BUNDLE_ORDERS = 10
BUNDLE_INVERSE_MIN_SUPPORT = 2_000


def build_order_baskets(sales: DataFrame) -> Baskets:
    """Group raw or cleaned order lines into one basket of product numbers per order."""
    return Baskets.of(sales, "sls_ord_num", "sls_prd_key")


def products_bought_together(
    baskets: Baskets, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return frequent product pairs with their `lift`, the ratio of observed to expected co-occurrence."""
    pairs = find_frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "orders_both"
    )
    for side in "ab":
        pairs = pairs.join(
            baskets.item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    lift = (
        F.col("orders_both")
        * float(baskets.count)
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def frequent_product_sets(
    baskets: Baskets,
    min_orders: int = MIN_BUNDLE_ORDERS,
    inverse_min_support: int = BUNDLE_INVERSE_MIN_SUPPORT,
) -> DataFrame:
    """Return bundle candidates: itemsets of any size that meet both the minimum order count and minimum support."""
    return find_frequent_itemsets(
        baskets, max(min_orders, math.ceil(baskets.count / inverse_min_support))
    ).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        F.try_divide("baskets", F.lit(baskets.count)).alias("support"),
    )
