"""Customer behaviour reports. `sales` holds cleaned order lines; `mart` is the denormalized fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.analytics.terms import count_distinct_orders, filter_valid_purchases
from starloom.functions.dates import date_literal, month_index, month_start
from starloom.functions.measures import safe_divide, total
from starloom.functions.text import fold
from starloom.operators.joins import join_null_safe
from starloom.operators.ordering import add_quantile_scores
from starloom.sources.scratch import materialize
from starloom.sources.sizing import scale_hash_tasks, estimate_hash_tasks

RFM_LEVELS = 5
TOP_CUSTOMERS = 10


def customer_report(
    order_lines: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return purchase metrics for each customer dimension row, including customers with no orders.

    `order_lines` and `customers` share the join key `member`, as returned by `Layers.sales_by_member`.
    """
    return (
        customers.select("member", "customer_key", "customer_id", "country")
        .join(materialize(_aggregate_customer_metrics(order_lines)), "member", "left")
        .drop("member")
        .fillna(0, ["orders", "products", "quantity", "revenue"])
        .withColumns(
            {
                "recency_days": F.datediff(date_literal(as_of), "last_order"),
                "average_order_value": F.try_divide("revenue", "orders"),
            }
        )
    )


def _aggregate_customer_metrics(order_lines: DataFrame) -> DataFrame:
    """Compute totals and exact distinct order and product counts per dimension member.

    Two distinct counts in one aggregation hash every line three times in the scan task, regardless of partition size.
    Instead, orders and products are repartitioned according to the input size before they are deduplicated.
    """
    # Salt to spread skewed customers. Equal orders or products get the same salt, so per-salt counts are additive.
    num_salts = estimate_hash_tasks(order_lines)
    salt = F.pmod(F.xxhash64(fold("order_number"), "product_key"), F.lit(num_salts))
    # Each line explodes into two rows, and an aggregation holds its groups in two hash tables at once.
    num_partitions = scale_hash_tasks(order_lines, 4)
    is_order = F.col("is_order")
    order_cols = ("order_number", "order_date", "sales_quantity", "sales_amount")
    exploded = (
        order_lines.withColumn("is_order", F.explode(F.lit([True, False])))
        .filter(is_order | F.isnotnull("product_key"))
        .select(
            "member",
            F.when(~is_order, F.col("product_key")).alias("product_key"),
            *(F.when(is_order, F.col(name)).alias(name) for name in order_cols),
        )
    )
    return (
        exploded.repartition(num_partitions, "member", salt)
        .groupBy("member", salt, "product_key")
        .agg(
            count_distinct_orders("order_number").alias("orders"),
            F.sum("sales_quantity").alias("quantity"),
            F.sum("sales_amount").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .groupBy("member")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("product_key").alias("products"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
    )


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, order count and total spend from lines before `as_of`."""
    return (
        filter_valid_purchases(sales, before=as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_number").alias("frequency"),
            total("amount").alias("monetary"),
        )
    )


def customer_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score each `compute_rfm_metrics` metric from 1 to 5 by the fraction of customers who rank strictly worse."""
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return add_quantile_scores(
        materialize(compute_rfm_metrics(sales, as_of)), metrics, RFM_LEVELS
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    active_months = (
        filter_valid_purchases(sales)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(total("amount").alias("spent"))
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def repeat_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Compute the first, longest and median gap in days for each customer with multiple purchase dates."""
    prev_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        filter_valid_purchases(sales)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", F.datediff("order_date", prev_order_date))
        .dropna(subset="gap")
        .groupBy("customer_id")
        .agg(
            (F.count("*") + 1).alias("purchase_days"),
            F.min_by("gap", "order_date").alias("first_gap"),
            F.max("gap").alias("longest_gap"),
            F.median("gap").alias("median_gap"),
        )
    )


def top_customers_by_country(mart: DataFrame, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the `top_n` customers by revenue per country and year, with their share of that market's revenue.

    Market totals are aggregated separately. Computing them in a window would stop Spark from applying the top-N limit
    per partition before the shuffle, sending all rows of a large country to a single task.
    """
    market_cols = ["country", "order_year"]
    revenues = (
        mart.dropna(subset=["customer_key", "order_year"])
        .groupBy(*market_cols, "customer_key", "customer_id")
        .agg(total("sales_amount").alias("revenue"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*market_cols).orderBy(F.desc("revenue"), "customer_key")
    )
    top_customers = revenues.withColumn("place", rank).filter(F.col("place") <= top_n)
    market_totals = revenues.groupBy(*market_cols).agg(
        F.sum("revenue").alias("market_revenue")
    )
    share = safe_divide(F.col("revenue"), F.col("market_revenue"))
    return join_null_safe(top_customers, market_totals, market_cols).select(
        *market_cols,
        "place",
        "customer_key",
        "customer_id",
        "revenue",
        share.alias("revenue_share"),
    )


def in_sample(key: Column | str, fraction: float, seed: int) -> Column:
    """Return a deterministic, hash-based sampling predicate.

    The hash depends only on the key and seed, so rows with the same key are sampled together on every run.
    """
    num_buckets = 2**32
    return F.isnotnull(key) & (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_buckets))
        < int(fraction * num_buckets)
    )
