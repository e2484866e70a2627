"""Product performance reports. `sales` holds cleaned order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.measures import safe_divide, total
from starloom.functions.text import fold
from starloom.operators.ordering import rank_in_group, add_running_totals
from starloom.operators.versions import as_of_join, get_latest_per_key
from starloom.sources.scratch import materialize
from starloom.sources.sizing import estimate_hash_tasks

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}
ABC_DEFAULT_CLASS = "C"


def product_report(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales metrics and rank within category for each product dimension row, including unsold products.

    `order_lines` and `products` share the join key `member`, as returned by `Layers.sales_by_member`.
    """
    report = (
        products.select("member", "product_key", "product_number", "category")
        .join(materialize(_aggregate_product_metrics(order_lines)), "member", "left")
        .drop("member")
        .fillna(0, ["orders", "customers", "quantity", "revenue"])
        .withColumn("average_price", safe_divide(F.col("revenue"), F.col("quantity")))
    )
    return rank_in_group(report, ["category"], "revenue", "category_rank")


def _aggregate_product_metrics(order_lines: DataFrame) -> DataFrame:
    """Compute totals and exact distinct order and customer counts per dimension member.

    Plain distinct counts hash every line twice in the scan task, regardless of partition size. Instead, orders and
    customers are repartitioned according to the input size before they are deduplicated.
    """
    num_partitions = estimate_hash_tasks(order_lines)
    # Use enough salt values to spread a skewed product, but few enough to limit partial aggregates per product.
    num_salts = max(
        num_partitions // 8, order_lines.sparkSession.sparkContext.defaultParallelism
    )
    order = fold("order_number")
    is_order = F.col("is_order")
    measures = {
        "quantity": "sales_quantity",
        "revenue": "sales_amount",
        "last_order": "order_date",
    }
    order_hash = F.when(
        order.isNull(), F.xxhash64("customer_key", "order_date")
    ).otherwise(F.xxhash64(order))
    exploded = (
        order_lines.withColumn("is_order", F.explode(F.lit([True, False])))
        .filter(is_order | F.isnotnull("customer_key"))
        .select(
            "member",
            F.pmod(
                F.when(is_order, order_hash).otherwise(F.xxhash64("customer_key")),
                F.lit(num_salts),
            ).alias("slice"),
            F.when(is_order, order).alias("order"),
            F.when(~is_order, F.col("customer_key")).alias("customer"),
            *(
                F.when(is_order, F.col(source)).alias(name)
                for name, source in measures.items()
            ),
        )
    )
    totals = [
        *(F.sum(name).alias(name) for name in ("quantity", "revenue")),
        F.max("last_order").alias("last_order"),
    ]
    return (
        exploded.repartition(num_partitions, "member", "slice")
        .groupBy("member", "slice", "order", "customer")
        .agg(*totals)
        .groupBy("member")
        .agg(
            F.count("order").alias("orders"),
            F.count("customer").alias("customers"),
            *totals,
        )
    )


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue in descending order, and add cumulative revenue share and ABC class."""
    revenues = (
        sales.groupBy(fold("sls_prd_key").alias("product_number"))
        .agg(total("sls_sales").alias("revenue"))
        .filter("product_number IS NOT NULL AND revenue > 0")
    )
    ranked, totals = add_running_totals(
        revenues,
        [F.desc("revenue"), "product_number"],
        place=F.lit(1),
        through=F.col("revenue"),
    )
    prior_total = F.col("through") - F.col("revenue")
    classes = [
        F.when(prior_total <= (totals["through"] * pct - 1) // 100, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_number",
        "revenue",
        "place",
        F.try_divide("through", F.lit(totals["through"])).alias("cumulative_share"),
        F.coalesce(*classes, F.lit(ABC_DEFAULT_CLASS)).alias("abc_class"),
    )


def product_year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each product's annual revenue with the prior calendar year and its own average."""
    yearly = (
        sales.groupBy(
            fold("sls_prd_key").alias("product_number"),
            F.year("sls_order_dt").alias("order_year"),
        )
        .agg(total("sls_sales").alias("revenue"))
        .dropna()
    )
    product_window = Window.partitionBy("product_number")
    revenue = F.col("revenue")
    previous = F.col("previous_revenue")
    trend = (
        F.when(revenue > previous, "up")
        .when(revenue < previous, "down")
        .when(revenue == previous, "flat")
    )
    return yearly.withColumn(
        "previous_revenue",
        F.sum(revenue).over(product_window.orderBy("order_year").rangeBetween(-1, -1)),
    ).withColumns(
        {"trend": trend, "average_revenue": F.avg(revenue).over(product_window)}
    )


def historical_margin(sales: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin per month and product line, using the cost effective on each order date.

    `product_versions` holds the cleaned products. Their validity ranges have no gaps, so an as-of join on the start
    date finds the effective version. Versions superseded on their first day end before they start and are excluded.
    """
    key_cols = ["product_number", "day"]
    valid_versions = product_versions.filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    ).select(
        fold("prd_key").alias("product_number"),
        F.col("prd_start_dt").alias("day"),
        "prd_id",
        "prd_cost",
        "prd_line",
    )
    daily = (
        sales.groupBy(
            fold("sls_prd_key").alias("product_number"),
            F.col("sls_order_dt").alias("day"),
        )
        .agg(
            F.count("*").alias("lines"),
            total("sls_sales").alias("amount"),
            total("sls_quantity").alias("units"),
        )
        .dropna(subset="day")
    )
    joined = as_of_join(
        daily,
        get_latest_per_key(valid_versions, key_cols, ["prd_id", "prd_cost"]),
        ["product_number"],
        "day",
    )
    return (
        joined.groupBy(
            month_start("day").alias("order_month"),
            F.col("prd_line").alias("product_line"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("revenue"),
            F.sum(F.col("units") * F.col("prd_cost")).alias("cost"),
        )
        .withColumn("margin", F.col("revenue") - F.col("cost"))
    )
