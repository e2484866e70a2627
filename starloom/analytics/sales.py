"""Sales reports by category, country, period and customer demographics.

`sales` holds cleaned order lines; `mart` is the denormalized fact table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.analytics.terms import count_distinct_orders
from starloom.functions.dates import completed_years, month_index, month_start
from starloom.functions.measures import safe_divide, total
from starloom.operators.shaping import filter_without_pushdown
from starloom.plans.gold import with_products
from starloom.sources.sizing import scale_hash_tasks


def sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines, orders, units and revenue by product category, with each category's share of total revenue."""
    categories = (
        with_products(sales, products)
        .groupBy("category")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct_orders("sls_ord_num").alias("orders"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("revenue"),
        )
    )
    return categories.withColumn(
        "revenue_share", F.try_divide("revenue", total("revenue", Window.partitionBy()))
    )


def sales_cube(mart: DataFrame) -> DataFrame:
    """Build a sales cube over order year, country and category. `rolled_up` is a bitmask of the rolled-up dimensions.

    A native cube expands each row eight times, and an exact distinct count would shuffle every customer in every
    cell. Instead, lines are pre-aggregated into bitmaps, each covering a bucket of 64 consecutive customer IDs.
    Repartitioning by bucket lets each task expand and merge the eight grouping sets without shuffling the copies.
    """
    dim_bits = {"order_year": 4, "country": 2, "category": 1}
    sums = [F.sum(name).alias(name) for name in ("line_count", "quantity", "revenue")]
    # Aggregate measures directly per cell, so the far more numerous bitmap rows are shuffled without measure values.
    is_measure = F.col("is_measure")
    bitmaps = (
        mart.withColumn("is_measure", F.explode(F.lit([True, False])))
        .withColumn("customer_id", F.when(~is_measure, F.col("customer_id")))
        .groupBy(*dim_bits, F.shiftright("customer_id", 6).alias("id_run"))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, int(customer_id & 63))")).alias("ids"),
            F.count_if(is_measure).alias("line_count"),
            total(F.when(is_measure, F.col("sales_quantity"))).alias("quantity"),
            total(F.when(is_measure, F.col("sales_amount"))).alias("revenue"),
        )
    )
    masked_dims = {
        dim: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(dim))
        for dim, bit in dim_bits.items()
    }
    # Spark preserves output partitioning through an explode but loses it after grouping sets.
    return (
        bitmaps.repartition(scale_hash_tasks(mart, 2), "id_run")
        .withColumn(
            "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(sum(dim_bits.values()))))
        )
        .withColumns(masked_dims)
        .groupBy("id_run", "rolled_up", *dim_bits)
        .agg(F.bit_or("ids").alias("ids"), *sums)
        .groupBy("rolled_up", *dim_bits)
        .agg(total(F.bit_count("ids")).alias("customers"), *sums)
        .select(
            "rolled_up", *dim_bits, "line_count", "customers", "quantity", "revenue"
        )
    )


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by month, with running totals and MoM and YoY growth."""
    monthly = (
        sales.groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            count_distinct_orders("sls_ord_num").alias("orders"),
            F.count_distinct("sls_cust_id").alias("customers"),
            total("sls_sales").alias("revenue"),
        )
        .dropna(subset="order_month")
    )
    month_window = Window.orderBy(month_index("order_month"))

    def compute_growth(lag_months: int) -> Column:
        prev_revenue = F.sum("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(F.col("revenue") - prev_revenue, prev_revenue)

    return monthly.withColumns(
        {
            "running_revenue": total("revenue", month_window),
            "year_to_date": total(
                "revenue", month_window.partitionBy(F.year("order_month"))
            ),
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
        }
    )


def rolling_category_sales(mart: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with rolling totals over the trailing 7 and 28 calendar days."""
    dated_sales = mart.dropna(subset="order_date")
    daily = dated_sales.groupBy("category", "order_date").agg(
        total("sales_amount").alias("revenue")
    )
    date_window = Window.partitionBy("category").orderBy(F.unix_date("order_date"))
    rolling_totals = {
        f"revenue_{days}d": total("revenue", date_window.rangeBetween(1 - days, 0))
        for days in (7, 28)
    }
    return daily.withColumns(rolling_totals).withColumn(
        "daily_average_28d", F.col("revenue_28d") / 28
    )


def shipping_lead_times(mart: DataFrame) -> DataFrame:
    """Summarize days from order to shipment per country and year, with exact quantiles computed from a histogram."""
    group_cols = ["country", "order_year"]
    days, lines = F.col("days"), F.col("lines")
    histogram = mart.groupBy(
        *group_cols, F.datediff("shipping_date", "order_date").alias("days")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late"),
    )
    histogram = filter_without_pushdown(histogram, days >= 0)
    window = Window.partitionBy(*group_cols)
    histogram = histogram.withColumns(
        {"through": total(lines, window.orderBy(days)), "of": total(lines, window)}
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("through") * 100 >= F.col("of") * percent, days))

    return histogram.groupBy(*group_cols).agg(
        F.sum(lines).alias("line_count"),
        (F.sum(days * lines) / F.sum(lines)).alias("mean_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        F.max(days).alias("max_days"),
        F.sum("late").alias("shipped_after_due"),
    )


def open_order_backlog(sales: DataFrame) -> DataFrame:
    """Compute the end-of-day count and value of unshipped lines for each date with an order or shipment.

    A line enters the backlog on its order date and exits on its ship date, so a running sum replaces a range join.
    Lines with a null ship date are excluded because null could mean either unknown or unshipped.
    """
    intervals = sales.groupBy("sls_order_dt", "sls_ship_dt").agg(
        F.count("*").alias("lines"), total("sls_sales").alias("amount")
    )
    intervals = filter_without_pushdown(
        intervals, F.col("sls_order_dt") <= F.col("sls_ship_dt")
    )
    events = intervals.unpivot(
        ["lines", "amount"], ["sls_order_dt", "sls_ship_dt"], "event", "calendar_date"
    )
    is_order = F.col("event") == "sls_order_dt"
    daily = events.groupBy("calendar_date").agg(
        total(F.when(is_order, F.col("lines"))).alias("lines_ordered"),
        total(F.when(~is_order, F.col("lines"))).alias("lines_shipped"),
        total(F.when(is_order, F.col("amount")).otherwise(-F.col("amount"))).alias(
            "amount_change"
        ),
    )
    date_window = Window.orderBy("calendar_date")
    return daily.withColumns(
        {
            "open_lines": total(
                F.col("lines_ordered") - F.col("lines_shipped"), date_window
            ),
            "open_amount": total("amount_change", date_window),
        }
    ).drop("amount_change")


def sales_by_demographics(mart: DataFrame) -> DataFrame:
    """Aggregate lines, customers and revenue by product line, gender, marital status and age decade at order date."""
    age = completed_years(F.col("birthdate"), F.col("order_date"))
    return mart.groupBy(
        "product_line", "gender", "marital_status", (age - age % 10).alias("age_decade")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_id").alias("customers"),
        total("sales_amount").alias("revenue"),
    )
