"""Report entry points. Each takes a SparkSession and either a directory of raw tables or a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import baskets, bridge, customers, estimates, products, sales
from starloom.plans.layers import Layers
from starloom.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, PRODUCTS, SALES

SAMPLE_SHARE = 0.05
SAMPLE_SEED = 42


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, orders, units and revenue by product category."""
    layers = Layers.open(spark, data_dir)
    return sales.sales_by_category(
        layers.silver(SALES), layers.lookup_table(DIM_PRODUCTS, ["category"])
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by order year, country and category, with all subtotals, for dashboards."""
    return sales.sales_cube(
        Layers.open(spark, data_dir).mart("customer_id", "country", "category")
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales with running totals and growth rates."""
    return sales.monthly_sales_trend(Layers.open(spark, data_dir).silver(SALES))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year revenue change into price, volume, mix, and products gained or lost."""
    return bridge.revenue_bridge(Layers.open(spark, data_dir).silver(SALES))


def rolling_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per category with rolling 7-day and 28-day totals."""
    return sales.rolling_category_sales(Layers.open(spark, data_dir).mart("category"))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order line shipping lead times by country and order year."""
    return sales.shipping_lead_times(Layers.open(spark, data_dir).mart("country"))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of unshipped order lines at the end of each day."""
    return sales.open_order_backlog(Layers.open(spark, data_dir).silver(SALES))


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product line, gender, marital status and age band."""
    mart = Layers.open(spark, data_dir).mart(
        "product_line", "customer_id", "gender", "marital_status", "birthdate"
    )
    return sales.sales_by_demographics(mart)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase metrics per customer, including customers with no orders."""
    layers = Layers.open(spark, data_dir)
    return customers.customer_report(
        *layers.sales_by_member(DIM_CUSTOMERS), layers.load_time
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    layers = Layers.open(spark, data_dir)
    return customers.customer_rfm_scores(
        layers.sales_before(layers.load_time), layers.load_time
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(Layers.open(spark, data_dir).silver(SALES))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days between purchases for each repeat customer."""
    return customers.repeat_purchase_gaps(Layers.open(spark, data_dir).silver(SALES))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue per country and year."""
    mart = Layers.open(spark, data_dir).mart("customer_key", "customer_id", "country")
    return customers.top_customers_by_country(mart)


def sample_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order lines for a deterministic 5% sample of customers, for audits and test loads."""
    is_sampled = customers.in_sample("sls_cust_id", SAMPLE_SHARE, SAMPLE_SEED)
    return Layers.open(spark, data_dir).bronze(SALES).filter(is_sampled)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and rank within category for each current product, including products with no sales."""
    return products.product_report(
        *Layers.open(spark, data_dir).sales_by_member(DIM_PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.product_abc_classes(Layers.open(spark, data_dir).silver(SALES))


def product_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's annual revenue with the prior year and its own average."""
    return products.product_year_over_year(Layers.open(spark, data_dir).silver(SALES))


def historical_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross margin per month and product line, using the cost effective on each order date."""
    layers = Layers.open(spark, data_dir)
    return products.historical_margin(layers.silver(SALES), layers.silver(PRODUCTS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return baskets.products_bought_together(
        baskets.build_order_baskets(Layers.open(spark, data_dir).bronze(SALES))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return baskets.frequent_product_sets(
        baskets.build_order_baskets(Layers.open(spark, data_dir).bronze(SALES))
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers for each day and its trailing 30-day and 365-day windows."""
    return estimates.approx_active_customers(Layers.open(spark, data_dir).silver(SALES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 order value for each month."""
    return estimates.approx_order_value_quantiles(
        Layers.open(spark, data_dir).silver(SALES)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product keys in the raw sales, such as walk-in accounts and best sellers."""
    return estimates.approx_hot_keys(Layers.open(spark, data_dir).bronze(SALES))
