"""Entry points for the models. Each takes a SparkSession and a raw data directory or warehouse root.

Predictive models train on data up to one horizon before the load time, so their output can be compared with actuals.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics.customers import compute_rfm_metrics
from starloom.functions.dates import months_before
from starloom.learning import (
    demand,
    product_lines,
    recommendations,
    repurchase,
    segments,
)
from starloom.plans.layers import Layers
from starloom.schemas import DIM_PRODUCTS, SALES

RECOMMENDATION_TEST_MONTHS = 6


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    layers = Layers.open(spark, data_dir)
    return segments.customer_segments(
        compute_rfm_metrics(layers.sales_before(layers.load_time), layers.load_time)
    )


def repurchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repurchase probability for the last six months, with the actual outcome."""
    layers = Layers.open(spark, data_dir)
    return repurchase.repurchase_scores(
        layers.silver(SALES), months_before(layers.load_time, repurchase.PERIOD_MONTHS)
    )


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecast and actual order line counts per category for the last two months."""
    layers = Layers.open(spark, data_dir)
    products = layers.lookup_table(DIM_PRODUCTS, ["category"])
    cutoff = months_before(layers.load_time, demand.HORIZON_MONTHS)
    return demand.forecast_category_demand(layers.silver(SALES), products, cutoff)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer, based on purchases up to six months before the load time."""
    layers = Layers.open(spark, data_dir)
    cutoff = months_before(layers.load_time, RECOMMENDATION_TEST_MONTHS)
    return recommendations.recommend_products(layers.sales_before(cutoff), cutoff)


def infer_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product line for every current product from its name and category."""
    return product_lines.infer_product_line(
        Layers.open(spark, data_dir).gold(DIM_PRODUCTS)
    )
