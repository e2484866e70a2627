"""Entry points for identity resolution. Each takes a SparkSession and a raw data directory or warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from starloom.identity import golden, matching
from starloom.plans.layers import Layers
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, DIM_CUSTOMERS, LOCATIONS


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids linked by shared customer numbers. Such ids would share or swap ERP data."""
    return matching.customer_identity_clusters(
        Layers.open(spark, data_dir).bronze(CUSTOMERS)
    )


def match_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by exact birth date and fuzzy name match."""
    return matching.match_duplicate_customers(
        Layers.open(spark, data_dir).members(DIM_CUSTOMERS)
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person from all their CRM and ERP records."""
    return golden.build_golden_records(_resolve_profiles(Layers.open(spark, data_dir)))


def customer_master_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CRM id to its master id, for aggregating sales per person."""
    return _resolve_profiles(Layers.open(spark, data_dir)).select(
        "customer_id", "master_id"
    )


def _resolve_profiles(layers: Layers) -> DataFrame:
    sources = (layers.bronze(table) for table in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
    return golden.with_master_ids(
        golden.build_customer_profiles(*sources, as_of=layers.load_time)
    )
