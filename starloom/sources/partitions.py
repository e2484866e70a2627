"""Helpers for partition-level reads and writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ORDER_MONTH = "order_month"

SALES_REBALANCE_LIMIT_SETTING = "spark.starloom.gatherSalesUpToBytes"
DEFAULT_SALES_REBALANCE_LIMIT_BYTES = 256 * 2**20


def partition_name(value: int | None) -> str:
    """Format a partition value as it appears in the directory name."""
    return NULL_PARTITION if value is None else str(value)


def parse_partition_value(name: str) -> int | None:
    return None if name == NULL_PARTITION else int(name)


def to_year_month(date_column: Column | str) -> Column:
    """Convert a date to the `yyyyMM` integer used for `ORDER_MONTH`."""
    return F.year(date_column) * 100 + F.month(date_column)


def partition_by_order_month(
    df: DataFrame, order_date_column: str, sales_bytes: int = 0
) -> DataFrame:
    """Add `ORDER_MONTH` and prepare the rows for a write partitioned by month.

    Applies `rebalance_for_write` unless `sales_bytes`, the size of the input files, exceeds the rebalance limit. In
    that case each task writes its own file per month, which produces more files but avoids an extra full shuffle.
    """
    with_month_df = df.withColumn(ORDER_MONTH, to_year_month(order_date_column))
    limit_bytes = int(
        df.sparkSession.conf.get(
            SALES_REBALANCE_LIMIT_SETTING, str(DEFAULT_SALES_REBALANCE_LIMIT_BYTES)
        )
    )
    return (
        rebalance_for_write(with_month_df, ORDER_MONTH)
        if sales_bytes <= limit_bytes
        else with_month_df
    )


def rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column before a write, so that tasks don't write small files to every partition.

    Large partitions are split across tasks as needed. The shuffle isn't worthwhile when there are few partitions.
    """
    return df.hint("rebalance", partition_by)


def collect_partition_values(df: DataFrame, column: str) -> list[int | None]:
    """Collect the distinct partition values in `df`. The result size is bounded by the table's partition count."""
    return [row[0] for row in df.select(column).distinct().collect()]
