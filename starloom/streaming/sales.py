"""Streaming queries for order lines. Each takes an input stream and returns the writer for its target table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.measures import total
from starloom.operators.joins import flag_known_keys
from starloom.operators.shaping import any_of
from starloom.plans import gold, silver
from starloom.schemas import BRONZE_SCHEMAS, SALES
from starloom.sources.extracts import REJECT_COLUMNS, get_table_lines, parse_lines
from starloom.sources.warehouse import BATCH_COLUMN, Warehouse
from starloom.streaming.sinks import (
    update_running_totals,
    append_rows,
    foreach_batch_writer,
)

RAW_LINES = "bronze.streamed_sales"
REJECTED_LINES = "quarantine.streamed_sales_lines"
DISTINCT_LINES = "stream.distinct_sales"
FACT = "stream.fact_sales"
DAILY_SALES = "stream.daily_sales"
FEED_QUALITY = "stream.feed_quality"

LATE_AFTER_DAYS = 7


def bronze_sales(extract_lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append valid lines of the sales extract to `RAW_LINES` and malformed lines to `REJECTED_LINES`."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        for staged in warehouse.stage_split(
            batch_df.withColumn(BATCH_COLUMN, F.lit(batch_no).cast("bigint")),
            held=F.isnotnull("reason"),
            passed_to=(
                RAW_LINES,
                ["chunk_no", "line_no", *BRONZE_SCHEMAS[SALES].names, BATCH_COLUMN],
            ),
            held_to=(REJECTED_LINES, [*REJECT_COLUMNS, BATCH_COLUMN]),
            batch_no=batch_no,
        ):
            warehouse.commit_partitions(staged, [batch_no])

    return foreach_batch_writer(
        parse_lines(get_table_lines(extract_lines, SALES), BRONZE_SCHEMAS[SALES]),
        warehouse,
        RAW_LINES,
        write_batch,
    )


def distinct_sales(raw_sales: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the first occurrence of each raw line to `DISTINCT_LINES`, dropping duplicates however late they arrive.

    `dropDuplicates` would send all duplicates of a line to one task. Partial aggregation combines them before the
    shuffle, and a line is new if its first and latest occurrences are in the same micro-batch.
    """
    columns = BRONZE_SCHEMAS[SALES].names
    new_lines = (
        raw_sales.withColumn("batch_time", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*columns)
    )
    return foreach_batch_writer(
        new_lines,
        warehouse,
        DISTINCT_LINES,
        lambda batch_df, batch_no: warehouse.append(DISTINCT_LINES, batch_df, batch_no),
    )


def fact_sales(
    raw_sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Clean each order line, look up its surrogate keys in two static dimensions, and append it to `FACT`."""
    return append_rows(
        gold.fact_sales(silver.silver_sales(raw_sales), products, customers),
        warehouse,
        FACT,
    )


def daily_sales(
    raw_sales: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain line count, quantity and revenue per order date and category in `DAILY_SALES`.

    Late-arriving lines update the totals for their original order date.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            gold.with_products(batch_df, products)
            .groupBy(F.col("sls_order_dt").alias("order_date"), "category")
            .agg(
                F.count("*").alias("line_count"),
                total("sls_quantity").alias("quantity"),
                total("sls_sales").alias("revenue"),
            )
        )

    sales_df = silver.silver_sales(raw_sales).select(
        "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    return update_running_totals(
        sales_df, warehouse, DAILY_SALES, ["order_date", "category"], aggregate_batch
    )


def feed_quality(
    raw_sales: DataFrame, known_customers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count lines with bad dates, repairs, late delivery or unknown customers per delivery date in `FEED_QUALITY`."""
    delivery_date = F.col("delivered_at").cast("date")
    flagged_df = silver.sales_with_repairs(raw_sales).select(
        "sls_cust_id",
        delivery_date.alias("delivery_date"),
        any_of(F.isnull(name) for name in silver.SALES_DATES).alias("bad_dates"),
        (F.col("amount_repaired") | F.col("price_repaired")).alias("repaired"),
        (F.datediff(delivery_date, "sls_order_dt") > LATE_AFTER_DAYS).alias(
            "late_lines"
        ),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            flag_known_keys(batch_df, "sls_cust_id", known_customers, "is_known")
            .groupBy("delivery_date")
            .agg(
                F.count("*").alias("line_count"),
                *(
                    F.count_if(flag).alias(flag)
                    for flag in ("bad_dates", "repaired", "late_lines")
                ),
                F.count_if(~F.col("is_known")).alias("unknown_customers"),
            )
        )

    return update_running_totals(
        flagged_df, warehouse, FEED_QUALITY, ["delivery_date"], aggregate_batch
    )
