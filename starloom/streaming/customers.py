"""Streaming queries for customer records. Each takes input streams and returns the writer for its target table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.operators.shaping import drop_null_keys
from starloom.operators.spreading import spread_join
from starloom.plans import silver
from starloom.sources.partitions import rebalance_for_write, collect_partition_values
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import BATCH_COLUMN, Warehouse
from starloom.streaming.sinks import foreach_batch_writer

LATEST_CUSTOMERS = "stream.customers"
ARRIVALS = "stream.unknown_customer_arrivals"
LATE_MATCHES = "stream.late_customer_matches"

MATCH_WITHIN_DAYS = 7


def latest_customers(
    raw_customers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Clean each customer's latest record and upsert it into `LATEST_CUSTOMERS`, with a count of records seen.

    The state holds one raw record per ID, because ties are broken on the uncleaned values.
    """
    sort_key = F.struct(
        F.isnull("cst_create_date").alias("undated"),
        (-F.unix_date("cst_create_date")).alias("age"),
        *silver.CUSTOMER_ATTRIBUTES,
        "cst_create_date",
    )
    latest_df = (
        drop_null_keys(raw_customers, ["cst_id"])
        .groupBy("cst_id")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("records_seen"))
        .select("cst_id", "best.*", "records_seen")
        .drop("undated", "age")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.upsert(LATEST_CUSTOMERS, batch_df, ["cst_id"])

    return foreach_batch_writer(
        silver.clean_customer_records(latest_df),
        warehouse,
        LATEST_CUSTOMERS,
        upsert_batch,
    )


def stream_late_customer_matches(
    raw_sales: DataFrame,
    raw_customers: DataFrame,
    known_customers: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Join unknown customers' order lines to their customer records delivered within a week, into `LATE_MATCHES`.

    Unmatched lines are written too. A stream-stream outer join could emit them only after a watermark, and could never
    retract them. Instead, both sides go to a log partitioned by week, and each batch reprocesses only affected weeks.
    """
    sales = raw_sales.selectExpr(
        "sls_cust_id AS id",
        "delivered_at",
        "true AS is_sale",
        "sls_ord_num",
        "sls_prd_key",
    )
    customers = raw_customers.selectExpr(
        "cst_id AS id", "delivered_at", "false AS is_sale", "cst_key"
    )
    week = F.floor(F.unix_date(F.col("delivered_at").cast("date")) / MATCH_WITHIN_DAYS)
    arrivals = drop_null_keys(
        sales.unionByName(customers, allowMissingColumns=True), ["id"]
    ).withColumn("week", week)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        unknown_df = batch_df.join(
            known_customers, F.col("id") == F.col("known_key"), "left_anti"
        )
        affected_weeks = _include_adjacent_weeks(
            _log_arrivals(warehouse, unknown_df, batch_no)
        )
        matches = match_late_customers(
            warehouse.table_scan(ARRIVALS, partitions=affected_weeks).filter("is_sale"),
            warehouse.table_scan(
                ARRIVALS, partitions=_include_adjacent_weeks(affected_weeks)
            ).filter("NOT is_sale"),
        )
        warehouse.replace_partitions(
            LATE_MATCHES, rebalance_for_write(matches, "week"), "week", affected_weeks
        )

    return foreach_batch_writer(arrivals, warehouse, LATE_MATCHES, write_batch)


def _log_arrivals(
    warehouse: Warehouse, arrivals: DataFrame, batch_no: int
) -> list[int]:
    """Write a batch to the arrivals log, replacing any earlier attempt, and return the week partitions written."""
    with materialized(
        arrivals.withColumn(BATCH_COLUMN, F.lit(batch_no).cast("bigint"))
    ) as df:
        weeks = collect_partition_values(df, "week")
        if warehouse.exists(ARRIVALS):
            existing_df = warehouse.table_scan(ARRIVALS, partitions=weeks)
            df = df.unionByName(existing_df.filter(F.col(BATCH_COLUMN) != batch_no))
        warehouse.replace_partitions(
            ARRIVALS, rebalance_for_write(df, "week"), "week", weeks
        )
    return weeks


def _include_adjacent_weeks(weeks: list[int]) -> list[int]:
    return sorted({week + offset for week in weeks for offset in (-1, 0, 1)})


def match_late_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join logged order lines to customer records. The week in the join key limits candidates to three weeks."""
    order_lines = sales.selectExpr(
        "sls_ord_num",
        "sls_prd_key",
        "id AS sls_cust_id",
        "delivered_at AS sale_delivered_at",
        "week",
    )
    candidates = customers.selectExpr(
        "id",
        "cst_key",
        "delivered_at AS customer_delivered_at",
        "explode(sequence(week - 1, week + 1)) AS reach",
    )
    within_window = f"abs(sale_delivered_at - customer_delivered_at) <= INTERVAL {MATCH_WITHIN_DAYS} DAYS"
    join_keys = [(F.col("sls_cust_id"), F.col("id")), (F.col("week"), F.col("reach"))]
    return spread_join(
        order_lines, candidates, join_keys, "left", F.expr(within_window)
    ).drop("id", "reach")
