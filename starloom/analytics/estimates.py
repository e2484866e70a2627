"""Approximate metrics from fixed-size sketches, used where exact results would shuffle most order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.analytics.terms import filter_valid_purchases
from starloom.functions.dates import month_start
from starloom.functions.measures import total
from starloom.functions.sketches import distinct_estimate, distinct_sketch
from starloom.functions.text import fold

ACTIVITY_WINDOWS = (1, 30, 365)
ORDER_VALUE_PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# This many counters keeps a key's count error below 0.03% of the lines, well within the margin on either side of
# the reporting threshold: keys above 0.5% are always reported, and keys below 0.4% never are.
HOT_KEY_COUNTERS = 10_000
HOT_KEY_SHARE = 0.0045


def approx_active_customers(
    sales: DataFrame, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Estimate distinct customers over trailing windows of calendar days for each order date.

    One HLL sketch is built per day. To avoid 365 merges per day for a one-year window, dates are partitioned into
    blocks of the window length. Each window is then a prefix of one block plus a suffix of the previous block, and
    both are computed as cumulative unions.
    """
    daily_sketches = (
        filter_valid_purchases(sales)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )
    span, is_exit = F.col("span"), F.col("leaves")
    # Each day has a window entry event on its own date and an exit event at the same offset in the next block.
    events = (
        daily_sketches.withColumn("span", F.explode(F.array(*map(F.lit, windows))))
        .withColumn("leaves", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "moment", F.unix_date("order_date") + F.when(is_exit, span).otherwise(0)
        )
    )
    block = Window.partitionBy(span, F.floor(F.col("moment") / span)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_sketch = F.hll_union_agg(F.when(~is_exit, F.col("buyers"))).over(
        block.orderBy("moment")
    )
    suffix_sketch = F.hll_union_agg(F.when(is_exit, F.col("buyers"))).over(
        block.orderBy(F.desc("moment"), is_exit)
    )
    return (
        events.withColumn("estimate", distinct_estimate(prefix_sketch, suffix_sketch))
        .filter(~is_exit)
        .groupBy("order_date", "line_count")
        .agg(
            *(
                F.max(F.when(span == length, F.col("estimate"))).alias(
                    f"customers_{length}d"
                )
                for length in windows
            )
        )
    )


def approx_order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = ORDER_VALUE_PERCENTILES
) -> DataFrame:
    """Return monthly order counts and approximate order value percentiles, using each order's earliest date."""
    orders = (
        sales.groupBy(fold("sls_ord_num").alias("order_number"))
        .agg(
            month_start(F.min("sls_order_dt")).alias("order_month"),
            total("sls_sales").alias("value"),
        )
        .dropna()
    )
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    return orders.groupBy("order_month").agg(
        F.count("*").alias("orders"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)),
    )


def approx_hot_keys(
    raw_sales: DataFrame, min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find customer and product keys that exceed `min_share` of the lines, in one pass without shuffling keys."""
    keys = raw_sales.select("sls_cust_id", fold("sls_prd_key").alias("sls_prd_key"))
    # At most 1 / min_share keys can qualify. Add one slot for null, which the sketch also counts.
    top_k = int(1 / min_share) + 1
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("lines"),
            F.expr(f"approx_top_k({name}, {top_k}, {max(top_k, HOT_KEY_COUNTERS)})")
            .cast("array<struct<key_value: string, line_estimate: bigint>>")
            .alias("top"),
        )
        for name in keys.columns
    ]
    return (
        keys.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("column_name", "lines", F.inline("top"))
        .filter(
            F.isnotnull("key_value")
            & (F.col("line_estimate") > F.col("lines") * min_share)
        )
        .drop("lines")
    )
