"""Detect quantity and price outliers against each product's median, to catch likely data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold
from starloom.operators.ordering import add_running_totals
from starloom.operators.shaping import drop_null_keys
from starloom.sources.scratch import materialize, materialized

QUANTITY_OUTLIER_FACTOR = 100
PRICE_OUTLIER_FACTOR = 10

_OUTPUT_COLUMNS = (
    "sls_ord_num",
    "sls_prd_key",
    "sls_order_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
)


def check_sales_outliers(sales: DataFrame) -> DataFrame:
    """Return silver order lines with over 100x the product's median quantity, or a price over 10x off its median.

    Uses the exact lower median of each product's positive values. Nulls are never flagged as outliers.
    """
    lines = drop_null_keys(sales, ["sls_prd_key"]).select(
        *_OUTPUT_COLUMNS, fold("sls_prd_key").alias("product")
    )
    quantity = F.col("sls_quantity").cast("bigint")
    price = F.col("sls_price")
    median_price = F.col("usual_price")
    outlier_flags = {
        "odd_quantity": F.abs(quantity)
        > QUANTITY_OUTLIER_FACTOR * F.col("usual_quantity").cast("bigint"),
        "odd_price": (price > 0)
        & (
            F.greatest(price, median_price)
            > PRICE_OUTLIER_FACTOR * F.least(price, median_price)
        ),
    }
    return (
        lines.join(_compute_product_medians(lines), "product")
        .withColumns(
            {
                name: F.coalesce(flag, F.lit(False))
                for name, flag in outlier_flags.items()
            }
        )
        .filter("odd_quantity OR odd_price")
        .drop("product")
    )


def _compute_product_medians(lines: DataFrame) -> DataFrame:
    """Compute each product's median quantity and price.

    Sorts only distinct values, using range partitioning, so high-volume products do not cause skew.
    """
    values = lines.select(
        "product",
        F.posexplode(F.array("sls_quantity", "sls_price")).alias("measure", "value"),
    )
    group_cols = ["product", "measure"]
    with materialized(
        values.filter("value > 0").groupBy(*group_cols, "value").count()
    ) as value_counts:
        cumulative, _ = add_running_totals(
            value_counts, [*group_cols, "value"], through=F.col("count")
        )
    median_ranks = cumulative.groupBy(group_cols).agg(
        F.expr("(min(through - count) + max(through) + 1) div 2").alias("middle")
    )
    medians = cumulative.join(materialize(median_ranks), group_cols).filter(
        "through - count < middle AND middle <= through"
    )
    median_exprs = [
        F.max(F.when(F.col("measure") == index, F.col("value"))) for index in range(2)
    ]
    return materialize(
        medians.groupBy("product").agg(
            median_exprs[0].cast("int").alias("usual_quantity"),
            median_exprs[1].alias("usual_price"),
        )
    )
