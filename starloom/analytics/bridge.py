"""Year-over-year revenue bridge by month: price, volume, mix, and products gained or lost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.measures import total, integer_divide
from starloom.functions.text import fold

EFFECTS = (
    "price_effect",
    "volume_effect",
    "mix_effect",
    "gained_effect",
    "lost_effect",
    "other_effect",
)


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change into `EFFECTS` that sum to the change.

    Returns one row per month with order lines in both years. A product counts as sold in a month if its net units
    are positive. For products sold in both periods, volume is the change in units at the prior-year average price,
    mix is the shift between products at prior-year prices, and price is the residual. Lines with a null product and
    products sold in neither period go to `other_effect`.
    """
    monthly = (
        sales.groupBy(
            month_start("sls_order_dt").alias("month"),
            fold("sls_prd_key").alias("product"),
        )
        .agg(total("sls_quantity").alias("units"), total("sls_sales").alias("amount"))
        .withColumn("years_later", F.explode(F.lit([0, 1])))
        .withColumn("order_month", F.add_months("month", 12 * F.col("years_later")))
    )
    periods = {"": F.col("years_later") == 0, "previous_": F.col("years_later") == 1}
    measures = ("units", "amount")
    sums = [
        total(F.when(cond, F.col(c))).alias(prefix + c)
        for prefix, cond in periods.items()
        for c in measures
    ]
    products = monthly.groupBy("order_month", "product").agg(
        *sums,
        *(
            F.bool_or(cond).alias(f"has_{prefix}lines")
            for prefix, cond in periods.items()
        ),
    )

    units, amount, prev_units, prev_amount = map(
        F.col, ("units", "amount", "previous_units", "previous_amount")
    )
    is_sold, was_sold = (
        F.isnotnull("product") & (count > 0) for count in (units, prev_units)
    )

    def sum_retained(value: Column) -> Column:
        return total(F.when(is_sold & was_sold, value))

    def sum_revenue_change(condition: Column) -> Column:
        return total(F.when(condition, amount - prev_amount))

    revenue_at_prev_prices = sum_retained(
        _scale_by_ratio(prev_amount, units, prev_units)
    )
    revenue_at_prev_avg = F.coalesce(
        _scale_by_ratio(*map(sum_retained, (prev_amount, units, prev_units))), F.lit(0)
    )
    effects = (
        sum_retained(amount) - revenue_at_prev_prices,
        revenue_at_prev_avg - sum_retained(prev_amount),
        revenue_at_prev_prices - revenue_at_prev_avg,
        sum_revenue_change(is_sold & ~was_sold),
        sum_revenue_change(~is_sold & was_sold),
        sum_revenue_change(~is_sold & ~was_sold),
    )
    months = products.groupBy("order_month").agg(
        total(prev_amount).alias("previous_revenue"),
        total(amount).alias("revenue"),
        *(effect.alias(name) for name, effect in zip(EFFECTS, effects)),
        (
            F.bool_or("has_lines")
            & F.bool_or("has_previous_lines")
            & (F.count("order_month") > 0)
        ).alias("comparable"),
    )
    return months.filter("comparable").drop("comparable")


def _scale_by_ratio(value: Column, numerator: Column, denominator: Column) -> Column:
    """Return `value * numerator / denominator`, rounded half away from zero.

    The result is null unless both `numerator` and `denominator` are positive.
    """
    product = value.cast("decimal(19,0)") * numerator
    divisor = denominator.cast("decimal(19,0)")
    magnitude = integer_divide(
        2 * F.abs(product) + divisor, F.when(divisor > 0, 2 * divisor)
    )
    return F.when(numerator > 0, F.when(value < 0, -magnitude).otherwise(magnitude))
