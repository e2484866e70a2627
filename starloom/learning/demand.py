"""Forecast daily demand per product category as its recent level times weekly and yearly seasonal factors.

Seasonality is estimated across all categories, since a small category is too noisy on its own.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal, months_before
from starloom.functions.measures import total
from starloom.operators.joins import join_null_safe
from starloom.plans.gold import with_products
from starloom.sources.scratch import materialize

HORIZON_MONTHS = 2
# A whole number of weeks, so that the level doesn't depend on the weekday of the cutoff.
LEVEL_DAYS = 84
SMOOTHING_DAYS = 3


def forecast_category_demand(
    sales: DataFrame,
    products: DataFrame,
    cutoff: date,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return daily forecast and actual order line counts per category from `cutoff`, the first day of a month."""
    horizon_days = (months_before(cutoff, -horizon_months) - cutoff).days
    start, day = date_literal(cutoff), F.col("day")
    daily_counts = materialize(
        with_products(sales, products)
        .groupBy("category", F.datediff("sls_order_dt", start).alias("day"))
        .agg(F.count("*").alias("lines"))
    )
    history = daily_counts.filter(day < 0)
    factors = F.array(
        *map(F.lit, _estimate_seasonal_factors(history, cutoff, horizon_days).tolist())
    )
    forecasts = (
        history.groupBy("category")
        .agg(
            (total(F.when(day >= -LEVEL_DAYS, F.col("lines"))) / LEVEL_DAYS).alias(
                "level"
            )
        )
        .select("category", "level", F.posexplode(factors).alias("day", "factor"))
    )
    return join_null_safe(forecasts, daily_counts, ["category", "day"], "left").select(
        "category",
        F.date_add(start, day).alias("order_date"),
        (F.col("level") * F.col("factor")).alias("forecast_lines"),
        F.coalesce("lines", F.lit(0)).alias("actual_lines"),
    )


def _estimate_seasonal_factors(
    history: DataFrame, cutoff: date, horizon_days: int
) -> np.ndarray:
    """Estimate each forecast day's demand relative to the pre-cutoff level, using all previous years.

    Spark aggregates the full history by weekday and by day offset from each anniversary of the cutoff.
    """
    day, start = F.col("day"), date_literal(cutoff)
    daily_totals = history.groupBy("day", F.pmod(day, F.lit(7)).alias("weekday")).agg(
        F.sum("lines").alias("lines")
    )
    weekday_totals = np.ones(7)
    for weekday, line_count in daily_totals.groupBy("weekday").sum("lines").collect():
        weekday_totals[weekday] += line_count
    weekday_factors = weekday_totals / weekday_totals.mean()

    years_back = cutoff.year - F.year(F.date_add(start, day))
    anniversary = F.datediff(F.add_months(start, -12 * F.col("years")), start)
    # Use a year only if its horizon ends before the cutoff and it had sales by the first week of its level window.
    seasonal_history = (
        daily_totals.withColumn(
            "years",
            F.explode(F.sequence(years_back - 1, years_back + 1 + horizon_days // 365)),
        )
        .withColumn("offset", day - anniversary)
        .filter(
            F.col("offset").between(-2 * LEVEL_DAYS, horizon_days)
            & (anniversary + horizon_days < 0)
        )
        .withColumn("first_offset", F.min("offset").over(Window.partitionBy("years")))
        .filter(
            (F.col("first_offset") < 7 - LEVEL_DAYS) & (F.col("offset") >= -LEVEL_DAYS)
        )
    )
    level = np.zeros(LEVEL_DAYS + horizon_days + 1)
    for offset, weekday, line_count in sorted(
        seasonal_history.groupBy("offset", "weekday").sum("lines").collect()
    ):
        level[LEVEL_DAYS + offset] += line_count / weekday_factors[weekday]
    smoothed = np.convolve(level, np.ones(SMOOTHING_DAYS) / SMOOTHING_DAYS, mode="same")
    baseline = level[:LEVEL_DAYS].mean()
    return np.resize(weekday_factors, horizon_days) * (
        smoothed[LEVEL_DAYS:-1] / baseline if baseline else 1.0
    )
