"""Repair and aggregation of amounts, quantities and prices. Monetary values are in whole currency units."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a 64-bit integer, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity times the absolute price. If that is null, fall back to the source amount when positive."""
    return F.coalesce(
        quantity * F.abs(price.cast("bigint")), F.when(amount > 0, amount)
    )


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if it is positive, otherwise the source amount divided by the quantity.

    Pass the raw amount, not the result of `repair_amount`: each repair relies on the other measure's original value.
    """
    unit_price = integer_divide(amount.cast("bigint"), F.nullif(quantity, F.lit(0)))
    return F.when(price > 0, price).otherwise(unit_price)


def measures_are_valid(amount: Column, quantity: Column, price: Column) -> Column:
    """Check that all three measures are positive and the amount equals quantity times price. Never returns null."""
    amount_matches = amount == F.try_multiply(quantity.cast("bigint"), price)
    return F.coalesce((quantity > 0) & (price > 0) & amount_matches, F.lit(False))


def total(measure: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum a measure over a group or window, treating nulls as 0."""
    sum_expr = F.sum(measure)
    return F.coalesce(sum_expr.over(window) if window else sum_expr, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def is_distinct_from(old: Column | str, new: Column | str) -> Column:
    """Check for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~F.equal_null(old, new)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: check for more than one distinct non-null value, without collecting the values.

    Returns null if the group has no non-null values.
    """
    return F.min(value) != F.max(value)
