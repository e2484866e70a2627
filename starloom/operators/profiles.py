"""Data profiling and transformation previews for any DataFrame.

Values are compared exactly, without normalization, so that spelling variants show up in the results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.codes import coalesce_sources
from starloom.functions.measures import (
    measures_are_valid,
    repair_amount,
    repair_price,
    total,
)
from starloom.functions.sketches import distinct_estimate, distinct_sketch
from starloom.functions.text import visible_length
from starloom.operators.shaping import union_with_label


def profile_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values, or value combinations, of categorical columns with their `row_count`."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def profile_lengths(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct `value` with its right-trimmed and fully trimmed lengths."""
    values = df.select(F.col(column).alias("value")).distinct()
    return values.withColumns(
        {
            "value_length": visible_length("value"),
            "trimmed_length": F.length(F.trim("value")),
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, max string length and approximate distinct count in one pass."""
    summaries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            (
                F.max(F.length(field.name))
                if isinstance(field.dataType, StringType)
                else F.lit(None)
            )
            .cast("int")
            .alias("max_length"),
            distinct_estimate(distinct_sketch(field.name)).alias("distinct_estimate"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def preview_mapping(
    df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct `old_value` with the `new_value` that `rule` maps it to."""
    values = df.select(F.col(column).alias("old_value")).distinct()
    return values.withColumn("new_value", rule(F.col("old_value")))


def preview_repair(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Return distinct invalid measure combinations with their repaired amount and price, sorted by repaired values."""
    measures = [F.col(name) for name in (amount, quantity, price)]
    return (
        df.filter(~measures_are_valid(*measures))
        .select(*measures)
        .distinct()
        .select(
            F.col(amount).alias(f"old_{amount}"),
            quantity,
            F.col(price).alias(f"old_{price}"),
            repair_amount(*measures).alias(amount),
            repair_price(*measures).alias(price),
        )
        .orderBy(amount, quantity, price)
    )


def preview_replacement(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row counting the rows a table overwrite would keep, remove and add. Duplicates count individually."""
    is_new = F.col("_side") == "new"
    row_counts = (
        union_with_label({"old": old, "new": new.select(*old.columns)}, "_side")
        .groupBy(*old.columns)
        .agg(F.count_if(~is_new).alias("_old"), F.count_if(is_new).alias("_new"))
    )
    unchanged_count = F.least("_old", "_new")
    return row_counts.agg(
        total(unchanged_count).alias("rows_kept"),
        total(F.col("_old") - unchanged_count).alias("rows_removed"),
        total(F.col("_new") - unchanged_count).alias("rows_added"),
    )


def reconcile_sources(
    joined: DataFrame,
    primary: str,
    fallback: str,
    resolved: str,
    rows: Column | int = 1,
) -> DataFrame:
    """Return each combination of two sources' values, sorted, with the resolved value and its `row_count`.

    For pre-aggregated input, `rows` is the number of records that each row of `joined` represents.
    """
    return (
        joined.groupBy(primary, fallback)
        .agg(
            coalesce_sources(primary, fallback).alias(resolved),
            F.sum(F.lit(rows)).alias("row_count"),
        )
        .orderBy(primary, fallback)
    )
