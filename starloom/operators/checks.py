"""Data quality checks for any DataFrame. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.functions.measures import measures_are_valid
from starloom.functions.text import strip_line_breaks, visible_length
from starloom.operators.joins import normalize_key, build_key_set
from starloom.operators.shaping import any_of, filter_without_pushdown


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their `row_count`."""
    return _count_rows_per_key(df, keys).filter(
        (F.col("row_count") > 1) | any_of(F.isnull(key) for key in keys)
    )


def check_join_fanout(joined_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that have more than one row after a join, with their `row_count`."""
    return _count_rows_per_key(joined_df, keys).filter(F.col("row_count") > 1)


def check_untrimmed(
    df: DataFrame,
    columns: Sequence[str],
    side: Literal["leading", "both"] = "leading",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return untrimmed values as `column_name` and `value`, along with the `keep` columns.

    Trailing spaces are reported only with `side="both"`, because they do not affect key matching.
    """
    if side not in ("leading", "both"):
        raise ValueError(f"side is 'leading' or 'both', not {side!r}")
    normalize = F.rtrim if side == "leading" else F.col
    return _find_invalid_cells(
        df, columns, keep, lambda name: normalize(name) != F.trim(name)
    )


def check_int_date(
    df: DataFrame,
    columns: Sequence[str],
    min_date: int,
    max_date: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return out-of-range `yyyyMMdd` integers as `column_name` and `value`, along with the `keep` columns.

    The range check also catches negative values and wrong lengths. Zero means "unknown" and is reported as null.
    """
    violations = _find_invalid_cells(
        df, columns, keep, lambda name: ~F.col(name).between(min_date, max_date)
    )
    return violations.withColumn("value", F.nullif("value", F.lit(0)))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is negative or null."""
    return df.filter(F.isnull(column) | (F.col(column) < 0))


def is_out_of_order(start_col: str, later_cols: Sequence[str]) -> Column:
    """Return whether the date in `start_col` is after any date in `later_cols`."""
    return any_of(F.col(start_col) > F.col(name) for name in later_cols)


def check_date_order(
    df: DataFrame, start_col: str, later_cols: Sequence[str]
) -> DataFrame:
    """Return rows where the date in `start_col` is after any date in `later_cols`. Null dates are ignored."""
    return filter_without_pushdown(df, is_out_of_order(start_col, later_cols))


def check_date_range(
    df: DataFrame, column: str, min_date: date, max_date: date
) -> DataFrame:
    """Return distinct dates outside an inclusive range, with their `row_count`."""
    return _count_rows_per_key(
        df.filter(
            ~F.col(column).between(date_literal(min_date), date_literal(max_date))
        ),
        [column],
    )


def check_measures(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return distinct invalid combinations of amount, quantity and price, sorted, with their `row_count`.

    A combination is invalid if any value is null or non-positive, or if amount is not quantity times price.
    """
    measures = [amount_col, quantity_col, price_col]
    return _count_rows_per_key(
        df.filter(~measures_are_valid(*map(F.col, measures))), measures
    ).orderBy(*measures)


def check_hidden_characters(df: DataFrame, column: str) -> DataFrame:
    """Return distinct values containing line breaks or leading spaces, with their length before and after cleaning."""
    values = df.select(F.col(column).alias("value")).distinct()
    lengths = {
        "original_length": visible_length("value"),
        "cleaned_length": F.length(strip_line_breaks("value")),
    }
    return values.withColumns(lengths).filter("original_length != cleaned_length")


def check_unmatched_keys(
    df: DataFrame,
    key: str,
    parent_df: DataFrame,
    parent_key: str,
    null_aware: bool = True,
) -> DataFrame:
    """Return rows whose key has no match in `parent_df`.

    `null_aware` applies SQL `NOT IN` semantics: a null key is reported only if the parent is empty, and any null
    parent key suppresses all violations. Otherwise, nulls never match. Spark's native `NOT IN` broadcasts the parent
    regardless of size, so this counts nulls first and then uses a regular anti-join.
    """
    if null_aware:
        parent_row_count, non_null_key_count = parent_df.agg(
            F.count("*"), F.count(parent_key)
        ).first()
        if parent_row_count == 0:
            return df
        if non_null_key_count < parent_row_count:
            return df.filter(F.lit(False))
        df = df.filter(F.isnotnull(key))
    return df.join(
        build_key_set(parent_df, parent_key),
        normalize_key(df, key) == F.col("known_key"),
        "left_anti",
    )


def check_foreign_keys(
    fact: DataFrame,
    dimensions: Mapping[str, tuple[DataFrame, str]],
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Return fact rows with no match in at least one `required` dimension. All dimensions are required by default.

    `dimensions` maps a name to a dimension and the join key it shares with the fact. The result includes the non-key
    columns of every dimension, followed by a `missing_<name>` flag for each.
    """
    flag_cols = {name: f"missing_{name}" for name in dimensions}
    for name, (dimension, key) in dimensions.items():
        attribute_cols = [column for column in dimension.columns if column != key]
        joined_df = fact.join(dimension.withColumn("_found", F.lit(True)), key, "left")
        fact = joined_df.select(
            *fact.columns, *attribute_cols, F.isnull("_found").alias(flag_cols[name])
        )
    orphans = fact.filter(
        any_of(F.col(flag_cols[name]) for name in required or dimensions)
    )
    return orphans.select(
        *(column for column in fact.columns if column not in flag_cols.values()),
        *flag_cols.values(),
    )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*(normalize_key(df, key).alias(key) for key in keys)).agg(
        F.count("*").alias("row_count")
    )


def _find_invalid_cells(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    is_invalid: Callable[[str], Column],
) -> DataFrame:
    invalid_df = df.filter(any_of(is_invalid(name) for name in columns))
    return invalid_df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        is_invalid("value")
    )
