"""Projections and filters. All are shuffle-free and support streaming DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.functions.dates import timestamp_literal
from starloom.schemas import LOAD_TIMESTAMP_COLUMN


def conform_schema(
    df: DataFrame, schema: StructType, text_width: int | None = None
) -> DataFrame:
    """Select exactly the columns of `schema`, in order, applying their types and comments.

    If `text_width` is set, longer strings fail the job instead of being truncated.
    """
    columns = []
    for field in schema:
        value = df[field.name]
        if df.schema[field.name].dataType != field.dataType:
            value = value.cast(field.dataType)
        if text_width is not None and isinstance(field.dataType, StringType):
            error_message = F.concat(
                F.lit(f"{field.name} is longer than {text_width} characters: "), value
            )
            value = F.when(
                F.length(value) > text_width, F.raise_error(error_message)
            ).otherwise(value)
        columns.append(value.alias(field.name, metadata=field.metadata))
    return df.select(*columns)


def add_audit_column(
    df: DataFrame, loaded_at: datetime | None = None, name: str = LOAD_TIMESTAMP_COLUMN
) -> DataFrame:
    """Add a load timestamp column, defaulting to the query start time."""
    return df.withColumn(
        name, timestamp_literal(loaded_at) if loaded_at else F.localtimestamp()
    )


def trim_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from string columns."""
    return df.withColumns({name: F.trim(name) for name in columns})


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows in which any key is null, using a filter that is pushed down to the file scan."""
    return df.filter(all_of(F.isnotnull(key) for key in keys))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns, such as parsed dates, without predicate pushdown.

    Spark pushes a plain filter down by inlining the column expressions. That evaluates them twice, and can make the
    generated method too large for the JVM to compile. The explode blocks the pushdown.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def filter_current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, which have a null end date."""
    return df.filter(F.isnull(end_col))


def select_and_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns; `column_map` maps each source column to its output name."""
    return df.select(*column_map).toDF(*column_map.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding a leading `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(lambda left, right: left & right, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(lambda left, right: left | right, conditions)
