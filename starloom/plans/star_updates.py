"""Incremental updates of the published star schema from the live tables, rewriting only affected month partitions.

Existing dimension rows keep their surrogate keys, and new rows get the next available ones. A fact partition therefore
stays valid unless its order lines changed, or a product or customer it references gained or lost a dimension row.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.joins import normalize_key, join_null_safe
from starloom.operators.ordering import surrogate_key
from starloom.operators.shaping import conform_schema, union_all
from starloom.plans import gold, merges
from starloom.plans.layers import Layers
from starloom.plans.loads import publish_gold, register_gold_views
from starloom.plans.star_sources import StarSources
from starloom.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_SCHEMAS
from starloom.sources.partitions import (
    ORDER_MONTH,
    partition_by_order_month,
    collect_partition_values,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import StagedWrite, Warehouse


def update_star(warehouse: Warehouse, layers: Layers) -> None:
    """Publish the star schema from `layers`, whose sales must come from the warehouse's live table.

    The first update after merging into a snapshot is a full load partitioned by order month. Subsequent updates
    overwrite only the affected partitions.
    """
    fact_table = f"gold.{FACT_SALES}"
    current_sources = StarSources.current(warehouse)
    published_sources = StarSources.published(warehouse)
    if not (
        published_sources
        and published_sources.sales_months
        and warehouse.contents(fact_table).partition_by
    ):
        publish_gold(warehouse, layers, by_month=True)
        return

    tasks = {
        table: partial(_stage_dimension, warehouse, layers, table)
        for table in gold.DIMENSIONS
    }
    staged_dimensions, rekeyed_month_dfs = zip(
        *run_concurrently(warehouse.spark, tasks).values()
    )
    affected_months = current_sources.months_changed_since(published_sources).union(
        collect_partition_values(union_all(rekeyed_month_dfs), ORDER_MONTH)
    )
    dimensions = dict(zip(gold.DIMENSIONS, map(warehouse.scan, staged_dimensions)))
    sales_df = warehouse.table_scan(merges.LIVE_SALES, partitions=affected_months)
    fact_df = conform_schema(
        gold.fact_sales(sales_df, dimensions[DIM_PRODUCTS], dimensions[DIM_CUSTOMERS]),
        GOLD_SCHEMAS[FACT_SALES],
    )
    staged_fact = warehouse.stage(
        fact_table, partition_by_order_month(fact_df, "order_date"), ORDER_MONTH
    )
    warehouse.publish(
        *staged_dimensions,
        warehouse.with_other_partitions(staged_fact, affected_months),
        label=current_sources.label,
    )
    register_gold_views(warehouse)


def assign_stable_keys(
    members_df: DataFrame,
    stored_df: DataFrame,
    natural_key_col: str,
    surrogate_key_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign surrogate keys to `members_df`, reusing those in `stored_df` where possible.

    The nth row of a natural key gets the surrogate key of its nth stored row, if there is one. Also returns the
    normalized natural keys that gained or lost rows, in a `member` column.
    """
    old_df = _number_rows_per_key(
        stored_df.select(natural_key_col, surrogate_key_col),
        natural_key_col,
        [surrogate_key_col],
    ).drop(natural_key_col)
    new_df = _number_rows_per_key(members_df, natural_key_col, [])
    joined_df = materialize(join_null_safe(new_df, old_df, ["member", "turn"], "left"))
    added_df = joined_df.filter(F.isnull(surrogate_key_col)).drop(surrogate_key_col)
    removed_df = join_null_safe(old_df, new_df, ["member", "turn"], "left_anti")
    added_with_keys_df = surrogate_key(
        added_df,
        ["member", "turn"],
        surrogate_key_col,
        start=(stored_df.agg(F.max(surrogate_key_col)).first()[0] or 0) + 1,
    )
    dimension_df = (
        joined_df.filter(F.isnotnull(surrogate_key_col))
        .unionByName(added_with_keys_df)
        .select(surrogate_key_col, *members_df.columns)
    )
    return dimension_df, added_df.select("member").union(removed_df.select("member"))


def _number_rows_per_key(
    df: DataFrame, natural_key_col: str, order_by: list[str]
) -> DataFrame:
    """Add `member` (the normalized natural key) and `turn` (the zero-based row number per key). Handles skewed keys."""
    numbered_df = surrogate_key(
        df.withColumn("member", normalize_key(df, natural_key_col)),
        ["member", *order_by],
        "turn",
    )
    offsets_df = materialize(
        numbered_df.groupBy("member").agg(F.min("turn").alias("first"))
    )
    return (
        join_null_safe(numbered_df, offsets_df, ["member"])
        .withColumn("turn", F.col("turn") - F.col("first"))
        .drop("first")
    )


def _stage_dimension(
    warehouse: Warehouse, layers: Layers, table: str
) -> tuple[StagedWrite, DataFrame]:
    """Stage a dimension with stable surrogate keys. Also return the order months whose foreign keys need recomputing."""
    dimension = gold.DIMENSIONS[table]
    stored_df = warehouse.table_scan(f"gold.{table}")
    dimension_df, changed_keys_df = assign_stable_keys(
        layers.members(table), stored_df, dimension.natural_key, dimension.surrogate_key
    )
    sales_df = warehouse.table_scan(merges.LIVE_SALES)
    join_condition = normalize_key(sales_df, dimension.sales_key) == F.col("member")
    months_df = sales_df.join(
        materialize(changed_keys_df.distinct()), join_condition, "left_semi"
    ).select(ORDER_MONTH)
    return (
        warehouse.stage(
            f"gold.{table}", conform_schema(dimension_df, GOLD_SCHEMAS[table])
        ),
        months_df,
    )
