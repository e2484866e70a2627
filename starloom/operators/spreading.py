"""Salted equi-joins that distribute skewed many-to-many keys across tasks.

Adaptive query execution (AQE) splits partitions by input size. It misses keys with small input but very large output,
and it can't split the nullable side of an outer join. This module detects such keys by row count and splits each key's
row pairs into a salt grid of tiles: each left row is assigned to one grid row, and each right row to one grid column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.hashing import hint_shuffle_hash
from starloom.operators.shaping import all_of
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.sizing import MAX_SHUFFLE_PARTITIONS

PAIRS_PER_TILE_SETTING = "spark.starloom.pairsPerTile"
DEFAULT_PAIRS_PER_TILE = 250_000
# Up to this many right rows per key, a task's output size tracks its input size closely enough for AQE to handle.
_SKEW_THRESHOLD = 32


def find_skewed_keys(
    right: DataFrame, keys: Sequence[Column], left_count: Column | None = None
) -> DataFrame:
    """Return the skewed keys on the right side of a join, with their row counts.

    `left_count`, if known, is the number of left rows with the same key as each row of `right`.
    """
    key_fields = {f"_{i}": key for i, key in enumerate(keys)}
    left_count_aggs = (
        [] if left_count is None else [F.max(left_count).alias("_left_rows")]
    )
    skewed_keys = (
        right.filter(all_of(key.isNotNull() for key in keys))
        .groupBy(*(key.alias(name) for name, key in key_fields.items()))
        .agg(F.count("*").alias("_right_rows"), *left_count_aggs)
        .filter(F.col("_right_rows") > _SKEW_THRESHOLD)
        .withColumn("_key", F.struct(*key_fields))
        .drop(*key_fields)
    )
    # Neither result rescans `right` when reused. Usually there are no skewed keys, so there is nothing to materialize.
    return skewed_keys.limit(0) if skewed_keys.isEmpty() else materialize(skewed_keys)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[Column, Column]],
    how: str = "inner",
    condition: Column | None = None,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join on (left, right) key pairs and an optional `condition`, salting skewed keys.

    The two sides must not share column names. `right` is scanned an extra time to count its keys; `left` is counted
    only if some are skewed. Pass the result of `find_skewed_keys` as `crowded` to reuse its counts. `left` may be a
    streaming DataFrame.
    """
    join_condition = all_of(
        [
            *(lhs == rhs for lhs, rhs in keys),
            *([] if condition is None else [condition]),
        ]
    )
    left_key, right_key = (
        F.struct(*(key.alias(f"_{i}") for i, key in enumerate(side)))
        for side in zip(*keys)
    )
    if crowded is None:
        crowded = find_skewed_keys(right, [key for _, key in keys])
    if crowded.isEmpty():
        return left.join(hint_shuffle_hash(right), join_condition, how)

    # In an outer join, all candidates for a left row must be in one tile to determine whether any meets the condition.
    needs_outer_join = how == "left" and condition is not None
    grids, metrics = materialize_with_metrics(
        _compute_salt_grids(left, left_key, crowded, needs_outer_join),
        tiles=F.sum(F.col("_height") * F.col("_width")),
    )
    if not metrics["tiles"]:
        return left.join(right, join_condition, how)

    # Set the partition count explicitly, or AQE would coalesce the tiles because their input is small.
    num_partitions = min(4 * metrics["tiles"], MAX_SHUFFLE_PARTITIONS)
    salted_left = _salt_and_replicate(
        left, left_key, grids, "_height", "_width"
    ).repartition(num_partitions, "_key", "_own", "_other")
    salted_right = _salt_and_replicate(
        right, right_key, grids, "_width", "_height"
    ).toDF(*right.columns, "_match", "_column", "_row")
    same_tile = F.expr("_key = _match AND _own = _row AND _other = _column")
    salted_join = salted_left.join(
        salted_right.repartition(num_partitions, "_match", "_row", "_column").hint(
            "merge"
        ),
        same_tile if condition is None else same_tile & condition,
        "left" if needs_outer_join else "inner",
    )
    unsalted_left, unsalted_right = (
        side.join(grids, key == F.col("_key"), "left_anti")
        for side, key in ((left, left_key), (right, right_key))
    )
    return unsalted_left.join(unsalted_right, join_condition, how).union(
        salted_join.select(*left.columns, *right.columns)
    )


def _compute_salt_grids(
    left: DataFrame, left_key: Column, crowded: DataFrame, single_column: bool
) -> DataFrame:
    """Compute the salt grid `_height` and `_width` for each `_key` with more row pairs than fit in one tile."""
    if "_left_rows" in crowded.columns:
        counts = crowded
    elif left.isStreaming:
        # A stream can't be counted up front, so assume it has as many rows per key as the right side.
        counts = crowded.withColumn("_left_rows", F.col("_right_rows"))
    else:
        left_keys_df = left.select(left_key.alias("_key"))
        counts = (
            left_keys_df.groupBy("_key")
            .agg(F.count("*").alias("_left_rows"))
            .join(crowded, "_key")
        )
    pairs_per_tile = int(
        left.sparkSession.conf.get(PAIRS_PER_TILE_SETTING, str(DEFAULT_PAIRS_PER_TILE))
    )
    left_count = F.col("_left_rows").cast("double")
    right_count = F.col("_right_rows")
    num_tiles = F.ceil(
        F.least(
            left_count * right_count / pairs_per_tile, F.lit(MAX_SHUFFLE_PARTITIONS)
        )
    )
    # Square tiles minimize row replication.
    height = (
        num_tiles
        if single_column
        else F.least(num_tiles, F.ceil(F.sqrt(num_tiles * left_count / right_count)))
    )
    return counts.filter(num_tiles > 1).select(
        "_key", height.alias("_height"), F.ceil(num_tiles / height).alias("_width")
    )


def _salt_and_replicate(
    df: DataFrame, key: Column, grids: DataFrame, salt_dim: str, replica_dim: str
) -> DataFrame:
    """Return the rows whose key has a grid, salted along one axis (`_own`) and replicated along the other (`_other`)."""
    # Unlike a random salt, a row's values and its index among duplicates are stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    skewed_rows = df.withColumn("_lot", row_hash).join(grids, key == F.col("_key"))
    duplicate_index = (
        F.lit(1)
        if df.isStreaming
        else F.row_number().over(Window.partitionBy("_lot").orderBy(F.lit(1)))
    )
    salt = F.pmod(F.xxhash64("_lot", duplicate_index), F.col(salt_dim))
    salted = skewed_rows.withColumn("_own", salt).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col(replica_dim) - 1))
    )
    return salted.select(*df.columns, "_key", "_own", "_other")
