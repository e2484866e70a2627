"""Global row numbers, running totals and ranks without shuffling the table into a single partition.

Rows are range-partitioned and materialized once, so every later pass sees the same sampled range bounds. Each
partition is then processed independently and adjusted by a single offset: the total of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.joins import join_null_safe
from starloom.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def surrogate_key(
    df: DataFrame, order_by: Sequence[Column | str], key_col: str, start: int = 1
) -> DataFrame:
    """Prepend a gap-free, sequential surrogate key column, ordered by `order_by`.

    The remaining columns break ties, so keys do not depend on input order or partitioning. Duplicate rows get
    consecutive keys, and may span range partitions if they came from different input partitions.
    """
    order_cols = {key for key in order_by if isinstance(key, str)}
    sort_keys = [
        *order_by,
        *(column for column in df.columns if column not in order_cols),
        "_origin",
    ]
    partitioned_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_row"),
        )
    )
    [row_counts] = _collect_partition_sums(partitioned_df, F.count("*"))
    return partitioned_df.select(
        (_get_partition_offset(row_counts) + F.col("_row") + start).alias(key_col),
        *df.columns,
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running total column, including the current row, for each named integer expression in `values`.

    `order_by` must uniquely identify each row. Also returns the grand total of each expression.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_sums = _collect_partition_sums(
        partitioned_df, *(total(value) for value in values.values())
    )
    running_totals = {
        name: _get_partition_offset(sums) + total(value, window)
        for (name, value), sums in zip(values.items(), partition_sums)
    }
    return partitioned_df.withColumns(running_totals).drop("_range"), {
        name: sum(sums) for name, sums in zip(values, partition_sums)
    }


def rank_in_group(
    df: DataFrame, group_cols: Sequence[str], measure: str, rank_col: str
) -> DataFrame:
    """Rank rows by descending `measure` within groups of any size. As in SQL `RANK`, ties share a rank and leave gaps.

    Only distinct (group, measure) pairs are sorted. `df` is read twice.
    """
    counts = df.groupBy(*group_cols, measure).agg(F.count("*").alias("_rows"))
    counts, _ = add_running_totals(
        counts, [*group_cols, F.desc(measure)], _through=F.col("_rows")
    )
    counts = counts.withColumn("_before", F.col("_through") - F.col("_rows"))
    group_offsets = counts.groupBy(*group_cols).agg(
        F.min("_before").alias("_before_group")
    )
    ranks = join_null_safe(counts, materialize(group_offsets), group_cols).select(
        *group_cols,
        measure,
        (F.col("_before") - F.col("_before_group") + 1).alias(rank_col),
    )
    return join_null_safe(df, ranks, [*group_cols, measure])


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to `levels` for each non-null integer metric.

    The score is 1 + floor(`levels` * fraction of rows with a lower value), so ties get equal scores. Only distinct
    values are sorted to find the `levels - 1` exact cutoffs, which rows are then compared against. `df` is read twice.
    """
    metric_array = F.array(*(metric.cast("bigint") for metric in metrics.values()))
    unpivoted_df = df.select(F.posexplode(metric_array).alias("merit", "value"))
    counts = unpivoted_df.groupBy("merit", "value").agg(F.count("*").alias("rows"))
    counts, totals = add_running_totals(
        counts, ["merit", "value"], through=F.col("rows")
    )
    row_count = totals["through"] // len(metrics)
    rows_below = (
        F.col("through") - F.col("rows") - F.col("merit").cast("bigint") * row_count
    )
    cutoff_aggs = [
        F.min(F.when(rows_below * levels >= level * row_count, F.col("value")))
        for level in range(1, levels)
    ]
    cutoffs = {
        row[0]: row[1:] for row in counts.groupBy("merit").agg(*cutoff_aggs).collect()
    }
    scores = {
        name: sum(
            (
                (metric >= cutoff).cast("int")
                for cutoff in cutoffs.get(i, ())
                if cutoff is not None
            ),
            F.lit(1),
        )
        for i, (name, metric) in enumerate(metrics.items())
    }
    return df.withColumns(scores)


def _collect_partition_sums(
    partitioned_df: DataFrame, *aggregates: Column
) -> list[list[int]]:
    """Collect each aggregate's values in partition order. The result size is bounded by the shuffle partition count."""
    partition_sums = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy("_range").agg(*aggregates).collect()
    }
    zeros = (0,) * len(aggregates)
    rows = [
        partition_sums.get(partition_id, zeros)
        for partition_id in range(max(partition_sums, default=0) + 1)
    ]
    return [list(column) for column in zip(*rows)]


def _get_partition_offset(partition_sums: Sequence[int]) -> Column:
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(partition_sums[:-1], initial=0)
    )
    return F.expr(f"array({offsets})[_range]")
