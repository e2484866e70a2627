"""Operators for versioned records: deduplication, validity ranges, SCD Type 2 history and as-of joins.

Regardless of key skew, window partition sizes are bounded by a fixed multiple of the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import is_distinct_from
from starloom.operators.joins import normalize_key

SLICES_PER_DAY = 2048


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, ranking nulls last.

    Ties are broken by the remaining columns, ascending and from left to right, so the result is deterministic.
    Spark keeps only each task's top row per key before the shuffle, so hot keys don't cause skew.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    newest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(name) for name in order_by), *tiebreakers
    )
    return (
        df.withColumn("_place", F.row_number().over(newest_first))
        .filter("_place = 1")
        .drop("_place")
    )


def add_validity_end_date(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Set `end` to the day before the key's next version starts, or null for its last version.

    Versions are ordered by `start`, then by `tiebreakers` (default: all other columns). String keys are normalized
    for comparison.

    Partitioning by key alone would send a hot key to a single task. However, a version followed by another on the
    same day always ends the day before, regardless of which one comes next. Each day's rows are therefore sorted first
    in slices based on the input partitions, and only the last row per slice is compared with the key's other versions.
    """
    normalized_keys = [normalize_key(df, name) for name in keys]
    sort_cols = [
        start,
        *(
            tiebreakers
            if tiebreakers is not None
            else (name for name in df.columns if name != start)
        ),
    ]
    start_date = F.col(start).cast("date")

    slice_window = Window.partitionBy(*normalized_keys, start_date, "_slice").orderBy(
        *sort_cols
    )
    is_superseded = F.col("_settled")
    key_window = Window.partitionBy(
        *normalized_keys, F.when(is_superseded, F.hash(start_date, "_slice"))
    ).orderBy(*sort_cols)
    next_start = F.when(is_superseded, start_date).otherwise(
        F.lead(start_date).over(key_window)
    )
    return (
        df.withColumn("_slice", F.spark_partition_id() % SLICES_PER_DAY)
        .withColumn("_settled", F.lead("_slice").over(slice_window).isNotNull())
        .withColumn(end, F.date_sub(next_start, 1))
        .drop("_slice", "_settled")
    )


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert dated snapshots, at most one per key and day, into numbered versions with inclusive validity ranges.

    A snapshot whose `tracked_cols` are unchanged from the previous one does not create a new version.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    state = F.struct(*tracked_cols)
    return (
        df.withColumn("_opens", is_distinct_from(state, F.lag(state).over(window)))
        .filter("_opens")
        .select(
            *keys,
            F.row_number().over(window).alias("version_no"),
            *tracked_cols,
            F.col(date_col).alias("valid_from"),
            F.date_sub(F.lead(date_col).over(window), 1).alias("valid_to"),
        )
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Enrich each event with the attributes of its key's latest version starting on or before the event date.

    Both sides must use the same key and date column names and have at most one row per key and day, so aggregate
    first. They are unioned and sorted by date within each key, so an event never matches more than one version.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (*keys, date_col)
    ]
    version_starts = versions.dropna(subset=[*keys, date_col]).select(
        *keys, date_col, F.struct(*attribute_cols).alias("_version")
    )
    is_event = F.isnull("_version")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.unionByName(version_starts, allowMissingColumns=True)
        .withColumn(
            "_applies", F.last("_version", ignorenulls=True).over(running_window)
        )
        .filter(is_event)
        .select(*events.columns, "_applies.*")
    )
