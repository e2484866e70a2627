"""Lookup joins that preserve every input row and handle key skew on either side.

No broadcast is forced. Lookup tables are scans with known sizes, so Spark broadcasts them only below its threshold.
Larger tables are shuffled, and adaptive query execution splits skewed input partitions. Keys that are also
duplicated in the lookup table are distributed across tasks by `spread_join`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.text import fold
from starloom.operators.hashing import hint_shuffle_hash
from starloom.operators.shaping import all_of
from starloom.operators.spreading import find_skewed_keys, spread_join
from starloom.sources.scratch import materialize, materialized
from starloom.sources.sizing import get_broadcast_threshold, estimate_bytes


def normalize_key(df: DataFrame, key: str) -> Column:
    """Normalize a key for joining and grouping. String keys go through `fold`; other types are unchanged."""
    return fold(key) if isinstance(df.schema[key].dataType, StringType) else F.col(key)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_key: str,
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join `lookup_df` to `df`. Unmatched rows get nulls, and duplicate lookup keys cause fan-out.

    String keys match ignoring case and trailing spaces. Nulls never match. Pass the lookup table's `find_skewed_keys`
    result as `skewed_keys` if it has already been computed.
    """
    return spread_join(
        df,
        lookup_df,
        [(normalize_key(df, key), normalize_key(lookup_df, lookup_key))],
        "left",
        crowded=skewed_keys,
    )


def get_hot_key_rows(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Return all `lookup_df` rows for the most frequent keys in `df`, up to about half the broadcast threshold.

    Also returns the `find_skewed_keys` result for the remaining rows of `df`, so their lookup need not recompute it.
    Returns None if Spark can broadcast the entire lookup table or if broadcasting is disabled.
    """
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    lookup_bytes = estimate_bytes(lookup_df)
    if not 0 < broadcast_threshold < lookup_bytes:
        return None
    key_counts = df.groupBy(normalize_key(df, key).alias("_used")).agg(
        F.count("*").alias("_uses")
    )
    joined_df = lookup_df.join(
        key_counts, normalize_key(lookup_df, lookup_key) == F.col("_used"), "left"
    ).drop("_used")
    with materialized(joined_df.fillna(0, ["_uses"])) as joined_df:
        [cutoff] = joined_df.agg(
            F.approx_percentile("_uses", 1 - broadcast_threshold / lookup_bytes / 2)
        ).first()
        is_hot_key = F.col("_uses") > (cutoff or 0)
        cold_key_count = F.when(is_hot_key, 0).otherwise(F.col("_uses"))
        skewed_keys = find_skewed_keys(
            joined_df, [normalize_key(lookup_df, lookup_key)], cold_key_count
        )
        return materialize(joined_df.filter(is_hot_key).drop("_uses")), skewed_keys


@dataclass(frozen=True)
class KeyLookup:
    """Mapping from a fact column to a dimension's surrogate key."""

    dimension: DataFrame
    fact_key: str
    natural_key: str
    surrogate_key: str


def lookup_surrogate_keys(fact: DataFrame, lookups: Sequence[KeyLookup]) -> DataFrame:
    """Replace natural keys with surrogate keys. Unmatched fact rows are kept with a null surrogate key."""
    for lookup in lookups:
        key_mapping = lookup.dimension.select(
            F.col(lookup.natural_key).alias("_natural"), lookup.surrogate_key
        )
        fact = lookup_join(fact, key_mapping, lookup.fact_key, "_natural").drop(
            lookup.fact_key, "_natural"
        )
    return fact


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct, normalized, non-null keys of `df` as `known_key`."""
    return (
        df.select(normalize_key(df, key).alias("known_key"))
        .filter("known_key IS NOT NULL")
        .distinct()
    )


def build_key_set(df: DataFrame, key: str) -> DataFrame:
    """Materialize the result of `get_distinct_keys` for joining with a large input."""
    return materialize(get_distinct_keys(df, key))


def flag_known_keys(
    df: DataFrame, key: str, known_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose key is in a `build_key_set` result. Row count is preserved, and null keys are flagged false."""
    joined_df = df.join(
        hint_shuffle_hash(known_keys),
        normalize_key(df, key) == F.col("known_key"),
        "left",
    )
    return joined_df.withColumn(flag_col, F.isnotnull("known_key")).drop("known_key")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, without normalization. Keeps the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(F.equal_null(key, alias) for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
