"""Shuffle hash join hints for joining a large input to a lookup table without sorting either side."""

from pyspark.sql import DataFrame

from starloom.sources.sizing import (
    get_broadcast_threshold,
    estimate_bytes,
    get_max_hash_table_bytes,
    get_shuffle_partitions,
)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint the right side of a join as the shuffle hash build side, so a task holds only its partition of `df`.

    Join keys in `df` must have few duplicates. The hint is skipped if Spark will broadcast `df`, or if its partitions
    would be too large, because a hash table cannot spill to disk as a sort can.
    """
    spark = df.sparkSession
    use_hash_join = (
        get_broadcast_threshold(spark)
        < estimate_bytes(df)
        <= get_shuffle_partitions(spark) * get_max_hash_table_bytes(spark)
    )
    return df.hint("shuffle_hash") if use_hash_join else df
