"""Estimate table sizes from optimizer statistics and size shuffles accordingly."""

from pyspark.sql import DataFrame, SparkSession

PARTITION_BYTES_SETTING = "spark.starloom.fileBytesPerShufflePartition"
# About three million order lines, or a few hundred megabytes once they are sorted in memory.
DEFAULT_PARTITION_BYTES = 32 * 2**20
# Beyond this, tracking the shuffle blocks costs more than spilling does.
MAX_SHUFFLE_PARTITIONS = 100_000
HASH_TABLE_BYTES_SETTING = "spark.starloom.fileBytesPerHashTable"
# About a million rows, or one to two hundred megabytes once they are in a hash table.
DEFAULT_HASH_TABLE_BYTES = 8 * 2**20

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`. For a plain scan, this is the file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count as one per `bytes_per_task` of `df`, with a minimum of one per core.

    Falls back to the session's shuffle partition count when Spark's estimate is implausible, such as after a join.
    """
    return _clamp_task_count(df.sparkSession, estimate_bytes(df) // bytes_per_task)


def get_max_hash_table_bytes(spark: SparkSession) -> int:
    """Return the maximum input size, in on-disk bytes, that one task may load into a hash table."""
    return int(spark.conf.get(HASH_TABLE_BYTES_SETTING, str(DEFAULT_HASH_TABLE_BYTES)))


def estimate_hash_tasks(df: DataFrame) -> int:
    """Estimate the tasks needed to hash all rows of `df`. Uses leaf scan sizes, so it works after a lookup join too."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return _clamp_task_count(
        df.sparkSession, input_bytes // get_max_hash_table_bytes(df.sparkSession)
    )


def scale_hash_tasks(df: DataFrame, factor: int) -> int:
    """Scale `estimate_hash_tasks` by up to `factor`, for rows that are hashed more than once.

    Scaling stops at the bypass merge threshold, above which tasks buffer shuffle output in memory and spill it.
    """
    base_tasks = estimate_hash_tasks(df)
    bypass_threshold = int(
        df.sparkSession.conf.get(_BYPASS_MERGE_THRESHOLD_SETTING, "200")
    )
    return max(base_tasks, min(factor * base_tasks, bypass_threshold))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _clamp_task_count(spark: SparkSession, task_count: int) -> int:
    if task_count > 10 * MAX_SHUFFLE_PARTITIONS:
        task_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(task_count, MAX_SHUFFLE_PARTITIONS), spark.sparkContext.defaultParallelism
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the session's initial shuffle partition count if it is too low for the input size.

    The count is never decreased, since adaptive query execution coalesces small shuffle partitions. Intended for the
    session's owner; jobs never call this.
    """
    partition_bytes = int(
        spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
    )
    target_partitions = min(input_bytes // partition_bytes, MAX_SHUFFLE_PARTITIONS)
    if target_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, target_partitions)
