"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import TempFolder
from starloom.sources.tables import write_observed

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TempFolder] = {}
_folder_lock = threading.Lock()
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Local sessions fall back to the SQL warehouse directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    path, _ = _get_application_folder(spark).new_child()
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to a scratch table, and return a scan of that table.

    This truncates the lineage and gives Spark accurate size statistics. A join then broadcasts the table if it is
    under the broadcast threshold, and otherwise uses a plain shuffle whose skewed partitions adaptive query execution
    (AQE) can split. AQE cannot split them when an aggregate feeds the join directly.
    """
    materialized_df, _ = materialize_with_metrics(df)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the named aggregates observed during the write."""
    path, cleanup = _get_application_folder(df.sparkSession).new_child()
    metrics = {}
    if aggregates:
        metrics = write_observed(df, path, aggregates)
    else:
        df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df, metrics


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def materialize_where(df: DataFrame, condition: Column) -> tuple[DataFrame, int, int]:
    """Materialize the rows matching `condition` and return them with the matched and total row counts, in one pass."""
    input_observation = Observation()
    materialized_df, matched_count = materialize_with_count(
        df.observe(input_observation, F.count("*").alias("rows")).filter(condition)
    )
    return materialized_df, matched_count, input_observation.get["rows"]


def is_materialized(df: DataFrame) -> bool:
    """Return whether `df` was returned by `materialize` and has not been released."""
    return df in _cleanup_callbacks


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames, which must not be read afterwards. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and release it on exit, so that a stream doesn't accumulate one scratch table per batch."""
    materialized_df = materialize(df)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def _get_application_folder(spark: SparkSession) -> TempFolder:
    app_id = spark.sparkContext.applicationId
    with _folder_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = TempFolder(
                spark, get_checkpoint_folder(spark), "starloom"
            )
    return _application_folders[app_id]
