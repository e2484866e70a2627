"""Exactly-once streaming sinks for warehouse tables. Each returns a writer; the caller sets the trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.sources.warehouse import Warehouse

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def get_or_create_static_lookup(
    warehouse: Warehouse, table: str, build_lookup: Callable[[], DataFrame]
) -> DataFrame:
    """Return a static lookup table, building it on the stream's first run and reusing it across restarts."""
    if not warehouse.exists(table):
        warehouse.full_refresh(table, build_lookup())
    return warehouse.table_scan(table)


def append_rows(
    stream: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Append using Spark's file sink, whose metadata log hides files of uncommitted batches from readers."""
    warehouse.create(table, stream.schema)
    return (
        _checkpointed_writer(stream, warehouse, table)
        .format("parquet")
        .option("path", warehouse.contents(table).folder)
    )


def foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each micro-batch and its number to `write_batch`, which updates `table` and must be idempotent."""

    def write_batch_with_aqe(batch_df: DataFrame, batch_no: int) -> None:
        # Streaming disables adaptive query execution (AQE) in its session. Restore the setting to handle skewed joins.
        batch_df.sparkSession.conf.set(
            _ADAPTIVE_SETTING, warehouse.spark.conf.get(_ADAPTIVE_SETTING)
        )
        write_batch(batch_df, batch_no)

    return (
        _checkpointed_writer(stream, warehouse, table)
        .outputMode("update")
        .foreachBatch(write_batch_with_aqe)
    )


def update_running_totals(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Maintain a small table of running totals by `keys`, adding the output of `aggregate_batch` for each micro-batch.

    The table itself is the state. Each version is labelled with the last batch number applied, so a batch replayed
    after a restart is skipped instead of double-counted.
    """

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        if warehouse.label(table) == str(batch_no):
            return
        totals = aggregate_batch(batch_df)
        if warehouse.exists(table):
            sum_exprs = [
                F.sum(name).alias(name) for name in totals.columns if name not in keys
            ]
            totals = (
                totals.unionByName(warehouse.table_scan(table))
                .groupBy(*keys)
                .agg(*sum_exprs)
            )
        warehouse.full_refresh(table, totals, label=str(batch_no))

    return foreach_batch_writer(stream, warehouse, table, merge_batch)


def _checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Return a writer that checkpoints in the table's folder, so checkpoint and data are moved or dropped together."""
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.folder(table)}/_checkpoint"
    )
