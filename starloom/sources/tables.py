"""Parquet readers and writers. Each source table is a file or directory, `<table>.parquet`, in the data directory."""

import re
from collections.abc import Mapping, Sequence

import pyarrow
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schemas import SOURCE_SCHEMAS
from starloom.session import OPEN_FILES_SETTING, SQL_SETTINGS, default_setting

BATCH_SIZE_SETTING = "spark.starloom.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 16 * 2**30


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a source table, reading each file once and processing any backlog in size-limited micro-batches."""
    batch_bytes = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_BYTES))
    # The file source accepts a directory or glob, but not a file. A single-name glob matches a file or a directory.
    glob_pattern = (
        re.sub(r"[*?\[\]{}]", r"\\\g<0>", str(data_dir)) + f"/{{{table}.parquet}}"
    )
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(glob_pattern)
    )


def write_observed(
    df: DataFrame,
    path: str,
    aggregates: Mapping[str, Column],
    partition_by: str | list[str] | None = None,
) -> dict:
    """Write `df` to a new directory and return the named aggregates, observed during the write without a second pass.

    Partitioned writes use concurrent file writers. By default, Spark would buffer and sort each task's rows first.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    writer = observed_df.write
    if partition_by:
        # Partitioned tables are the large ones, so stronger compression is worth the cost.
        writer = writer.option("compression", "zstd")
        with default_setting(
            df.sparkSession, OPEN_FILES_SETTING, SQL_SETTINGS[OPEN_FILES_SETTING]
        ):
            writer.parquet(path, partitionBy=partition_by)
    else:
        writer.parquet(path)
    return dict(observation.get)


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few report rows. Arrow embeds them in the plan, so no Python worker is started."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
