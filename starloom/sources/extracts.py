"""Read CSV extracts line by line and map their fields to a declared schema by position.

The extracts are unquoted, so every comma is a delimiter and quotes are literal text. Spark's CSV reader doesn't
report the line number or failing field of a malformed record, and operators need both to get the extract fixed.
A delivery is therefore read as numbered lines (`source_file`, `chunk_no`, `line_no`, `line_text`), and each line is
then validated with built-in expressions, without a shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.measures import total
from starloom.operators.shaping import union_all, filter_without_pushdown
from starloom.schemas import (
    BIGINT,
    DATE,
    EXTRACT_FILES,
    EXTRACT_LINES,
    INT,
    SOURCE_SCHEMAS,
    TEXT,
    TEXT_WIDTH,
    TIMESTAMP,
)
from starloom.sources.files import Location
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.tables import read_source, create_small_df

MAX_REJECTS_PER_CHUNK = 10
REJECT_COLUMNS = (
    "source_file",
    "chunk_no",
    "line_no",
    "reason",
    "column_name",
    "line_text",
)

# Broadcast the split table up to this size (about a million splits). Above it, the lines have to be shuffled.
MAX_SPLIT_TABLE_BYTES = 256 * 2**20
_BYTES_PER_SPLIT = 64

# Required field formats. Spark's casts alone would also accept tabs, bare years, time zones and the year 0.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    DATE: _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}


class MissingExtract(ValueError):
    """Raised when an extract is missing or completely empty, without even a header."""


class TooManyRejects(ValueError):
    """Raised when an extract exceeds the reject limit, so its remaining lines can't be trusted."""


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery in `data_dir` as numbered lines, from its lines table if present, otherwise its CSV files."""
    if Location(spark, f"{data_dir}/{EXTRACT_LINES}.parquet").exists():
        return read_source(spark, data_dir, EXTRACT_LINES)
    return read_numbered_lines(spark, data_dir, EXTRACT_FILES.values())


def read_numbered_lines(
    spark: SparkSession, folder: str, source_files: Iterable[str]
) -> DataFrame:
    """Read text files with line numbers. If a source file is a directory, each file in it is treated as a chunk.

    Large files are read in parallel. Each task copies its split to scratch space, which also snapshots the delivery
    against later changes. A table with one row per split then supplies the line offsets. Missing files are skipped.
    """
    scans = [
        spark.read.text(f"{folder}/{name}", lineSep="\n").select(
            F.lit(name).alias("source_file"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
        for name in source_files
        if Location(spark, f"{folder}/{name}").exists()
    ]
    if not scans:
        return create_small_df(spark, [], SOURCE_SCHEMAS[EXTRACT_LINES])
    lines_df = materialize(union_all(scans))

    split_keys = ["path", "split_start"]
    running_line_count = F.sum("lines").over(
        Window.partitionBy("source_file", "path").orderBy("split_start")
    )
    splits_df, metrics = materialize_with_metrics(
        lines_df.groupBy("source_file", *split_keys)
        .agg(F.max("position").alias("last_position"), F.count("*").alias("lines"))
        .select(
            *split_keys,
            F.dense_rank()
            .over(Window.partitionBy("source_file").orderBy("path"))
            .cast("bigint")
            .alias("chunk_no"),
            (running_line_count - F.col("last_position")).alias("shift"),
        ),
        size=total(F.octet_length("path") + _BYTES_PER_SPLIT),
    )
    if metrics["size"] <= MAX_SPLIT_TABLE_BYTES:
        splits_df = F.broadcast(splits_df)
    line_no = F.col("position") + F.col("shift")
    return lines_df.join(splits_df, split_keys).select(
        "source_file", "chunk_no", line_no.alias("line_no"), "line_text"
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into typed columns and a reject reason, keeping its location and raw text.

    Headers and empty lines are skipped. `reason` is null for a valid line, otherwise `field_count`, `too_long` or
    `bad_value`, with the leftmost failing column in `column_name`. Also supports streaming DataFrames.
    """
    raw_text = F.col("line_text")
    stripped_text = F.when(
        raw_text.endswith("\r"), F.left(raw_text, F.length(raw_text) - 1)
    ).otherwise(raw_text)
    fields_df = lines_df.filter(
        (F.col("line_no") != 1) & ~raw_text.isin("", "\r")
    ).withColumn("_fields", F.split(stripped_text, ","))

    typed_columns, error_exprs = {}, []
    for position, column in enumerate(schema):
        field = f"get(_fields, {position})"
        if column.dataType == TEXT:
            value = f"nullif({field}, '')"
            is_invalid = f"length({field}) > {TEXT_WIDTH}"
        else:
            is_well_formed = f"{field} RLIKE r'\\A *{_PATTERNS_BY_TYPE.get(column.dataType, '.+')} *\\z'"
            value = f"if({is_well_formed}, try_cast({field} AS {column.dataType.simpleString()}), NULL)"
            is_invalid = f"`{column.name}` IS NULL AND {field} != ''"
        typed_columns[column.name] = F.expr(value)
        error_exprs.append(F.when(F.expr(is_invalid), column.name))

    field_count_matches = F.size("_fields") == len(schema)
    failed_column = F.col("column_name")
    reason = (
        F.when(~field_count_matches, "field_count")
        .when(
            failed_column.isin(
                [column.name for column in schema if column.dataType == TEXT]
            ),
            "too_long",
        )
        .when(failed_column.isNotNull(), "bad_value")
    )
    return (
        fields_df.withColumns(typed_columns)
        .withColumn(
            "column_name", F.when(field_count_matches, F.coalesce(*error_exprs))
        )
        .withColumn("reason", reason)
        .drop("_fields")
    )


def get_accepted_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid lines as typed rows, with their chunk and line numbers."""
    return filter_without_pushdown(
        parse_lines(lines_df, schema), F.isnull("reason")
    ).select("chunk_no", "line_no", *schema.names)


def get_rejected_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines that fail schema validation, untruncated, with their location and reject reason."""
    return filter_without_pushdown(
        parse_lines(lines_df, schema), F.isnotnull("reason")
    ).select(*REJECT_COLUMNS)


def get_table_lines(delivery: DataFrame, table: str) -> DataFrame:
    """Filter a delivery to the lines of one raw table."""
    return delivery.filter(F.col("source_file") == EXTRACT_FILES[table])


def enforce_reject_limit(rejects_df: DataFrame, max_rejects: int) -> None:
    """Raise `TooManyRejects` if any chunk has more than `max_rejects` rejected lines."""
    over_limit_df = (
        rejects_df.groupBy("source_file", "chunk_no")
        .count()
        .filter(F.col("count") > max_rejects)
    )
    if worst_chunk := over_limit_df.orderBy(F.desc("count"), "chunk_no").first():
        source_file, chunk_no, count = worst_chunk
        raise TooManyRejects(
            f"chunk {chunk_no} of {source_file} has {count} rejected lines, more than {max_rejects}"
        )


def csv_ingest(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_rejects: int | None = MAX_REJECTS_PER_CHUNK,
) -> DataFrame:
    """Read the valid lines of a CSV file or directory of chunks, mapping fields to `schema` by position."""
    location = Location(spark, path)
    if not location.exists():
        raise MissingExtract(f"{path} does not exist")
    folder, _, name = str(location).rpartition("/")
    lines_df = read_numbered_lines(spark, folder, [name])
    if max_rejects is not None:
        enforce_reject_limit(get_rejected_lines(lines_df, schema), max_rejects)
    return get_accepted_lines(lines_df, schema)
