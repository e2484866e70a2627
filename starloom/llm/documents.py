"""Helpers for reading documents and joining per-document results back to the source rows."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import default_setting
from starloom.sources.scratch import materialize_with_count, materialize_with_metrics

# `doc_id` can be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
ROWS_PER_TASK = 1_000_000
MAX_SKEWED_KEYS = 10_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default batches of 10,000 documents are held twice in the JVM and twice in Python, all off-heap.
    """
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4000000"
    )


def limit_plan_string_length(spark: SparkSession) -> AbstractContextManager:
    """Temporarily truncate query plan strings, unless the session already sets a limit.

    Spark retains the plan strings of its last 1,000 queries in memory, including any vocabulary literal in full.
    """
    return default_setting(spark, "spark.sql.maxPlanStringLength", "100000")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Return `texts(docs)` with the `text_hash` column that completes the document key."""
    return texts(docs).withColumn("text_hash", F.xxhash64("text"))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    how: str,
    keys: Sequence[str] = tuple(DOCUMENT_KEY_COLUMNS),
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"other_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_skewed_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: list[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join `df` to `groups`, salting skewed join keys.

    `groups` must have one row per key, with that key's row count in `members`. Keys with more than `rows_per_task`
    rows are salted by `doc_id` across as many tasks as needed. The threshold scales with the table size so that at
    most `MAX_SKEWED_KEYS` keys are salted, and only those keys are broadcast.
    """
    groups, metrics = materialize_with_metrics(
        groups, rows=F.sum("members"), largest=F.max("members")
    )
    rows_per_task = max(rows_per_task, (metrics["rows"] or 0) // MAX_SKEWED_KEYS)
    if (metrics["largest"] or 0) <= rows_per_task:
        return df.join(groups, keys, "left")
    n_salts = F.ceil(F.col("members") / rows_per_task)
    skewed_keys = groups.filter(n_salts > 1).select(*keys, n_salts.alias("salts"))
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("salts", F.lit(1)))
    salted = df.join(F.broadcast(skewed_keys), keys, "left").withColumn("salt", salt)
    replicated = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "salt"], "left").drop("salts", "salt")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in `excluded`, preserving all columns."""
    excluded, count = materialize_with_count(excluded.select(*DOCUMENT_KEY_COLUMNS))
    return (
        null_safe_join(_wrap_rows_in_struct(docs), excluded, "left_anti").select(
            "row.*"
        )
        if count
        else docs
    )


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of `docs` per document marked `kept` in any row of `keep_flags`, preserving all columns."""
    flags_by_doc = keep_flags.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), F.count("*").alias("deliveries")
    )
    affected, metrics = materialize_with_metrics(
        flags_by_doc.filter("NOT kept OR deliveries > 1"), repeated=F.count_if("kept")
    )
    unaffected = null_safe_join(
        _wrap_rows_in_struct(docs), affected, "left_anti"
    ).select("row.*")
    if not metrics["repeated"]:
        return unaffected
    duplicates = null_safe_join(
        _wrap_rows_in_struct(docs), affected.filter("kept"), "left_semi"
    )
    # Break ties between duplicates on a hash of the whole row, so a retried task picks the same row.
    deduplicated = duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Return the document key plus the original row nested in a struct, to avoid column name collisions."""
    key_columns = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]
    return docs.select(*key_columns, F.struct("*").alias("row"))
