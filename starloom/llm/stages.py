"""Pipeline stages that turn raw documents into training tokens. Each takes a session, documents and a data directory.

Every stage except `tokenize` returns a subset of its input rows with all columns unchanged. Null text is treated as
empty, other columns may hold any values, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.documents import read_table, limit_arrow_batch_size
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.jobs import encode_and_decode, read_training_labels
from starloom.llm.quality import (
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from starloom.llm.simhash import drop_near_duplicates
from starloom.sources.scratch import is_materialized, materialize, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on labelled documents in `data_dir`. With none, keep all."""
    statistics = compute_document_statistics(read_table(spark, data_dir, "documents"))
    with limit_arrow_batch_size(spark):
        return materialize(
            drop_low_quality(
                docs,
                fit_quality_model(statistics, read_training_labels(spark, data_dir)),
            )
        )


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate identical texts, including duplicate rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar texts using SimHash, including duplicate rows, keeping one row with the smallest id."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop every row that contains a passage from the `benchmark` table in `data_dir`."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's byte-level token `ids`, its token count, and digests of the ids and the decoded text."""
    return encode_and_decode(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Apply named stages to `documents` in `data_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in stages:
        result = stage(spark, docs, data_dir)
        if result is docs or not is_materialized(result):
            result = materialize(result)
        release(docs)
        docs = result
    return docs
