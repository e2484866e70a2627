"""Corpus pipeline: quality filtering, exact and near deduplication, decontamination and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("exact_dedup", stages.keep_one_exact_copy),
    ("simhash_near_dedup", stages.keep_one_near_copy),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("byte_level_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token IDs of the documents in `sf_dir` that pass every stage."""
    return stages.run_stages(spark, sf_dir, STAGES)
