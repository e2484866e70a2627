"""Fuzzy string matching by edit distance, without an all-pairs comparison within each block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return all distinct pairs `text_a` < `text_b` that share blocking keys and have a Levenshtein distance of 1.

    Two such strings become equal when at most one character is deleted from each (Bocek, Hunt and Stiller, "Fast
    Similarity Search in Large Dictionaries", 2007), so candidates are joined on the hashes of these deletion variants.
    The number of strings per hash is bounded by string length and alphabet size, regardless of block size.
    """
    text, delete_pos = F.col("spelling"), F.col("gap")
    variant = F.concat(F.left(text, delete_pos), F.substr(text, delete_pos + 2))
    variants = (
        df.select(*blocking_keys, F.col(text_col).alias("spelling"))
        .dropna()
        .distinct()
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(text))))
        .select(
            F.xxhash64(*blocking_keys, variant).alias("variant"), *blocking_keys, text
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could broadcast an oversized side.
    right_variants = variants.withColumnRenamed("spelling", "text_b").hint("merge")
    return (
        variants.withColumnRenamed("spelling", "text_a")
        .join(right_variants, ["variant", *blocking_keys])
        .filter(
            (F.col("text_a") < F.col("text_b"))
            & (F.levenshtein("text_a", "text_b") == 1)
        )
        .select(*blocking_keys, "text_a", "text_b")
        .distinct()
    )
