"""Small test corpora and helpers. All text defined here is synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow.parquet
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "text_hash",
    "other_doc_id",
    "row",
    "words",
    "hash",
    "start",
    "length",
    "size",
    "group",
    "members",
    "digest",
    "kept",
    "fingerprint",
    "score",
    "label",
    "statistics",
    "spans",
    "ids",
    "part",
    "shard",
    "first",
    "n_lines",
    "a.b",
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "One word or TWO, it's 12 o'clock\n\n  été 日本語 🙂\x00\x1c x "),
    (5, "a repeated row"),
    (5, "a repeated row"),
    (6, "one text under an id"),
    (6, "another text under the same id"),
    (None, "a text without an id"),
    (None, "a repeated row"),
    (None, None),
    (-7, " ".join(f"w{i % 4999}" + "\n" * (i % 50 == 0) for i in range(60_000))),
    (2**62, "x" * 50_000),
]


def create_documents_df(spark, records):
    """Create a documents DataFrame with up to three partitions and extra columns to expose name collisions."""
    extra_columns = [
        F.lit(None if i % 2 else name).cast("string").alias(name)
        for i, name in enumerate(CONFLICTING_COLUMNS)
    ]
    return (
        create_df(spark, DOCUMENTS_SCHEMA, records)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def generate_text(seed, words=60):
    rng = random.Random(seed)
    syllables = ["th", "er", "on", "an", "re", "ing", "st", "ou", "ea", "ly"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def read_sample_rows(data_dir, table_name, *columns):
    arrow_table = pyarrow.parquet.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def write_table(folder, table_name, schema, records):
    pyarrow.parquet.write_table(
        create_arrow_table(StructType.fromDDL(schema), records),
        Path(folder) / f"{table_name}.parquet",
    )


def query(data_dir, sql):
    """Run a DuckDB query against the `documents` and `benchmark` tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()
