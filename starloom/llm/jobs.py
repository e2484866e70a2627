"""Jobs that run each operator on a data directory's full `documents` table and report one row per document.

Reports contain digests instead of texts and ids, so that two runs can be compared cheaply. Vocabulary files are
read from `tokenizer_dir`, which defaults to the environment variable `TOKENIZER_DIR`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, quality
from starloom.llm.decontamination import find_contamination
from starloom.llm.documents import (
    limit_plan_string_length,
    read_table,
    limit_arrow_batch_size,
)
from starloom.llm.exact_dedup import find_duplicate_groups
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from starloom.llm.pii import detect_pii, fit_tagger
from starloom.llm.pii_examples import create_synthetic_dataset
from starloom.llm.pii_patterns import BASE_KINDS
from starloom.llm.sharding import assign_shards
from starloom.llm.simhash import find_near_duplicate_groups
from starloom.llm.token_store import read_documents, write_tokens
from starloom.sources.scratch import materialize, new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BOILERPLATE_DOCUMENTS = 10
SHARDS = 16


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans and the number of pattern matches of each kind."""

    def format_spans(spans_column: str) -> Column:
        return F.array_join(
            F.transform(
                spans_column,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detections = detect_pii(
        read_table(spark, data_dir, "documents"),
        fit_tagger(create_synthetic_dataset(spark)),
    )
    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_dir, with_ids=False
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents; the rest are `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the `benchmark` table, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all lines that appear in ten or more documents, and report line counts and the cleaned text's digest."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, BOILERPLATE_DOCUMENTS, keep_first=False)
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store (temporary by default), then read them back and report on each."""
    store = store or new_scratch_path(spark)
    vocabulary_path = _vocabulary_file(TOKENIZER_FILE, tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store,
        vocabulary_path,
        END_OF_DOCUMENT,
    )
    stored = read_documents(spark, store, packed=True)
    return stored.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the document with the largest id as kept."""
    groups = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Train on 80% of `labels`; the rest are `held_out`."""
    statistics = materialize(
        quality.compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    scored = quality.score_quality(
        statistics,
        quality.fit_quality_model(statistics, read_training_labels(spark, data_dir)),
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, co-locating identical texts.

    `law` is the balancing metric. `grown_shard` is null because changing the shard count requires a full repack.
    """
    assignments = assign_shards(read_table(spark, data_dir, "documents"), shards=SHARDS)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the token ids and decoded bytes, and optionally `ids`.

    Token ids are hashed as little-endian 32-bit integers.
    """
    ranks = bpe.read_ranks(_vocabulary_file(RANK_FILE, tokenizer_dir))
    report = bpe.encode(docs, ranks, packed=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
        *(["ids"] if with_ids else []),
    )
    with limit_arrow_batch_size(docs.sparkSession), limit_plan_string_length(
        docs.sparkSession
    ):
        return materialize(report)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, excluding the quality model's holdout set."""
    return read_table(spark, data_dir, "labels").filter(~_in_quality_holdout())


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _in_quality_holdout() -> Column:
    return in_fold(0, of=5)


def _vocabulary_file(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
