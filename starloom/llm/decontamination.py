"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

Texts are tokenised into words: A to Z are lower-cased, and every non-alphanumeric ASCII character is a separator.
A window is an n-gram of `window_words` words from a benchmark item, or the whole item if it is shorter. The window
hashes are broadcast and joined against every position of every document, and each match is verified by comparing the
words to rule out hash collisions. Only the matches and one row per document are shuffled, never the text.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    with_text_hash,
    null_safe_join,
    text_or_empty,
    exclude_documents,
)
from starloom.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10
BROADCAST_BYTES = 256 * 2**20

# ASCII characters other than digits and letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `n_hit`, `item_ids` and `spans` for each row of `docs`.

    `benchmark` must have `item_id` and `text`. A word is contaminated if it falls within a matching window. `n_hit`
    counts these words, `spans` holds their ranges as (start, end) word indices with an exclusive end, and `item_ids`
    lists the matching items in sorted order. Null and empty texts have no words and never match. Duplicate items count
    once; items with a null id still match but are omitted from `item_ids`. If the windows exceed `broadcast_bytes`,
    a shuffle join is used instead, with the same result.
    """
    windows, lengths = _benchmark_windows(benchmark, window_words, broadcast_bytes)
    join_condition = (F.col("hash") == F.col("item_hash")) & (
        F.col("window") == F.col("item_window")
    )
    is_match = F.col("item_hash").isNotNull()
    # Keep each document's first window even without a match, so a single scan also covers uncontaminated documents.
    is_first_window = (F.coalesce("start", F.lit(0)) == 0) & (
        F.col("length") == lengths[0]
    )
    joined = (
        _document_windows(docs, lengths)
        .join(windows, join_condition, "left")
        .filter(is_match | is_first_window)
    )
    match_span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    matches_by_doc = joined.groupBy(*DOCUMENT_KEY_COLUMNS, "n_words").agg(
        F.count_if(is_first_window).alias("deliveries"),
        F.array_sort(F.collect_set(F.when(is_match, match_span))).alias("occurrences"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    matched_positions = F.flatten(
        F.transform(
            "occurrences", lambda span: F.sequence(span["start"], span["end"] - 1)
        )
    )
    return (
        matches_by_doc.withColumn("covered", F.array_distinct(matched_positions))
        .withColumn("delivery", F.explode(F.sequence(F.lit(1), "deliveries")))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "n_words",
            F.size("covered").cast("bigint").alias("n_hit"),
            "item_ids",
            _consecutive_ranges(F.col("covered")).alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` that have no contaminated words, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id` and `text`, with contaminated words and their trailing separators removed."""
    contaminated = (
        find_contamination(docs, benchmark, window_words)
        .filter("n_hit > 0")
        .select(*DOCUMENT_KEY_COLUMNS, "spans")
        .distinct()
    )
    # Prepend a space so that piece 0 holds any leading separators and word n is always piece n + 1.
    pieces = F.split(
        F.concat(F.lit(" "), "text"), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    )
    clean_segments = F.zip_with(
        F.array_prepend(F.col("spans.end"), -1),
        F.array_append(F.col("spans.start"), F.size("pieces")),
        lambda start, end: F.slice("pieces", start + 2, end - start),
    )
    cleaned_text = F.substr(F.array_join(F.flatten(clean_segments), ""), F.lit(2))
    return (
        null_safe_join(with_text_hash(docs), materialize(contaminated), "left")
        .withColumn("pieces", F.when(F.col("spans").isNotNull(), pieces))
        .select("doc_id", F.coalesce(cleaned_text, "text").alias("text"))
    )


def _split_words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _hash_words(words_column: str) -> Column:
    return F.transform(words_column, lambda word: F.xxhash64(word))


def _benchmark_windows(
    benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return the distinct windows with their item ids (broadcast if small enough) and the distinct window lengths."""
    items = benchmark.select(
        "item_id", _split_words(text_or_empty()).alias("words")
    ).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1)
    )
    distinct_windows = (
        items.select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", "start", window_words).alias("item_window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("item_hash", F.xxhash64(_hash_words("item_window")))
    )
    slots_per_row = F.size("item_window") + F.size("item_ids") + 6
    windows, metrics = materialize_with_metrics(
        distinct_windows,
        lengths=F.collect_set(F.size("item_window")),
        size=F.sum(
            F.octet_length(F.array_join("item_window", "")) + 16 * slots_per_row
        ),
    )
    can_broadcast = (metrics["size"] or 0) <= broadcast_bytes
    return F.broadcast(windows) if can_broadcast else windows, sorted(
        metrics["lengths"]
    ) or [window_words]


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per word position and window length. Codegen only evaluates `window` when it is compared."""
    start = F.col("start") + 1
    return (
        with_text_hash(docs)
        .select(*DOCUMENT_KEY_COLUMNS, _split_words(F.col("text")).alias("words"))
        .withColumns(
            {"hashes": _hash_words("words"), "n_words": F.size("words").cast("bigint")}
        )
        .select("*", F.explode(F.lit(lengths)).alias("length"))
        .select("*", F.posexplode_outer("hashes").alias("start", "word_hash"))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "n_words",
            "start",
            "length",
            F.when(
                F.expr("start + length <= n_words"),
                F.xxhash64(F.slice("hashes", start, "length")),
            ).alias("hash"),
            F.slice("words", start, "length").alias("window"),
        )
    )


def _consecutive_ranges(sorted_values: Column) -> Column:
    """Collapse consecutive integers in an ascending array into (start, end) ranges with an exclusive end."""
    run_starts = F.filter(
        sorted_values, lambda x, i: ~F.get(sorted_values, i - 1).eqNullSafe(x - 1)
    )
    run_ends = F.filter(
        sorted_values, lambda x, i: ~F.get(sorted_values, i + 1).eqNullSafe(x + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
