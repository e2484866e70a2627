"""Deduplicate lines across documents by comparing only their hashes.

Line hashes are range-partitioned and sorted by hash, document and position to avoid skew: a line that appears in a
third of all documents is spread over a third of the tasks. Each task streams its sorted rows in batches, and the first
row in a run of equal hashes is that line's first occurrence. A run at a batch boundary may continue in another batch
or task, so its first few documents are resolved in a small second pass. The output is one compressed keep bitmap per
document.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import split_batches_by_bytes, positions_within, to_utf8_bytes
from starloom.llm.documents import DOCUMENT_KEY_COLUMNS, with_text_hash, null_safe_join
from starloom.sources.scratch import materialize, release

# The two halves of a line's 128-bit hash.
_LINE_KEY_COLUMNS = ["high", "low"]
_OCCURRENCES_SCHEMA = "doc_id bigint, text_hash bigint, high bigint, low bigint, n_lines int, positions array<int>"


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep_bitmap` for each document with lines to drop.

    Text is split on LF. A line's key is the line with ASCII whitespace trimmed and A to Z lower-cased. If a key has at
    least `min_length` characters and appears in at least `min_documents` documents, all its occurrences are dropped.
    `keep_first` retains the first one, ordered by `doc_id` (nulls first), `text_hash` and position. Duplicate rows
    count once. The bitmap has one bit per line, least significant bit first, and is DEFLATE-compressed; use
    `decode_keep_bitmap` to unpack it.
    """
    line_hashes = with_text_hash(docs).mapInArrow(
        partial(_extract_line_occurrences, min_length=min_length), _OCCURRENCES_SCHEMA
    )
    occurrences = materialize(line_hashes)
    sort_columns = [*_LINE_KEY_COLUMNS, *DOCUMENT_KEY_COLUMNS]
    candidates = materialize(
        occurrences.repartitionByRange(*sort_columns)
        .dropDuplicates(sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            partial(_find_candidate_duplicates, min_documents=min_documents),
            f"{_OCCURRENCES_SCHEMA}, first boolean",
        )
    )
    duplicates = candidates.filter("first IS NOT NULL").unionByName(
        _resolve_boundary_duplicates(candidates.filter("first IS NULL"), min_documents)
    )
    n_kept = (F.col("first") & F.lit(keep_first)).cast("int")
    dropped_positions = F.flatten(
        F.collect_list(F.slice("positions", n_kept + 1, F.size("positions")))
    )
    bitmaps = materialize(
        duplicates.groupBy(*DOCUMENT_KEY_COLUMNS, "n_lines")
        .agg(dropped_positions.alias("dropped"))
        .filter("size(dropped) > 0")
        .select(
            *DOCUMENT_KEY_COLUMNS,
            F.col("n_lines").cast("bigint").alias("n_lines"),
            F.size("dropped").cast("bigint").alias("n_dropped"),
            F.arrow_udf(_encode_bitmaps, "binary")("n_lines", "dropped").alias(
                "keep_bitmap"
            ),
        )
    )
    release(occurrences, candidates)
    return bitmaps


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and `text` (the kept lines joined by LF) for each row of `docs`.

    Documents without a bitmap keep all their lines. Null or empty text counts as one empty line.
    """
    docs_with_bitmaps = null_safe_join(
        with_text_hash(docs),
        bitmaps.select(*DOCUMENT_KEY_COLUMNS, "keep_bitmap"),
        "left",
    )
    return docs_with_bitmaps.mapInArrow(
        _filter_lines, "doc_id bigint, n_lines bigint, n_dropped bigint, text string"
    )


def decode_keep_bitmap(keep_bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a compressed bitmap into a boolean mask of the lines to keep."""
    packed = np.frombuffer(zlib.decompress(keep_bitmap, wbits=-15), np.uint8)
    return np.unpackbits(packed, count=n_lines, bitorder="little").astype(bool)


def _extract_line_occurrences(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and line key, with the key's line positions in ascending order."""
    for batch in split_batches_by_bytes(batches):
        n_lines = []
        n_keys = []
        digests = []
        positions = []
        for text in to_utf8_bytes(batch["text"]):
            lines, positions_by_key = text.lower().split(b"\n"), defaultdict(list)
            for position, key in enumerate(map(bytes.strip, lines)):
                if len(key.decode(errors="replace")) >= min_length:
                    positions_by_key[key].append(position)
            n_lines.append(len(lines))
            n_keys.append(len(positions_by_key))
            digests += (
                blake2b(key, digest_size=16).digest() for key in positions_by_key
            )
            positions += positions_by_key.values()
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        doc_indices = np.repeat(np.arange(batch.num_rows), n_keys)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS
                },
                "high": high,
                "low": low,
                "n_lines": np.array(n_lines, np.int32)[doc_indices],
                "positions": pa.array(positions, pa.list_(pa.int32())),
            }
        )


def _find_candidate_duplicates(
    batches: Iterable[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Filter sorted batches to confirmed or possible duplicates. `first` is null for unresolved boundary rows."""
    for batch in filter(len, batches):
        high, low = (batch[name].to_numpy() for name in _LINE_KEY_COLUMNS)
        run_starts = np.flatnonzero(
            np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        )
        run_lengths = np.diff(run_starts, append=batch.num_rows)
        is_boundary_run = np.zeros(len(run_starts), bool)
        is_boundary_run[[0, -1]] = True
        index_in_run = positions_within(run_lengths)
        is_unresolved = np.repeat(is_boundary_run, run_lengths) & (
            index_in_run < min_documents
        )
        is_duplicate = np.repeat(run_lengths >= min_documents, run_lengths)
        yield batch.append_column(
            "first", pa.array(index_in_run == 0, mask=is_unresolved)
        ).filter(is_duplicate | is_unresolved)


def _resolve_boundary_duplicates(
    unresolved: DataFrame, min_documents: int
) -> DataFrame:
    """Resolve duplicates in runs that may span batch boundaries.

    Each batch contributes a run's first `min_documents` rows, which is enough to check the threshold and find the
    first occurrence overall.
    """
    runs = unresolved.groupBy(_LINE_KEY_COLUMNS).agg(
        F.count("*").alias("documents"),
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("head"),
    )
    duplicate_keys = materialize(
        runs.filter(F.col("documents") >= min_documents).drop("documents")
    )
    return (
        unresolved.join(duplicate_keys, _LINE_KEY_COLUMNS)
        .withColumn("first", F.struct(*DOCUMENT_KEY_COLUMNS) == F.col("head"))
        .drop("head")
    )


def _encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for line_count, positions in zip(n_lines.to_pylist(), dropped):
        keep_mask = np.ones(line_count, bool)
        keep_mask[positions.values.to_numpy()] = False
        bitmaps.append(
            zlib.compress(np.packbits(keep_mask, bitorder="little"), wbits=-15)
        )
    return pa.array(bitmaps, pa.binary())


def _filter_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        n_lines, n_dropped, cleaned_texts = [], [], []
        for text, bitmap in zip(
            to_utf8_bytes(batch["text"]), batch["keep_bitmap"].to_pylist()
        ):
            lines = text.split(b"\n")
            kept_lines = (
                lines
                if bitmap is None
                else list(compress(lines, decode_keep_bitmap(bitmap, len(lines))))
            )
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept_lines))
            cleaned_texts.append(b"\n".join(kept_lines))
        text = pa.array(cleaned_texts, pa.binary()).view(pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_lines": n_lines,
                "n_dropped": n_dropped,
                "text": text,
            }
        )
