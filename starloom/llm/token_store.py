"""Store a corpus as a single stream of token ids in binary files, with random access to any token.

A store is a folder. `segments/` contains binary files, each a sequence of segments. A segment holds the token ids of
consecutive documents, encoded as directly addressable codes. `manifest/` is a Parquet table with one row per segment:
its file, byte offset, start position in the token stream, and documents.

Tasks write segment files directly, using a unique name per attempt, and Spark commits the manifest last. Orphaned
files from failed or speculative attempts are not listed in the manifest, so they are never read.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.addressable_codes import AddressableCodes, encode
from starloom.llm.arrays import split_batches_by_bytes, list_array, lengths_to_offsets
from starloom.llm.documents import texts
from starloom.llm.tokenizing import TextEncoder
from starloom.operators.ordering import add_running_totals
from starloom.sources.files import Location
from starloom.sources.scratch import materialize, release
from starloom.sources.sizing import estimate_task_count

SEGMENT_TEXT_BYTES = 2 * 2**20
# Each task encodes a repeated word only once, so larger tasks amortize the encoding cost.
INPUT_BYTES_PER_TASK = 128 * 2**20

_SEGMENTS_PER_TASK = 64
_SEGMENTS_SCHEMA = "part bigint, file string, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to a new store in ascending `doc_id` order.

    `path` must be accessible to Spark and PyArrow on every executor. Null or empty text produces only `end_id`.
    Null `doc_id` values sort first, ties are broken by text hash, and duplicate rows are preserved.
    The shuffle is skipped if the input is already range-partitioned by `doc_id`, as a sorted table is.
    """
    spark = docs.sparkSession
    if Location(spark, f"{path}/manifest").exists():
        raise FileExistsError(f"{path} already holds a token store")
    folder = Location(spark, f"{path}/segments")
    folder.make_folder()
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    write_fn = partial(
        _write_segments,
        folder=str(folder),
        definition=definition,
        end_id=end_id,
        text_bytes=segment_text_bytes,
    )
    df = texts(docs)
    order = ["doc_id", F.xxhash64("text")]
    num_tasks = estimate_task_count(docs, INPUT_BYTES_PER_TASK)

    def sort_and_write(partitioned_df: DataFrame) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(*order).withColumn(
            "part", F.spark_partition_id()
        )
        return materialize(
            sorted_df.coalesce(num_tasks).mapInArrow(write_fn, _SEGMENTS_SCHEMA)
        )

    segments = (
        sort_and_write(df)
        if _are_ranges(df.withColumn("part", F.spark_partition_id()))
        else None
    )
    # Spark may partition a derived DataFrame differently once it also reads the text, so validate the output too.
    if segments is None or not _are_ranges(
        segments.select("part", F.explode("doc_ids").alias("doc_id"))
    ):
        segments = sort_and_write(df.repartitionByRange(num_tasks, *order))
    manifest, _ = add_running_totals(
        segments, [F.col("doc_ids")[0], "part", "offset"], end=F.col("n_tokens")
    )
    manifest.withColumn("start", F.expr("end - n_tokens")).drop(
        "part", "end"
    ).write.parquet(f"{path}/manifest")
    release(segments)


def read_documents(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its offset in the token stream) and `ids` (including the end id).

    `ids` is an array, or a binary value of little-endian unsigned 32-bit integers if `packed` is true.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    # Each small manifest row expands to a whole segment, so size the partitions by row count rather than bytes.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _SEGMENTS_PER_TASK
    )
    read_fn = partial(
        _read_segments, folder=str(Location(spark, f"{path}/segments")), packed=packed
    )
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(num_tasks, "start").mapInArrow(read_fn, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Return the token ids in `[start, stop)`, such as one training sequence, truncated at the end of the stream."""
    overlaps_range = (F.col("start") < stop) & (
        F.col("start") + F.col("n_tokens") > start
    )
    segments = (
        spark.read.parquet(f"{path}/manifest")
        .filter(overlaps_range)
        .select("start", "file", "offset")
        .collect()
    )
    file_system, folder = _resolve_filesystem(str(Location(spark, f"{path}/segments")))
    chunks = [np.zeros(0, "<u4")]
    for segment_start, file_name, offset in sorted(segments):
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            codes = AddressableCodes(file.read_at, offset)
            chunks.append(
                codes.range(
                    max(start - segment_start, 0), min(stop - segment_start, len(codes))
                )
            )
    return np.concatenate(chunks)


def _are_ranges(ids: DataFrame) -> bool:
    """Check that `doc_id` has no nulls and that its ranges per `part` are disjoint. Collects one row per partition."""
    stats = (
        ids.groupBy("part")
        .agg(F.bool_or(F.isnull("doc_id")), F.min("doc_id"), F.max("doc_id"))
        .collect()
    )
    if any(has_null for _, has_null, _, _ in stats):
        return False
    return all(
        prev_max < next_min
        for (_, prev_max), (next_min, _) in pairwise(sorted(row[2:] for row in stats))
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location)


def _write_segments(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    end_id: int,
    text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a task's documents to one file, and yield a manifest row for each segment."""
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    file_system, folder = _resolve_filesystem(folder)
    encoder = TextEncoder(definition.value)
    file_name = f"{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.dac"
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        for batch in split_batches_by_bytes(
            _split_at_partition_boundaries(batches), text_bytes
        ):
            encoded, offset = encoder.encode(batch["text"]), file.tell()
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
            )
            file.write(encode(token_ids))
            yield pa.record_batch(
                {
                    "part": [batch["part"][0].as_py()],
                    "file": [file_name],
                    "offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": list_array(batch["doc_id"], [batch.num_rows]),
                    "lengths": [lengths + 1],
                }
            )


def _split_at_partition_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["part"].to_numpy())) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows])
        )


def _read_segments(
    batches: Iterable[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_filesystem(folder)
    for segment in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{folder}/{segment['file']}") as file:
            token_ids = AddressableCodes(file.read_at, segment["offset"]).range(
                0, segment["n_tokens"]
            )
        offsets = lengths_to_offsets(segment["lengths"])
        if packed:
            doc_tokens = pa.array(
                [token_ids[start:end].tobytes() for start, end in pairwise(offsets)],
                pa.binary(),
            )
        else:
            doc_tokens = list_array(token_ids.view(np.int32), segment["lengths"])
        doc_ids = pa.array(segment["doc_ids"], pa.int64())
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": segment["start"] + offsets[:-1],
                "ids": doc_tokens,
            }
        )
