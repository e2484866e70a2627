"""Shard assignment using best-fit decreasing bin packing, without splitting any group of documents.

Spark computes group sizes and sorts them in descending order. Best fit needs only the size histogram, so that is all
the driver collects: groups totalling n bytes have fewer than sqrt(2n) distinct sizes. The packing maps runs of sorted
groups to shards, and Spark joins it back. The result is the same as packing each group individually.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.bin_packing import compute_balanced_capacity, pack
from starloom.llm.documents import join_skewed_groups, text_or_empty
from starloom.operators.ordering import surrogate_key
from starloom.sources.scratch import materialize, release

# Ranks are bucketed into blocks of this size to turn the range join of groups and packed runs into an equi-join.
_RANK_BLOCK_SIZE = 64


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, zero-based `shard`, and gapless zero-based `slot` within it.

    A row's size is its text length in UTF-8 bytes (0 if null), plus 1 for a separator. Rows with the same `group` value
    (by default the text) share a shard and take consecutive slots ordered by `doc_id`; null is a regular group key.
    Duplicate rows get separate slots. Ties in group size are broken by hash, never by input row order.

    Pass exactly one of `capacity` and `shards`. With `capacity`, best fit creates only as many shards of that many
    bytes as it needs. With `shards`, that many shards are balanced: each gets an equal share as its capacity, and
    groups that fit nowhere go to the least-loaded one. Either way, a group larger than the capacity gets its own shard.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    group_key = text_or_empty() if group is None else F.to_json(F.struct(group))
    doc_sizes = materialize(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            F.unhex(F.sha2(group_key, 256)).alias("group"),
        )
    )
    groups = materialize(
        doc_sizes.groupBy("group").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("members")
        )
    )
    ranked_groups = surrogate_key(
        groups, [F.desc("bytes")], "rank", start=0
    ).withColumn("block", F.expr(f"rank div {_RANK_BLOCK_SIZE}"))
    assignments = ranked_groups.join(
        _pack_group_runs(groups, capacity, shards), "block"
    ).filter("rank BETWEEN first AND last")
    sharded_docs = materialize(
        join_skewed_groups(
            doc_sizes, assignments.select("group", "members", "shard"), ["group"]
        ).drop("members")
    )
    numbered_docs = surrogate_key(
        sharded_docs, ["shard", "group", "doc_id"], "position"
    )
    shard_offsets = materialize(
        numbered_docs.groupBy("shard").agg(F.min("position").alias("start"))
    )
    release(doc_sizes, groups, sharded_docs)
    slot = F.col("position") - F.col("start")
    return numbered_docs.join(shard_offsets, "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def _pack_group_runs(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Return the `first` and `last` rank and the `shard` of each run of groups, with one row per block it overlaps."""
    size_counts = (
        groups.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    histogram = list(
        zip(size_counts["bytes"].to_pylist(), size_counts["count"].to_pylist())
    )
    runs = np.fromiter(
        pack(
            histogram, capacity or compute_balanced_capacity(histogram, shards), shards
        ),
        np.dtype((np.int64, 2)),
    )
    offsets = lengths_to_offsets(runs[:, 1])
    rank_ranges = pa.table(
        {
            "first": offsets[:-1],
            "last": offsets[1:] - 1,
            "shard": runs[:, 0].astype(np.int32),
        }
    )
    blocks = F.expr(
        f"sequence(first div {_RANK_BLOCK_SIZE}, last div {_RANK_BLOCK_SIZE})"
    )
    return materialize(
        groups.sparkSession.createDataFrame(rank_ranges).withColumn(
            "block", F.explode(blocks)
        )
    )
