"""Near-duplicate detection with 64-bit SimHash fingerprints and covering locality-sensitive hashing.

The bit masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): whichever `radius` bits two
fingerprints differ in, some mask hides all of them, so the two share a bucket. No link is ever missed.

Only distinct fingerprints are searched, so exact copies cost nothing. A crowded bucket is cut into slices, every two
of which are compared in a task of bounded size, and a task reports a spanning forest rather than all its links.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    split_batches_by_bytes,
    split_ranges_by_size,
    frugal,
    lengths_to_offsets,
    to_utf8_bytes,
)
from starloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    with_text_hash,
    join_skewed_groups,
    select_kept_documents,
)
from starloom.operators.components import connected_components
from starloom.sources.scratch import materialize, release

SHINGLE_WORDS = 4
RADIUS = 4
SLICE_SIZE = 2048

_HASH_SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """`doc_id`, `text_hash` and the `fingerprint` of every row, as a signed 64-bit number.

    A to Z are lower-cased, and ASCII white space separates words. A bit is set if it is set in the XXH64 of more than
    half of the shingles, repeats included. A text with fewer words than a shingle is one shingle, and a text without
    words, or null, has fingerprint 0.
    """
    compute = partial(_fingerprint_batches, shingle_words=shingle_words)
    return with_text_hash(docs).mapInArrow(
        compute, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """`fingerprints` with their `component_id` and whether the row is `kept`; see `group_fingerprints`."""
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), radius
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest `doc_id`."""
    return select_kept_documents(
        docs, find_near_duplicate_groups(docs, shingle_words, radius)
    )


def group_fingerprints(
    prints: DataFrame, radius: int = RADIUS, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` reachable in steps of at most `radius` differing bits, and `kept`.

    One document of each component is kept: that with the smallest id, then the smallest `text_hash`. A null id comes
    last, so `component_id` is null only if no member has an id. `prints` is read twice.
    """
    precedence = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)
    distinct = materialize(
        prints.groupBy("fingerprint").agg(
            F.min(precedence).alias("first"), F.count("*").alias("members")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), radius, slice_size)
    )
    linked = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    leaders = materialize(
        linked.groupBy("component").agg(F.min("first").alias("leader"))
    )
    only_copies = distinct.filter("members > 1").join(
        linked, "fingerprint", "left_anti"
    )
    groups = (
        linked.join(leaders, "component")
        .select("fingerprint", "members", "leader")
        .union(only_copies.select("fingerprint", "members", "first"))
    )
    leader = F.coalesce("leader", precedence)
    grouped = join_skewed_groups(prints, groups, ["fingerprint"]).select(
        *DOCUMENT_KEY_COLUMNS,
        "fingerprint",
        leader["doc_id"].alias("component_id"),
        (leader == precedence).alias("kept"),
    )
    release(distinct, linked, leaders)
    return grouped


def covering_masks(radius: int) -> list[int]:
    """2^(radius + 1) - 1 signed masks such that any `radius` bits are all clear in at least one.

    Each bit gets a non-zero vector of `radius + 1` bits, and mask v keeps the bits whose vector has an odd inner
    product with v. Any `radius` vectors leave some non-zero v orthogonal to them all.
    """
    vectors = np.arange(1, 2 ** (radius + 1))
    of_bits = np.resize(np.random.default_rng(0).permutation(vectors), 64)
    kept = np.bitwise_count(vectors[:, None] & of_bits) % 2
    return np.packbits(kept, axis=1, bitorder="little").view("<i8").ravel().tolist()


def find_spanning_edges(
    distinct: DataFrame, radius: int = RADIUS, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Edges between values of `fingerprint` that connect exactly those which steps of `radius` bits connect."""
    members = distinct.select(
        "fingerprint", F.explode(F.lit(covering_masks(radius))).alias("mask")
    ).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices)
    other = F.col("other_slice")
    # One key of its own, or a shuffle by bucket would serve for the tiles too and leave them all in one task.
    tile = F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))
    tiles = (
        members.join(materialize(sizes.filter("slices > 1")), "bucket", "left")
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
        .groupBy(tile)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    shared = tiles.select("members").filter("size(members) > 1")
    return shared.mapInArrow(
        partial(_spanning_edge_batches, radius=radius),
        "fingerprint bigint, root bigint",
    )


@frugal
def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        prints = [
            _fingerprint(text, shingle_words) for text in to_utf8_bytes(batch["text"])
        ]
        yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
            "fingerprint", pa.array(prints, pa.int64())
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 2**15):
        bits = np.unpackbits(
            hashes[start : start + 2**15].view(np.uint8), bitorder="little"
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def _spanning_edge_batches(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for first, stop in split_ranges_by_size(sizes, 2**16):
            members = batch["members"][first:stop].flatten().to_numpy()
            nodes, roots = _spanning_forest(members, sizes[first:stop], radius)
            yield pa.record_batch({"fingerprint": nodes, "root": roots})


def _spanning_forest(
    members: np.ndarray, tile_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each member with the next in its tile, then the next but one, and so on, in all tiles at once."""
    nodes, node_of = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(nodes))
    at = np.arange(len(members))
    tile_ends = np.repeat(lengths_to_offsets(tile_sizes)[1:], tile_sizes)
    for gap in range(1, tile_sizes.max()):
        within = at + gap < tile_ends
        at, tile_ends = at[within], tile_ends[within]
        near = at[np.bitwise_count(bits[at] ^ bits[at + gap]) <= radius]
        _union(roots, node_of[near], node_of[near + gap])
    final = _find(roots, np.arange(len(nodes)))
    joined = final != np.arange(len(nodes))
    return nodes[joined], nodes[final[joined]]


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parents[nodes]
    while ((above := parents[found]) != found).any():
        parents[nodes] = found = above
    return found


def _union(parents: np.ndarray, ones: np.ndarray, others: np.ndarray) -> None:
    while len(ones):
        ones = _find(parents, ones)
        others = _find(parents, others)
        apart = ones != others
        ones, others = ones[apart], others[apart]
        np.minimum.at(parents, np.maximum(ones, others), np.minimum(ones, others))
