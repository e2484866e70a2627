"""Incremental exact deduplication against immutable snapshots of earlier batches.

A batch's 64-bit digests are checked against each snapshot's binary fuse filters. Only filter hits have their text
fetched and joined to the snapshot's exact buckets for a byte comparison. Digests duplicated within the batch are
grouped separately, also by their bytes. All remaining texts are known to be new and need no comparison.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    with_text_hash,
    join_skewed_groups,
    select_kept_documents,
)
from starloom.llm.snapshots import Snapshot
from starloom.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    new_scratch_path,
)

NUM_BATCHES = 2


class DedupBatch:
    """A batch of incoming documents, checked for duplicates within the batch and against earlier snapshots.

    `matches` has one row per input row, with `doc_id`, `text_hash`, `text_sha256`, `seen_before` (whether a snapshot
    contains the text) and `origin_id` (the text's id in a snapshot, or else its largest id in this batch).
    Lowering `digest_bits` only increases the number of byte comparisons; all batches must use the same value.
    """

    def __init__(
        self, docs: DataFrame, snapshots: Sequence[Snapshot] = (), digest_bits: int = 64
    ):
        digest = F.shiftrightunsigned("text_hash", 64 - digest_bits)
        self._rows = with_text_hash(docs).withColumns(
            {"digest": digest, "text_sha256": F.sha2("text", 256)}
        )
        doc_hashes, n_rows = materialize_with_count(self._rows.drop("text"))
        digest_counts = doc_hashes.groupBy("digest").count()
        candidates = [
            digest_counts.filter("count > 1").select(
                "digest", F.lit(False).alias("positive")
            )
        ]
        candidates += [
            snapshot.screen(digest_counts, n_rows).withColumn("positive", F.lit(True))
            for snapshot in snapshots
        ]
        self._suspects = materialize(reduce(DataFrame.union, candidates))
        self._compared = materialize(self._compare_bytes(snapshots))
        groups = self._compared.select(
            "text_sha256", "members", "origin_id", "seen_before"
        )
        self.matches = join_skewed_groups(doc_hashes, groups, ["text_sha256"]).select(
            *DOCUMENT_KEY_COLUMNS,
            "text_sha256",
            F.coalesce("seen_before", F.lit(False)).alias("seen_before"),
            F.when(F.col("members").isNull(), F.col("doc_id"))
            .otherwise(F.col("origin_id"))
            .alias("origin_id"),
        )

    def freeze(self, path: str) -> Snapshot:
        """Write a new snapshot of the distinct texts that are not in any earlier snapshot."""
        columns = ["digest", "text_sha256", "doc_id", "text"]
        non_candidates = self._rows.join(self._suspects, "digest", "left_anti").select(
            columns
        )
        verified_new = (
            self._compared.filter("NOT seen_before")
            .withColumnRenamed("origin_id", "doc_id")
            .select(columns)
        )
        return Snapshot.write(non_candidates.union(verified_new), path)

    def close(self) -> None:
        """Release the scratch tables that only `freeze` needs. `matches` remains readable."""
        release(self._suspects, self._compared)

    def _compare_bytes(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Return one row per distinct text among the candidate digests. Duplicates are combined map-side first."""
        match_keys = ["digest", "text_sha256", "text"]
        grouped = (
            self._rows.join(self._suspects, "digest", "left_semi")
            .groupBy(match_keys)
            .agg(F.max("doc_id").alias("origin_id"), F.count("*").alias("members"))
        )
        if not snapshots:
            return grouped.withColumn("seen_before", F.lit(False))
        snapshot_texts = (
            reduce(DataFrame.union, (snapshot.texts for snapshot in snapshots))
            .join(self._suspects.filter("positive"), "digest", "left_semi")
            .groupBy(match_keys)
            .agg(F.struct(F.max("doc_id").alias("doc_id")).alias("stored"))
        )
        seen_before = F.col("stored").isNotNull()
        origin_id = F.when(seen_before, F.col("stored.doc_id")).otherwise(
            F.col("origin_id")
        )
        joined = grouped.join(snapshot_texts, match_keys, "left")
        return joined.withColumns(
            {"origin_id": origin_id, "seen_before": seen_before}
        ).drop("stored")


def find_duplicate_groups(
    docs: DataFrame, batches: int = NUM_BATCHES, digest_bits: int = 64
) -> DataFrame:
    """Group identical texts, returning `doc_id`, `text_hash`, `text_sha256`, `keep_id`, `group_size`, `kept` per row.

    The input is split into `batches` roughly equal batches, each checked against the snapshots of earlier ones; the
    batch count does not affect the result. Null text is treated as empty, with no other normalisation. Exactly one row
    per group is kept, even among identical rows: one with the largest `doc_id`, where null sorts lowest.
    """
    snapshots, matches = [], []
    for batch_index in range(batches):
        batch = DedupBatch(
            docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_index),
            snapshots,
            digest_bits,
        )
        matches.append(batch.matches)
        if batch_index + 1 < batches:
            snapshots.append(batch.freeze(new_scratch_path(docs.sparkSession)))
        batch.close()

    # Materialize the generated row ids so they are stable across reads and can distinguish identical rows.
    id_columns = {
        "origin": F.struct("origin_id", "text_sha256"),
        "row": F.monotonically_increasing_id(),
    }
    rows = materialize(
        reduce(DataFrame.union, matches)
        .withColumns(id_columns)
        .select(*DOCUMENT_KEY_COLUMNS, *id_columns)
    )
    sort_key = F.struct("doc_id", "row")
    groups = rows.groupBy("origin").agg(
        F.max(sort_key).alias("keeper"), F.count("*").alias("members")
    )
    canonical_row = F.coalesce("keeper", sort_key)
    return join_skewed_groups(rows, groups.filter("members > 1"), ["origin"]).select(
        *DOCUMENT_KEY_COLUMNS,
        "origin.text_sha256",
        canonical_row["doc_id"].alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        (canonical_row["row"] == F.col("row")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = NUM_BATCHES) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row with the largest `doc_id` and preserving all columns."""
    return select_kept_documents(docs, find_duplicate_groups(docs, batches))
