from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import snapshots
from starloom.llm.exact_dedup import (
    DedupBatch,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from starloom.llm.fuse_filter import FuseFilter
from starloom.llm.snapshots import Snapshot
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import create_df, rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 5000, 2**16])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    members, non_members = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000), [size]
    )
    fuse_filter = FuseFilter.build(np.concatenate([members, members[:5]]))
    assert (
        fuse_filter.may_contain(members).all()
        and fuse_filter.may_contain(non_members).mean() < 1.5 / 256
    )
    assert (
        fuse_filter == FuseFilter.build(members[::-1])
        and len(fuse_filter.slots) <= 1.25 * size + 1000
    )


def test_sharded_and_replicated_filters_have_no_false_negatives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "DIGESTS_PER_PROBE", 500)
    stored_df = spark.range(-300, 300).selectExpr(
        "id AS digest", "'' AS text_sha256", "id AS doc_id", "'' AS text"
    )
    snapshot = Snapshot.write(stored_df, str(tmp_path), digests_per_filter=100)
    candidate_rows = rows(
        snapshot.screen(spark.range(-5000, 5000).toDF("digest"), 10_000)
    )
    assert (
        snapshot.filters.count() == 6
        and rows(stored_df.select("digest")) <= candidate_rows
        and candidate_rows.total() < 700
    )


@pytest.mark.parametrize("batches, digest_bits", [(1, 64), (3, 3)])
def test_groups_by_exact_text_despite_hash_collisions(spark, batches, digest_bits):
    records = [
        *EDGE_CASE_ROWS,
        *((100 + n, "hot" if n % 3 else f"text {n % 50}") for n in range(300)),
        (99, "Hot"),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        records,
        key=lambda record: (record[0] is not None, record[0] or 0),
        reverse=True,
    ):
        ids_by_text[text or ""].append(doc_id)
    groups_df = find_duplicate_groups(
        create_documents_df(spark, records), batches, digest_bits
    )
    assert rows(groups_df.select("doc_id", "keep_id", "group_size", "kept")) == Counter(
        (doc_id, ids[0], len(ids), i == 0)
        for ids in ids_by_text.values()
        for i, doc_id in enumerate(ids)
    )


def test_new_batch_is_deduplicated_against_reloaded_snapshot(spark, tmp_path):
    DedupBatch(create_documents_df(spark, [(1, "old"), (2, "old"), (3, None)])).freeze(
        str(tmp_path / "monday")
    )
    incoming_df = create_documents_df(
        spark, [(4, "old"), (5, "new"), (6, "new"), (7, ""), (8, "single")]
    )
    batch = DedupBatch(incoming_df, [Snapshot(spark, str(tmp_path / "monday"))])
    assert rows(batch.matches.select("doc_id", "seen_before", "origin_id")) == Counter(
        [(4, True, 2), (5, False, 6), (6, False, 6), (7, True, 3), (8, False, 8)]
    )
    added_df = batch.freeze(str(tmp_path / "tuesday")).texts
    assert rows(added_df.select("doc_id", "text")) == Counter(
        [(6, "new"), (8, "single")]
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    records = [
        (1, "a", "x"),
        (2, "a", "y"),
        (2, "a", "y"),
        (None, "b", None),
        (3, None, "z"),
        (4, "", "w"),
    ]
    docs_df = create_df(spark, "doc_id int, text string, kept string", records)
    docs_df = docs_df.withColumn("row", F.create_map(F.lit("key"), "text"))
    deduplicated_df = drop_exact_duplicates(docs_df, batches=1)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df.drop("row")) == Counter(
        [(2, "a", "y"), (None, "b", None), (4, "", "w")]
    )
