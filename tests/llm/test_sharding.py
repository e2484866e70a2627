import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.bin_packing import Bin, OpenBins, compute_balanced_capacity, pack
from starloom.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import ordered_rows


def build_size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def reference_bin_loads(sizes, capacity):
    """Return the bin loads from naive best-fit decreasing, which scans all bins for each item."""
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [
            i for i, load in enumerate(loads) if load + size <= capacity
        ]:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return dict(enumerate(loads))


def compute_bin_loads(sizes, runs):
    loads = Counter()
    bin_ids = [bin_id for bin_id, count in runs for _ in range(count)]
    for size, bin_id in zip(sorted(sizes, reverse=True), bin_ids, strict=True):
        loads[bin_id] += size
    return loads


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=120), st.integers(1, 80))
def test_histogram_packing_matches_naive_best_fit(sizes, capacity):
    assert compute_bin_loads(
        sizes, pack(build_size_histogram(sizes), capacity)
    ) == reference_bin_loads(sizes, capacity)


@pytest.mark.parametrize(
    "sizes", [[7] * 1000, [7] * 17, list(range(1, 500)), [10**6, *range(1, 500)]]
)
def test_fixed_bin_count_balances_loads_despite_oversized_item(sizes):
    histogram = build_size_histogram(sizes)
    loads = compute_bin_loads(
        sizes, pack(histogram, compute_balanced_capacity(histogram, 16), 16)
    )
    regular_loads = [load for load in loads.values() if load != 10**6]
    assert len(loads) == 16 and max(regular_loads) - min(regular_loads) <= 7


def test_tree_stays_balanced_and_finds_best_fit_bin():
    rng = random.Random(6)
    tree = OpenBins()
    bins = [Bin(bin_id // 3, bin_id) for bin_id in range(2000)]
    for open_bin in bins:
        tree.add(open_bin)
    rng.shuffle(bins)
    while len(bins) > 1:
        tree.remove(bins.pop())
        size = rng.randrange(700)
        assert tree.tightest(size) == min(
            (candidate for candidate in bins if candidate.room >= size), default=None
        )
        assert tree.height <= 1.45 * (len(bins) + 2).bit_length()


def test_shards_match_best_fit_with_contiguous_slots_and_no_split_groups(
    spark, as_on_a_cluster
):
    records = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, "hot" if n % 3 == 0 else generate_text(n % 200, 1 + n % 200 % 9))
            for n in range(600)
        ),
    ]
    group_sizes = Counter()
    for _, text in records:
        group_sizes[text or ""] += len((text or "").encode()) + 1
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for _, size, checksum, shard, slot in ordered_rows(
        assign_shards(create_documents_df(spark, records), capacity=900)
    ):
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_checksum[checksum].add(shard)
    assert loads == reference_bin_loads(group_sizes.values(), 900)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(shards) for shards in shards_by_checksum.values()} == {1}


def test_assign_shards_supports_custom_group_column(spark):
    docs_df = create_documents_df(spark, [(n, "same") for n in range(12)])
    assignments = ordered_rows(
        assign_shards(docs_df, shards=3, group=F.nullif(F.col("doc_id") % 3, F.lit(0)))
    )
    assert (
        len({(row[0] % 3, row[3]) for row in assignments})
        == len({row[3] for row in assignments})
        == 3
    )


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_assign_shards_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_documents_df(spark, []), **limits)
