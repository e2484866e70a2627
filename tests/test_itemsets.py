import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.operators.itemsets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from tests.support import create_df, rows


def create_baskets(spark, transactions, **options):
    basket_items = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    basket_items += [*basket_items[:5], (None, 1), (0, None)]
    return Baskets.of(
        create_df(spark, "basket int, item int", basket_items),
        "basket",
        "item",
        **options,
    )


def brute_force_itemsets(transactions, size, min_count):
    counts = Counter(
        items for basket in transactions for items in combinations(sorted(basket), size)
    )
    return {items: count for items, count in counts.items() if count >= min_count}


@pytest.mark.parametrize("tile_size, min_count", [(100, 3), (4, 1), (4, 3), (4, 6)])
def test_pair_counts_are_exact_with_and_without_large_baskets(
    spark, tile_size, min_count
):
    rng = random.Random(7)
    transactions = [
        rng.sample(range(30), size)
        for size in [1, 2, 3, 4] * 20 + [5, 9, 9, 14, 20, 20, 30]
    ]
    baskets = create_baskets(spark, transactions, tile_size=tile_size)
    assert baskets.count == len(transactions)
    assert rows(find_frequent_pairs(baskets, min_count)) == Counter(
        (*pair, count)
        for pair, count in brute_force_itemsets(transactions, 2, min_count).items()
    )


def test_full_catalog_basket_is_counted_without_enumerating_its_pairs(spark):
    num_items = 30_000
    transactions = [
        range(num_items),
        *([item, item + 1] for item in range(0, num_items, 2) for _ in range(2)),
    ]
    pairs = find_frequent_pairs(create_baskets(spark, transactions), 3)
    assert rows(pairs) == Counter(
        (item, item + 1, 3) for item in range(0, num_items, 2)
    )


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(8)
    transactions = (
        [rng.sample(range(12), rng.randrange(1, 6)) for _ in range(60)]
        + [[1, 3, 5, 7, 9]] * 3
        + [range(12)]
    )
    expected = {
        items: count
        for size in range(2, 13)
        for items, count in brute_force_itemsets(transactions, size, 4).items()
    }
    actual = find_frequent_itemsets(
        create_baskets(spark, transactions, tile_size=8), 4
    ).collect()
    assert max(map(len, expected)) == 5
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        expected.items()
    )
