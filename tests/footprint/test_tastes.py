from collections import Counter

from starloom.learning import blocks
from tests.support import get_executed_plan, create_df, largest_task_share, rows

CUSTOMER_PRODUCT_SCHEMA = "customer_id bigint, product_number string"


def test_model_join_does_not_shuffle_purchases(plain):
    pairs = [
        (customer_id, f"P{n}")
        for customer_id in range(40)
        for n in range(customer_id % 5 + 1)
    ]
    model_df = create_df(
        plain, "product_number string, weight int", [(f"P{n}", n) for n in range(5)]
    )
    with blocks.in_blocks(
        create_df(plain, CUSTOMER_PRODUCT_SCHEMA, pairs)
    ) as purchases:
        joined_df = purchases.join(model_df, "product_number").select(
            "customer_id", "weight"
        )
        downstream, cache_scan, _ = get_executed_plan(joined_df).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in downstream
        assert rows(joined_df) == Counter(
            (customer_id, int(product[1:])) for customer_id, product in pairs
        )
    assert not purchases.pairs.is_cached


def test_skewed_customer_is_distributed_across_blocks(plain, monkeypatch):
    monkeypatch.setattr(blocks, "PRODUCTS_PER_PART", 10)
    plain.conf.set("spark.starloom.fileBytesPerHashTable", "1000")
    with blocks.in_blocks(
        create_df(plain, CUSTOMER_PRODUCT_SCHEMA, [(1, f"P{n}") for n in range(1000)])
    ) as purchases:
        joined_df = purchases.join(
            create_df(plain, "customer_id bigint, taste int", [(1, 3)]), "customer_id"
        )
        assert joined_df.count() == 1000 and largest_task_share(joined_df) < 0.4
