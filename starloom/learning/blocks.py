"""Pre-partitioned purchases that can be joined with a model repeatedly without being reshuffled.

Customer-product pairs are partitioned into blocks once, by customer, and cached. Each row of a customer or product
table is then replicated once to every block that needs it, regardless of how many purchases it matches there.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialized
from starloom.sources.sizing import get_max_hash_table_bytes, estimate_task_count

# Customers with more products than this are salted into parts, so that no block has to hold the whole catalogue.
PRODUCTS_PER_PART = 10_000
# A task's hash table holds only its block's distinct products or customers, several times fewer than the pairs.
_PAIRS_PER_HASHED_ROW = 4


@dataclass(frozen=True)
class Blocks:
    """Customer-product pairs partitioned by `block`, with the lookup tables that route rows to those blocks.

    `large_buyers` holds the number of `parts` per salted customer. `product_blocks` maps products to their blocks.
    """

    pairs: DataFrame
    large_buyers: DataFrame
    product_blocks: DataFrame
    count: int

    def join(self, df: DataFrame, key: str) -> DataFrame:
        """Join the pairs with `df`, which must have one row per `key`. The pairs are not shuffled."""
        if key == "product_number":
            replicated = self.product_blocks.join(df, key)
        else:
            parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
            block_ids = F.array_distinct(
                F.transform(parts, lambda part: _assign_block(part, self.count))
            )
            replicated = (
                df.join(self.large_buyers, key, "left")
                .withColumn("block", F.explode(block_ids))
                .drop("parts")
            )
        partitioned = replicated.repartitionById(self.count, "block")
        return self.pairs.join(partitioned.hint("shuffle_hash"), ["block", key]).drop(
            "block"
        )


@contextmanager
def in_blocks(bought: DataFrame | Blocks) -> Iterator[Blocks]:
    """Partition distinct (`customer_id`, `product_number`) pairs into `Blocks`, cached until the context exits."""
    if isinstance(bought, Blocks):
        yield bought
        return
    num_blocks = estimate_task_count(
        bought, _PAIRS_PER_HASHED_ROW * get_max_hash_table_bytes(bought.sparkSession)
    )
    num_parts = F.ceil(F.count("*") / PRODUCTS_PER_PART).alias("parts")
    with materialized(
        bought.groupBy("customer_id").agg(num_parts).filter("parts > 1")
    ) as large_buyers:
        part = F.pmod(F.xxhash64("product_number"), F.coalesce("parts", F.lit(1)))
        assigned = bought.join(large_buyers, "customer_id", "left").withColumn(
            "block", _assign_block(part, num_blocks)
        )
        pairs = (
            assigned.select("block", "customer_id", "product_number")
            .repartitionById(num_blocks, "block")
            .persist()
        )
        try:
            with materialized(
                pairs.select("block", "product_number").distinct()
            ) as product_blocks:
                yield Blocks(pairs, large_buyers, product_blocks, num_blocks)
        finally:
            pairs.unpersist()


def _assign_block(part: Column, count: int) -> Column:
    return F.pmod(F.xxhash64("customer_id", part.cast("bigint")), F.lit(count)).cast(
        "int"
    )
