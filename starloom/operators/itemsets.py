"""Exact frequent itemset mining for baskets of any size.

Pair generation is quadratic in basket size, and one basket may contain most of the catalog. Three techniques limit
the cost of these bulk baskets: infrequent items are pruned first, no task pairs more than one tile of a basket, and
each item's largest baskets are used only to verify candidate pairs generated elsewhere. The last is prefix
filtering, from Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import normalize_key, join_null_safe
from starloom.operators.shaping import drop_null_keys, union_all
from starloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_where,
    release,
)

TILE_SIZE = 256
DEFERRED_PER_ITEM = 2


@dataclass(frozen=True)
class Baskets:
    """A collection of `count` baskets. The `bulk_count` baskets with more than `tile_size` rows stay distributed."""

    members: DataFrame
    count: int
    bulk_sizes: DataFrame
    bulk_count: int
    tile_size: int

    @classmethod
    def of(
        cls, df: DataFrame, basket_col: str, item_col: str, tile_size: int = TILE_SIZE
    ) -> "Baskets":
        """Build baskets from `df`, normalizing string keys and ignoring duplicate rows and rows with null keys."""
        valid_df = drop_null_keys(df, [basket_col, item_col])
        members = valid_df.select(
            normalize_key(df, basket_col).alias("basket"),
            normalize_key(df, item_col).alias("item"),
        )
        basket_sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        bulk_sizes, bulk_count, basket_count = materialize_where(
            basket_sizes, F.col("size") > tile_size
        )
        return cls(members, basket_count, bulk_sizes, bulk_count, tile_size)

    def without_rare_items(self, min_count: int) -> "Baskets":
        """Return a copy without the items that have too few rows to appear in `min_count` baskets."""
        frequent_items = materialize(
            self.members.groupBy("item").count().filter(F.col("count") >= min_count)
        )
        return replace(
            self, members=self.members.join(frequent_items, "item", "left_semi")
        )

    @cached_property
    def lists(self) -> DataFrame:
        """One materialized row per non-bulk basket, with its sorted `items`."""
        non_bulk_members = (
            self._joined_with_bulk_sizes("left_anti")
            if self.bulk_count
            else self.members
        )
        return materialize(
            _collect_item_lists(non_bulk_members, "basket").select("items")
        )

    @cached_property
    def bulk(self) -> DataFrame:
        """One materialized row per `item` of each bulk `basket`, with that basket's `size`."""
        return materialize(self._joined_with_bulk_sizes("inner").distinct())

    @cached_property
    def item_counts(self) -> DataFrame:
        """Each `item` with its support count in `baskets`."""
        items = self.lists.select(F.explode("items").alias("item"))
        if self.bulk_count:
            items = items.unionByName(self.bulk.select("item"))
        return materialize(items.groupBy("item").agg(F.count("*").alias("baskets")))

    def _joined_with_bulk_sizes(self, how: str) -> DataFrame:
        # A regular join would share its shuffle with the next aggregation, preventing Spark from splitting skewed keys.
        return join_null_safe(self.members, self.bulk_sizes, ["basket"], how)


def find_frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Return pairs `item_a` < `item_b` that co-occur in at least `min_count` baskets, with the count as `baskets`."""
    non_bulk_pairs = _explode_pairs(baskets.lists)
    if not baskets.bulk_count:
        return _count_pairs(non_bulk_pairs, min_count)

    # Both items of a frequent pair appear in at least `min_count - 1` baskets ranked above their smallest shared one.
    # That basket is therefore never deferred for either item, so it always generates the pair as a candidate.
    num_deferred = min(min_count - 1, DEFERRED_PER_ITEM, baskets.bulk_count)
    bulk = materialize(
        baskets.bulk.join(
            baskets.item_counts.filter(F.col("baskets") >= min_count),
            "item",
            "left_semi",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    deferred = materialize(
        bulk.withColumn("place", rank)
        .filter(F.col("place") <= num_deferred)
        .select("basket", "item")
    )

    tiled_pairs = _generate_tiled_pairs(
        bulk.join(deferred, ["basket", "item"], "left_anti"), baskets.tile_size
    )
    candidates = materialize(
        _count_pairs(non_bulk_pairs.unionByName(tiled_pairs), min_count - num_deferred)
    )

    probes = union_all(
        candidates.join(deferred, F.col(join_col) == F.col("item")).select(
            "item_a", "item_b", "basket", F.col(probe_col).alias("item")
        )
        for join_col, probe_col in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    matches = (
        probes.join(bulk, ["basket", "item"], "left_semi")
        .select("item_a", "item_b", "basket")
        .distinct()
    )
    return (
        candidates.unionByName(
            matches.select("item_a", "item_b", F.lit(1).alias("baskets"))
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )


def find_frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return itemsets of two or more items found in at least `min_count` baskets, as sorted `items` and `baskets`.

    Itemsets grow by one item per iteration until none is frequent. Baskets are searched only for known frequent
    extensions of a prefix. Choose `min_count` as a fraction of all baskets: the number of frequent items, and hence
    the length of every array, is then bounded by the mean basket size divided by that fraction.
    """
    baskets = baskets.without_rare_items(min_count)
    pairs = find_frequent_pairs(baskets, min_count)
    itemsets, num_itemsets = materialize_with_count(
        pairs.select(F.array("item_a", "item_b").alias("items"), "baskets")
    )
    levels = [itemsets]
    suffixes = None
    # A frequent itemset of size n + 1 has n + 1 frequent subsets of size n.
    while num_itemsets > len(levels) + 1:
        prev_suffixes = _deduplicate_baskets(baskets) if suffixes is None else suffixes
        suffixes = materialize(
            _extend_prefixes(prev_suffixes, itemsets).filter(F.size("items") > 1)
        )
        release(prev_suffixes)
        itemsets, num_itemsets = materialize_with_count(
            _explode_pairs(suffixes, "prefix", "copies")
            .groupBy(F.concat("prefix", F.array("item_a", "item_b")).alias("items"))
            .agg(F.sum("copies").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
        )
        levels.append(itemsets)
    return union_all(levels)


def _deduplicate_baskets(baskets: Baskets) -> DataFrame:
    """Deduplicate baskets of three or more items, with counts in `copies`. Rare items must already be pruned."""
    item_lists = baskets.lists
    if baskets.bulk_count:
        item_lists = item_lists.unionByName(
            _collect_item_lists(baskets.bulk, "basket").select("items")
        )
    basket_counts = (
        item_lists.filter(F.size("items") > 2)
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
    )
    return materialize(basket_counts.withColumn("prefix", F.slice("items", 1, 0)))


def _extend_prefixes(suffixes: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Extend each prefix by one item, keeping only the subsequent items that complete it to one of `itemsets`."""
    extensions = itemsets.groupBy(
        F.slice("items", 1, F.size("items") - 1).alias("prefix")
    ).agg(F.collect_list(F.element_at("items", -1)).alias("followers"))
    remaining_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        suffixes.select("*", F.posexplode("items").alias("position", "item"))
        .withColumn("prefix", F.array_append("prefix", F.col("item")))
        .join(extensions, "prefix")
        .select(
            "prefix",
            "copies",
            F.array_intersect(remaining_items, "followers").alias("items"),
        )
    )


def _collect_item_lists(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.sort_array(F.array_distinct(F.collect_list("item"))).alias("items")
    )


def _explode_pairs(item_lists: DataFrame, *keep_cols: str) -> DataFrame:
    exploded_df = item_lists.select(
        *keep_cols, "items", F.posexplode("items").alias("position", "item_a")
    )
    remaining_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded_df.select(
        *keep_cols, "item_a", F.explode(remaining_items).alias("item_b")
    )


def _generate_tiled_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs for large baskets by hashing items into blocks, with one join key per pair of blocks."""
    block_counts = materialize(
        members.groupBy("basket").agg(F.ceil(F.count("*") / tile_size).alias("blocks"))
    )
    hashed_df = members.join(block_counts, "basket").withColumn(
        "block", F.pmod(F.xxhash64("item"), "blocks")
    )
    item_lists = materialize(
        _collect_item_lists(hashed_df, "basket", "blocks", "block")
    )
    block_pairs = item_lists.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    lower = block_pairs.filter("block < partner").selectExpr(
        "basket", "block AS low", "partner AS high", "items AS ours"
    )
    upper = block_pairs.filter("block > partner").selectExpr(
        "basket", "partner AS low", "block AS high", "items AS theirs"
    )
    cross_block_pairs = (
        lower.join(upper.hint("merge"), ["basket", "low", "high"])
        .select(F.explode("ours").alias("one"), "theirs")
        .select("one", F.explode("theirs").alias("other"))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )
    return _explode_pairs(item_lists).unionByName(cross_block_pairs)


def _count_pairs(pairs: DataFrame, min_count: int) -> DataFrame:
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )
