"""Recommend the most popular products in each customer's preference cluster that they have not yet purchased.

Each cluster ranks the full catalogue, and a customer's recommendations are exactly its top unpurchased products.
For a customer with n purchased products, the top n + 5 contain five unpurchased ones, so the cost is linear in the
number of purchases without excluding any candidates.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.analytics.terms import filter_valid_purchases
from starloom.learning.blocks import in_blocks
from starloom.learning.tastes import cluster_by_preference
from starloom.operators.ordering import surrogate_key
from starloom.operators.shaping import drop_null_keys
from starloom.sources.scratch import materialize

RECOMMENDATIONS_PER_CUSTOMER = 5
NUM_PREFERENCE_CLUSTERS = 8
# Rankings are paginated to avoid skew: a walk-in account that has bought everything is spread over many tasks.
PAGE_SIZE = 1_000


def recommend_products(
    sales: DataFrame,
    cutoff: date,
    top_k: int = RECOMMENDATIONS_PER_CUSTOMER,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each customer's `top_k` unpurchased products, using only customers and sales from before `cutoff`."""
    history = filter_valid_purchases(
        drop_null_keys(sales, ["sls_prd_key"]), before=cutoff
    )
    purchases = materialize(history.select("customer_id", "product_number").distinct())
    with in_blocks(purchases) as blocks:
        customers = materialize(cluster_by_preference(blocks, NUM_PREFERENCE_CLUSTERS))
        purchases = blocks.join(customers, "customer_id")
        rankings, num_products = _rank_products_by_cluster(purchases)
        purchased_ranks = materialize(
            _get_purchased_ranks(purchases, rankings, top_k, page_size)
        )

    rank, page = F.col("rank"), F.col("page")
    last_rank = F.least(F.col("owned") + top_k, F.lit(num_products)) - 1
    pages = customers.withColumn(
        "page", F.explode(F.sequence(F.lit(0), last_rank, F.lit(page_size)))
    )
    candidate_ranks = F.array_except(
        F.sequence(page, F.least(page + page_size - 1, last_rank)),
        F.coalesce("taken", F.array()),
    )
    return (
        pages.join(purchased_ranks, ["customer_id", "page"], "left")
        .select(
            "customer_id",
            "taste",
            F.explode(F.slice(candidate_ranks, 1, top_k)).alias("rank"),
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("customer_id").orderBy(rank)),
        )
        .filter(F.col("place") <= top_k)
        .join(rankings, ["taste", "rank"])
        .select("customer_id", "place", "product_number")
    )


def _get_purchased_ranks(
    purchases: DataFrame, rankings: DataFrame, top_k: int, page_size: int
) -> DataFrame:
    """Collect the ranks of each customer's purchased products, grouped by searched `page`.

    Most customers need only the first page, so their purchases are joined with just that fixed-size table.
    """
    rank = F.col("rank")
    search_depth = F.col("owned") + top_k
    join_keys = ["taste", "product_number"]
    single_page = purchases.filter(search_depth <= page_size).join(
        materialize(rankings.filter(rank < page_size)), join_keys
    )
    multi_page = purchases.filter(search_depth > page_size).join(rankings, join_keys)
    return (
        single_page.unionByName(multi_page)
        .filter(rank < search_depth)
        .groupBy("customer_id", (rank - rank % page_size).alias("page"))
        .agg(F.collect_list(rank).alias("taken"))
    )


def _rank_products_by_cluster(purchases: DataFrame) -> tuple[DataFrame, int]:
    """Return each product's 0-based `rank` per cluster (`taste`), and the number of products.

    Products are ranked by customer count within the cluster, then by overall customer count.
    """
    cluster_counts = F.array(
        *(
            F.count_if(F.col("taste") == cluster)
            for cluster in range(NUM_PREFERENCE_CLUSTERS)
        )
    )
    popularity = (
        purchases.groupBy("product_number")
        .agg(F.count("*").alias("buyers"), cluster_counts.alias("by_taste"))
        .select(
            "product_number", "buyers", F.posexplode("by_taste").alias("taste", "fans")
        )
    )
    numbered = surrogate_key(
        popularity, ["taste", F.desc("fans"), F.desc("buyers")], "position", start=0
    )
    num_products = numbered.count() // NUM_PREFERENCE_CLUSTERS
    rank = F.col("position") - F.col("taste").cast("bigint") * num_products
    return numbered.select("taste", "product_number", rank.alias("rank")), num_products
