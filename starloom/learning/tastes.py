"""Cluster customers by product preference with a multinomial mixture model, fitted by expectation-maximisation (EM).

The model is a table with one row per product, so it grows with the catalogue and is never collected. Each iteration
joins the purchases with it to compute each customer's cluster responsibilities (E-step), and then with those
responsibilities to compute each product's weighted counts (M-step).
"""

from collections.abc import Callable, Sequence
from functools import reduce
from math import inf
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.learning.blocks import Blocks, in_blocks
from starloom.sources.scratch import materialize_with_metrics, release

# The fit has converged when an iteration improves the mean log-likelihood per purchase by less than this.
TOLERANCE = 0.02
# Log-probabilities and weighted counts are summed as fixed-point integers, so sums don't depend on task order.
_FIXED_POINT_SCALE = 10_000
# Additive smoothing for each cluster and product, so that a single outlier purchase can't rule out a cluster.
_PRIOR_PSEUDOCOUNT = 0.2


def cluster_by_preference(
    purchases: DataFrame | Blocks, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Return each `customer_id` with its product count (`owned`) and most likely cluster (`taste`, zero-based).

    `purchases` holds distinct pairs of `customer_id` and `product_number`. Each iteration scans them twice without
    shuffling them.
    """
    cluster_cols = [f"taste_{cluster_id}" for cluster_id in range(num_clusters)]
    initial_scores = _map_columns(
        cluster_cols,
        lambda name: F.xxhash64(F.lit(seed), F.lit(name), "product_number")
        % _FIXED_POINT_SCALE,
    )
    with in_blocks(purchases) as blocks:
        customers_df, _ = _compute_log_likelihoods(
            blocks.pairs.select("customer_id", *initial_scores), cluster_cols
        )
        log_likelihood, improvement = -inf, inf
        while improvement >= TOLERANCE:
            weights_df, log_probs = _estimate_product_weights(
                blocks, customers_df, cluster_cols
            )
            release(customers_df)
            scored_df = blocks.join(
                weights_df.select("product_number", *log_probs), "product_number"
            )
            customers_df, new_log_likelihood = _compute_log_likelihoods(
                scored_df, cluster_cols
            )
            release(weights_df)
            log_likelihood, improvement = (
                new_log_likelihood,
                new_log_likelihood - log_likelihood,
            )
    best_cluster = (
        F.array_position(F.array(*cluster_cols), _row_max(cluster_cols)).cast("int") - 1
    )
    return customers_df.select("customer_id", "owned", best_cluster.alias("taste"))


def _compute_log_likelihoods(
    scored_df: DataFrame, cluster_cols: Sequence[str]
) -> tuple[DataFrame, float]:
    """Return each customer's log-likelihood per cluster, and the mean best-cluster log-likelihood per purchase."""
    customers_df, metrics = materialize_with_metrics(
        scored_df.groupBy("customer_id").agg(
            F.count("*").alias("owned"), *_map_columns(cluster_cols, F.sum)
        ),
        likelihood=F.sum(_row_max(cluster_cols)) / F.sum("owned") / _FIXED_POINT_SCALE,
    )
    return customers_df, metrics["likelihood"] or 0.0


def _estimate_product_weights(
    purchases: Blocks, customers_df: DataFrame, cluster_cols: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return responsibility-weighted product counts per cluster, and expressions for their log-probabilities."""
    # A customer's purchases are not independent, so n of them get an effective sample size of about 2 * sqrt(n).
    tempering_factor = F.least(F.lit(1), 2 / F.sqrt("owned")) / _FIXED_POINT_SCALE
    odds_df = customers_df.select(
        "customer_id",
        *_map_columns(
            cluster_cols,
            lambda name: F.exp(
                (F.col(name) - _row_max(cluster_cols)) * tempering_factor
            ),
        ),
    )
    total_odds = reduce(add, map(F.col, cluster_cols))
    responsibilities_df = odds_df.select(
        "customer_id",
        *_map_columns(
            cluster_cols, lambda name: _to_fixed_point(F.col(name) / total_odds)
        ),
    )
    smoothed_counts = _map_columns(
        cluster_cols,
        lambda name: F.sum(name) + round(_PRIOR_PSEUDOCOUNT * _FIXED_POINT_SCALE),
    )
    weights_df, totals = materialize_with_metrics(
        purchases.join(responsibilities_df, "customer_id")
        .groupBy("product_number")
        .agg(*smoothed_counts),
        **{name: F.sum(name) for name in cluster_cols},
    )
    return weights_df, _map_columns(
        cluster_cols,
        lambda name: _to_fixed_point(F.log(F.col(name) / (totals[name] or 1))),
    )


def _map_columns(
    col_names: Sequence[str], build_expr: Callable[[str], Column]
) -> list[Column]:
    return [build_expr(name).alias(name) for name in col_names]


def _row_max(col_names: Sequence[str]) -> Column:
    return F.array_max(F.array(*col_names))


def _to_fixed_point(value: Column) -> Column:
    return F.rint(value * _FIXED_POINT_SCALE).cast("bigint")
