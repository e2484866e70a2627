"""Connected components of a graph with integer node ids.

Uses randomized contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020): each node
is merged into its lowest-hash neighbor. Each iteration removes a constant fraction of the nodes, even in a long
chain, and a node with millions of neighbors requires only an aggregation.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize, materialize_with_count, release

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated `node` with its `component` (the smallest node id in it) and the component's `size`.

    `edges` must have two columns. Contraction runs until no edges remain, with no iteration limit. The task count
    scales down with the graph: one task per `edges_per_task` edges, with a minimum of one per core.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    graph, edge_count = materialize_with_count(_normalize_edges(edges))
    if not edge_count:
        return graph.select(
            F.col("low").alias("node"),
            F.col("low").alias("component"),
            F.expr("0L").alias("size"),
        )

    iterations = []
    while edge_count:
        num_tasks = max(parallelism, ceil(edge_count / edges_per_task))
        leaders = materialize(
            _elect_leaders(graph, seed=len(iterations)).coalesce(num_tasks)
        )
        iterations.append((leaders, num_tasks))
        contracted, edge_count = materialize_with_count(
            _contract_edges(graph, leaders).coalesce(num_tasks)
        )
        release(graph)
        graph = contracted
    release(graph)

    labels, num_tasks = iterations.pop()
    for leaders, num_tasks in reversed(iterations):
        parent_labels = labels
        joined_df = leaders.join(
            parent_labels.toDF("leader", "final"), "leader", "left"
        )
        labels = materialize(
            joined_df.select(
                "node", F.coalesce("final", "leader").alias("leader")
            ).coalesce(num_tasks)
        )
        release(leaders, parent_labels)
    component_stats = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(materialize(component_stats.coalesce(num_tasks)), "leader").drop(
        "leader"
    )


def build_shared_value_edges(
    df: DataFrame, node_col: str, value_cols: list[str]
) -> DataFrame:
    """Link each node to the smallest node with the same non-null `value_cols`, avoiding all-pairs edges."""
    node_bounds = df.groupBy(*value_cols).agg(
        F.min(node_col).alias("_first"), F.max(node_col).alias("_last")
    )
    shared_values = materialize(node_bounds.filter("_first < _last").drop("_last"))
    return df.join(shared_values, value_cols).select(node_col, "_first")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    canonical_edges = edges.select(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    )
    return canonical_edges.filter("low < high").distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in ("low", "high")]
    min_hash_node = F.when(hashes[0] <= hashes[1], F.col("low")).otherwise(
        F.col("high")
    )
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    return _normalize_edges(edges.select("low_leader", "high_leader"))
