"""k-means with multiple restarts that share each pass over the data.

Each restart is initialized with k-means++ (Arthur and Vassilvitskii, 2007) and refined with Lloyd's algorithm on all
points. A single pass updates all restarts and shuffles one row per restart, centre and task.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESTARTS = 12
# The best restart is selected once an iteration lowers no restart's cost by more than this fraction.
COMPARISON_TOLERANCE = 0.02
# The best restart has converged when no centre moves by more than this in any dimension.
TOLERANCE = 0.01
# Floating-point sums vary slightly with task order; rounding makes reruns deterministic.
DECIMALS = 8


def fit_centres(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> np.ndarray:
    """Return the centres of `k` non-empty clusters, or fewer if there are fewer than `k` distinct points."""
    centres = _init_centres(points, feature_cols, k, seed)
    if not centres.size:
        return centres[0]
    updated, costs = _update_centres(points, feature_cols, centres)
    while np.abs(updated - centres).max() > TOLERANCE or len(centres) > 1:
        next_centres, next_costs = _update_centres(points, feature_cols, updated)
        # Roll back any restart whose update would leave a cluster empty.
        revert = np.isnan(next_centres).any(axis=(1, 2))
        updated[revert], next_centres[revert], next_costs[revert] = (
            centres[revert],
            centres[revert],
            costs[revert],
        )
        active = (
            [next_costs.argmin()]
            if (next_costs >= (1 - COMPARISON_TOLERANCE) * costs).all()
            else slice(None)
        )
        centres = updated[active]
        updated = next_centres[active]
        costs = next_costs[active]
    return centres[0]


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 1-based index of the centre nearest to each row."""
    distances = F.expr(
        _squared_distances_sql(
            feature_cols,
            [[f"({coord!r}D)" for coord in centre] for centre in centres.tolist()],
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _init_centres(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Sample initial centres for each restart, weighting points by squared distance to the nearest chosen centre."""
    restart_centres = np.zeros((RESTARTS, 0, len(feature_cols)))
    for centre_index in range(k):
        uniform = (
            F.pmod(
                F.xxhash64(
                    F.lit(seed), F.lit(centre_index), "restart", *points.columns
                ),
                F.lit(2**52),
            )
            + 1
        ) / 2**52
        sampling_key = F.struct(
            (-F.log(uniform) / F.col("cost")).alias("arrival"), *feature_cols
        )
        samples = (
            _with_distances(points, feature_cols, restart_centres)
            .filter("cost > 0")
            .groupBy("restart")
            .agg(F.min(sampling_key))
            .collect()
        )
        if not samples:
            break
        restart_centres = np.concatenate(
            [restart_centres, [[sample[1:]] for _, sample in sorted(samples)]], axis=1
        )
    return restart_centres


def _update_centres(
    points: DataFrame, feature_cols: Sequence[str], restart_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's mean (NaN if empty) and each restart's sum of squared distances."""
    means = np.full(restart_centres.shape, np.nan)
    costs = np.zeros(len(restart_centres))
    clusters = _with_distances(points, feature_cols, restart_centres).groupBy(
        "restart", F.array_position("distances", F.col("cost")) - 1
    )
    for restart, centre_index, cost, *mean in sorted(
        clusters.agg(F.sum("cost"), *map(F.avg, feature_cols)).collect()
    ):
        means[restart, centre_index] = mean
        costs[restart] += cost
    return means.round(DECIMALS), costs.astype(np.float32)


def _with_distances(
    points: DataFrame, feature_cols: Sequence[str], restart_centres: np.ndarray
) -> DataFrame:
    """Replicate each point per `restart`, adding squared `distances` to its centres and their minimum as `cost`."""
    # Passing the centres as one literal keeps them out of the generated code, so it compiles once for all passes.
    centres_literal = F.from_json(
        F.lit(json.dumps([centres.ravel().tolist() for centres in restart_centres])),
        "array<array<double>>",
    )
    replicated = points.select(
        "*", F.posexplode(centres_literal).alias("restart", "centres")
    )
    if not restart_centres.size:
        return replicated.withColumn("cost", F.lit(1.0))
    flat_indices = np.arange(restart_centres[0].size).reshape(restart_centres[0].shape)
    distances = F.expr(
        _squared_distances_sql(
            feature_cols,
            [[f"centres[{index}]" for index in indices] for indices in flat_indices],
        )
    )
    return replicated.withColumn("distances", distances).withColumn(
        "cost", F.array_min("distances")
    )


def _squared_distances_sql(
    feature_cols: Sequence[str], centres: Sequence[Sequence[str]]
) -> str:
    sums = (
        " + ".join(
            f"({col} - {coord}) * ({col} - {coord})"
            for col, coord in zip(feature_cols, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(sums)})"
