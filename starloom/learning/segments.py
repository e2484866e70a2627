"""Segment customers by recency, frequency and monetary value (RFM), using k-means over all purchasing customers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.learning.kmeans import DECIMALS, fit_centres, nearest_centre
from starloom.sources.scratch import materialize_with_metrics

MEASURES = ("recency_days", "frequency", "monetary")
NUM_SEGMENTS = 5


def customer_segments(
    rfm: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a `segment` column to the RFM measures, numbered from 1 in descending order of spend."""
    points = _standardize_measures(rfm)
    feature_cols = [f"z_{name}" for name in MEASURES]
    centres = fit_centres(points, feature_cols, num_segments, seed)
    if not len(centres):
        return points.drop(*feature_cols).withColumn("segment", F.lit(1))
    sorted_centres = centres[
        np.argsort(-centres[:, MEASURES.index("monetary")], kind="stable")
    ]
    return points.select(
        *rfm.columns, nearest_centre(feature_cols, sorted_centres).alias("segment")
    )


def _standardize_measures(rfm: DataFrame) -> DataFrame:
    """Materialize the measures and add the z-score of each log-transformed measure as `z_<measure>`."""
    log_measures = {name: F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES}
    points, stats = materialize_with_metrics(
        rfm,
        **{f"mean_{name}": F.avg(value) for name, value in log_measures.items()},
        **{
            f"spread_{name}": F.stddev_pop(value)
            for name, value in log_measures.items()
        },
    )
    for name, value in log_measures.items():
        mean, stddev = (
            round(stats[f"{stat}_{name}"] or 0.0, DECIMALS)
            for stat in ("mean", "spread")
        )
        points = points.withColumn(
            f"z_{name}", (value - mean) / stddev if stddev else F.lit(0.0)
        )
    return points
