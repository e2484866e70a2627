"""A quality classifier: kernel ridge regression over text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each task sums the normal equations of
its labelled rows, so the fit uses all of them and only one small matrix is collected to the driver. Isotonic regression
on the leave-one-out scores of those rows then maps ridge scores to probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    split_batches_by_bytes,
    frugal,
    list_array,
    to_utf8_bytes,
)
from starloom.llm.documents import texts, text_or_empty
from starloom.llm.text_statistics import STATISTICS, compute_text_statistics
from starloom.sources.scratch import materialize_with_metrics, materialized, release

THRESHOLD = 0.3
FOURIER_FEATURES = 384
RIDGE = 0.3
# Kernel bandwidth in standard deviations. Two typical documents are about sqrt(2 * len(STATISTICS)) apart.
BANDWIDTH = len(STATISTICS) ** 0.5

_CALIBRATION_STEPS = 200
_MATRIX_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel over standardised statistics."""

    mean: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, size: int, bandwidth: float
    ) -> "FourierFeatures":
        scale = bandwidth * np.where(stddev > 1e-9, stddev, 1)
        return cls(
            mean,
            np.random.default_rng(0).normal(size=(len(mean), size // 2))
            / scale[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.mean) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model whose calibration curve maps ridge scores (`knots`) to probabilities (`levels`)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        ridge_scores = np.concatenate(
            [
                self.features(block) @ self.weights
                for block in _split_into_blocks(statistics)
            ]
        )
        return np.interp(ridge_scores, self.knots, self.levels)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` array for every row. Null text is treated as empty."""
    return texts(docs).mapInArrow(
        _statistics_batches, "doc_id bigint, statistics array<double>"
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    size: int = FOURIER_FEATURES,
    ridge_penalty: float = RIDGE,
    bandwidth: float = BANDWIDTH,
) -> QualityModel:
    """Train on all rows of `statistics` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Null ids and null labels are ignored, and multiple labels for one id are averaged. With no labelled rows, the model
    scores every text 0.5. An out-of-distribution text gets a ridge score near 0, and so counts as low quality.
    """
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    with materialized(mean_labels) as distinct_labels:
        examples, metrics = materialize_with_metrics(
            statistics.join(distinct_labels, "doc_id").select("statistics", "label"),
            rows=F.count("*"),
            mean=F.array(*map(F.avg, columns)),
            deviation=F.array(*map(F.stddev_pop, columns)),
        )
    if not metrics["rows"]:
        fallback_features = FourierFeatures.draw(
            np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), 2, bandwidth
        )
        return QualityModel(
            fallback_features, np.zeros(2), np.zeros(1), np.full(1, 0.5)
        )
    features = FourierFeatures.draw(
        np.array(metrics["mean"]), np.array(metrics["deviation"]), size, bandwidth
    )
    gram, moments = _normal_equations(examples, features)
    gram_inverse = np.linalg.inv(gram + ridge_penalty * np.eye(len(gram)))
    weights = gram_inverse @ moments
    knots, levels = _fit_calibration(examples, features, weights, gram_inverse)
    release(examples)
    return QualityModel(features, weights, knots, levels)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of good quality, for each row from `compute_document_statistics`."""

    def score(arrays: pa.Array) -> pa.Array:
        return pa.array(model.score(_to_matrix(arrays)))

    return statistics.select(
        "doc_id", F.arrow_udf(score, "double")("statistics").alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows that score at least `threshold`, preserving all columns. Requires no shuffle."""

    def score(strings: pa.Array) -> pa.Array:
        return pa.array(model.score(compute_text_statistics(to_utf8_bytes(strings))))

    return docs.filter(F.arrow_udf(score, "double")(text_or_empty()) >= threshold)


def isotonic_fit(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores and return each pool's mean score and mean label."""
    pools = []
    for pool in np.column_stack([weights, weights * scores, weights * labels]):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    weight_sums, score_sums, label_sums = np.array(pools).T
    return score_sums / weight_sums, label_sums / weight_sums


@frugal
def _statistics_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        values = compute_text_statistics(to_utf8_bytes(batch["text"])).ravel()
        arrays = list_array(values, np.full(batch.num_rows, len(STATISTICS)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": arrays})


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _MATRIX_ROWS + 1)


def _labelled_blocks(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            map(features, _split_into_blocks(_to_matrix(batch["statistics"]))),
            _split_into_blocks(batch["label"].to_numpy()),
        )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y over all examples. Tasks emit upper-triangle partial sums, which Spark aggregates by cell."""
    size = 2 * features.frequencies.shape[1]
    cells = examples.mapInArrow(
        partial(_partial_sums, features=features), "cell bigint, value double"
    )
    cell_totals = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    upper = np.zeros((size + 1, size + 1))
    upper[np.triu_indices(size + 1)] = cell_totals["value"].to_numpy()
    augmented_gram = upper + np.triu(upper, 1).T
    return augmented_gram[:size, :size], augmented_gram[:size, size]


def _partial_sums(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    augmented_blocks = (
        np.column_stack(block) for block in _labelled_blocks(batches, features)
    )
    if np.ndim(total := sum(block.T @ block for block in augmented_blocks)):
        values = total[np.triu_indices(len(total))]
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the examples' leave-one-out scores."""

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, labels in _labelled_blocks(batches, features):
            leverage = np.einsum("ij,ij->i", block @ gram_inverse, block)
            scores = (block @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-0.5, 1.5), "label": labels})

    score_bins = (
        examples.mapInArrow(score_leave_one_out, "score double, label double")
        .groupBy(F.floor(F.col("score") * _CALIBRATION_STEPS))
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
    )
    _, scores, labels, counts = np.array(sorted(score_bins.collect()), float).T
    return isotonic_fit(scores, labels, counts)
