"""A convolutional network over windows of bytes: embeddings, filters of several widths, max pooling and a softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, positions_within
from starloom.llm.training import Adam, Weights, softmax, sum_by_index

WINDOW = 96
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 24
EMBEDDING_SIZE = 8

_PADDING = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TRAINING_BATCH_SIZE = 96
# Small enough for a batch's activations to fit in the CPU cache.
_PREDICTION_BATCH_SIZE = 32


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN text classifier. `filters` has one column per filter, zero-padded to the maximum width."""

    weights: Weights

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int = FILTERS_PER_WIDTH
    ) -> "ByteNetwork":
        rng = np.random.default_rng(0)
        filter_mask = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[
            :, None
        ] < np.repeat(FILTER_WIDTHS, filters_per_width)
        weights = {
            "embeddings": rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING_SIZE)),
            "filters": rng.normal(0, 1, filter_mask.shape)
            * filter_mask
            / np.sqrt(filter_mask.sum(axis=0)),
            "filter_bias": np.zeros(filter_mask.shape[1]),
            "output": rng.normal(0, 0.1, (filter_mask.shape[1], num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        return cls({name: array.astype(np.float32) for name, array in weights.items()})

    def train(self, texts: Sequence[bytes], labels: np.ndarray, num_steps: int) -> None:
        """Train on randomly sampled windows. Half of them are truncated, so the model also learns short texts."""
        rng = np.random.default_rng(1)
        optimizer = Adam(self.weights)
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_lengths = np.array([len(text) for text in texts])
        offsets = lengths_to_offsets(text_lengths)
        for step in range(num_steps):
            batch_indices = rng.integers(len(texts), size=_TRAINING_BATCH_SIZE)
            sample_lengths = np.minimum(
                rng.integers(4, 2 * WINDOW, _TRAINING_BATCH_SIZE),
                text_lengths[batch_indices],
            )
            starts = offsets[batch_indices] + rng.integers(
                text_lengths[batch_indices] - sample_lengths + 1
            )
            gradients = self.gradients(
                extract_windows(data, starts, starts + sample_lengths),
                labels[batch_indices],
            )
            optimizer.step(gradients, rate=0.03 * (1 - step / num_steps))

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's class probabilities: the mean over its non-overlapping windows, weighted by byte count."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_lengths = np.array([len(text) for text in texts], np.int64)
        offsets = lengths_to_offsets(text_lengths)
        window_counts = -(-text_lengths // WINDOW)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW * positions_within(window_counts)
        ends = offsets[text_indices + 1]
        probabilities = np.empty((len(text_indices), len(self.weights["output_bias"])))
        for batch_start in range(0, len(text_indices), _PREDICTION_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PREDICTION_BATCH_SIZE)
            probabilities[batch] = self.probabilities(
                extract_windows(data, starts[batch], ends[batch])
            )
        window_weights = np.minimum(ends - starts, WINDOW) / text_lengths[text_indices]
        return sum_by_index(
            text_indices, probabilities * window_weights[:, None], len(texts)
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        _, activations = self._convolve(windows)
        return self._classify(self._pool(activations))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
        patches, activations = self._convolve(windows)
        pooled = self._pool(activations)
        grad_logits = self._classify(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights["output"].T * (pooled > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(
            grad_activations,
            activations.argmax(axis=0)[None],
            grad_pooled[None],
            axis=0,
        )
        grad_activations = grad_activations.reshape(len(patches), -1)
        grad_embeddings = (grad_activations @ self.weights["filters"].T).reshape(
            -1, EMBEDDING_SIZE
        )
        return {
            "embeddings": sum_by_index(
                _receptive_fields(windows).ravel(), grad_embeddings, _PADDING + 1
            ),
            "filters": patches.T @ grad_activations * (self.weights["filters"] != 0),
            "filter_bias": grad_pooled.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches, and the activations with shape (position, window, filter)."""
        patches = (
            self.weights["embeddings"]
            .take(_receptive_fields(windows), axis=0)
            .reshape(-1, _MAX_FILTER_WIDTH * EMBEDDING_SIZE)
        )
        return patches, (patches @ self.weights["filters"]).reshape(
            WINDOW, windows.shape[1], -1
        )

    def _pool(self, activations: np.ndarray) -> np.ndarray:
        return np.maximum(activations.max(axis=0) + self.weights["filter_bias"], 0)

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        return softmax(pooled @ self.weights["output"] + self.weights["output_bias"])


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one right-padded window per column, including the extra bytes that the last filter positions cover."""
    indices = starts + np.arange(WINDOW + _MAX_FILTER_WIDTH - 1)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int64(_PADDING))


def _receptive_fields(windows: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)
