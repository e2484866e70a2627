"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated, and `lengths` holds the length of each. `features` has one row per feature template and one
column per token; each entry is the index of the active feature.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, positions_within
from starloom.llm.training import Adam, Weights, sum_by_index


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with scores `emissions[feature, label]` and `transitions[previous_label, label]`."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        num_steps: int,
    ) -> "ChainCrf":
        """Maximise the likelihood of the labels under a Gaussian prior. `shape` is (feature count, label count)."""
        weights = {
            "emissions": np.zeros(shape, np.float32),
            "transitions": np.zeros(2 * shape[1:], np.float32),
        }
        optimizer = Adam(weights)
        for step in range(num_steps):
            gradients = cls(**weights).gradients(features, labels, lengths)
            regularised_gradients = {
                name: gradient + 0.1 * weights[name]
                for name, gradient in gradients.items()
            }
            optimizer.step(regularised_gradients, rate=0.4 * (1 - step / num_steps))
        return cls(**weights)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> Weights:
        """Compute negative log-likelihood gradients: expected counts (by forward-backward) minus observed counts."""
        order, timesteps = _pack_sequences(lengths)
        features, one_hot_labels = (
            features[:, order],
            np.eye(len(self.transitions))[labels[order]],
        )
        scores = self._scores(features).astype(float)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions, dtype=float)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev, curr in timesteps:
            forward[curr] = _normalise_rows(
                forward[prev] @ exp_transitions * potentials[curr]
            )
        grad_transitions = np.zeros_like(exp_transitions)
        for prev, curr in reversed(timesteps):
            backward_message = _normalise_rows(potentials[curr] * backward[curr])
            backward[prev] = backward_message @ exp_transitions.T
            normaliser = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
            grad_transitions += (
                forward[prev] / normaliser
            ).T @ backward_message * exp_transitions - one_hot_labels[
                prev
            ].T @ one_hot_labels[
                curr
            ]
        grad_scores = np.asfortranarray(
            _normalise_rows(forward * backward) - one_hot_labels
        )
        grad_emissions = sum(
            sum_by_index(template, grad_scores, len(self.emissions))
            for template in features
        )
        return {"emissions": grad_emissions, "transitions": grad_transitions}

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely label path for each sequence by Viterbi decoding. Ties go to the lower label."""
        order, timesteps = _pack_sequences(lengths)
        best_scores = np.ascontiguousarray(self._scores(features.take(order, axis=1)).T)
        for prev, curr in timesteps:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = np.zeros(len(order), np.int64)
        last_indices = np.flatnonzero(
            np.isin(order, lengths_to_offsets(lengths)[1:] - 1, kind="table")
        )
        path[last_indices] = best_scores[:, last_indices].argmax(axis=0)
        for prev, curr in reversed(timesteps):
            path[prev] = (
                best_scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[order] = path
        return labels

    def _scores(self, features: np.ndarray) -> np.ndarray:
        blocks = np.array_split(features, features.shape[1] // 2048 + 1, axis=1)
        return np.concatenate(
            [self.emissions.take(block, axis=0).sum(axis=0) for block in blocks]
        )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the token indices in time-major order, longest sequence first, so that no padding is needed.

    Also return, for each timestep after the first, the (previous tokens, current tokens) slices into that order.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    order = starts[positions_within(batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    spans = pairwise(pairwise(lengths_to_offsets(batch_sizes).tolist()))
    return order, [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for (prev_start, _), (start, end) in spans
    ]
