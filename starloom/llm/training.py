"""Shared training utilities for the small NumPy models."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(param), np.zeros_like(param))
            for name, param in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sum_by_index(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add `rows` into `size` output rows by index. This is the gradient of an embedding lookup."""
    return np.stack([np.bincount(indices, column, size) for column in rows.T], axis=1)
