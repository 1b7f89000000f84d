"""Shared training utilities for the small neural networks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator, fan_in: int, *shape: int) -> np.ndarray:
    """Sample initial weights scaled to preserve variance in a layer with ``fan_in`` inputs."""
    return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)


def minibatches(
    rng: np.random.Generator, num_rows: int, batch_size: int, steps: int
) -> Iterator[np.ndarray]:
    """Return ``steps`` batches of row indices, reshuffling the rows every epoch."""
    epochs = -(-steps * batch_size // num_rows)
    indices = np.concatenate([rng.permutation(num_rows) for _ in range(epochs)])
    return iter(indices[: steps * batch_size].reshape(steps, batch_size))


class Adam:
    """Adam with decoupled weight decay and linear learning rate decay to zero; updates in place."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], rate: float, steps: int, decay: float
    ):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._done = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for name, grad in gradients.items():
            exp_avg, exp_avg_sq = self._moments.get(name, (0.0, 0.0))
            exp_avg = 0.9 * exp_avg + 0.1 * grad
            exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * grad**2
            self._moments[name] = exp_avg, exp_avg_sq
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self._done)) + 1e-6
            weight = self._weights[name]
            weight -= learning_rate * (
                exp_avg / (1 - 0.9**self._done) / denom + self._decay * weight
            )
