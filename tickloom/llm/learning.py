"""Weight initialisation, gradient helpers and the optimiser shared by the small NumPy networks."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(seed: int, **layers: tuple[tuple[int, ...], float]) -> Weights:
    """Sample normally distributed weights, given each layer's shape and standard deviation."""
    rng = np.random.default_rng(seed)
    return {
        name: scale * rng.standard_normal(shape, np.float32)
        for name, (shape, scale) in layers.items()
    }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    return 1 / (1 + np.exp(np.minimum(-logits, 80)))


def sum_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Compute the gradient of an embedding lookup by summing ``values`` per row index."""
    rows, columns = (
        rows.ravel().astype(np.int64),
        values.reshape(rows.size, values.shape[-1]).T,
    )
    return np.array(
        [np.bincount(rows, column, n_rows) for column in columns], values.dtype
    ).T


class RowGradient(NamedTuple):
    """Sparse gradient of a large embedding table: ``values`` for the distinct ``rows`` used."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lookups(
        cls, rows: Sequence[np.ndarray], values: Sequence[np.ndarray]
    ) -> "RowGradient":
        """Accumulate several lookups as ``sum_by_row`` does, but skip unused rows."""
        is_used = np.bincount(np.concatenate(rows, axis=None)) > 0
        compact_indices = np.cumsum(is_used) - 1
        width = values[0].shape[-1]
        totals = np.zeros((compact_indices[-1] + 1, width), values[0].dtype)
        # View pairs of floats as complex numbers to halve the number of scatter-add steps.
        packed = totals if width % 2 else totals.view(np.result_type(totals, 1j))
        flat_indices = np.arange(packed.size).reshape(packed.shape)
        for lookup_rows, updates in zip(rows, values, strict=True):
            target_indices = flat_indices.take(
                compact_indices.take(lookup_rows), axis=0
            )
            np.add.at(
                packed.ravel(),
                target_indices.ravel(),
                updates.view(packed.dtype).ravel(),
            )
        return cls(np.flatnonzero(is_used), totals)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(layer) for name, layer in weights.items()}
        self._squares = {name: np.zeros_like(layer) for name, layer in weights.items()}

    def step(self, gradients: dict[str, np.ndarray | RowGradient], lr: float) -> None:
        """Update each weight by at most about ``lr``. Rows without a gradient are unchanged."""
        self._steps += 1
        corrected_lr = lr * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            rows, gradient = (
                gradient if isinstance(gradient, RowGradient) else (..., gradient)
            )
            mean = self._means[name][rows]
            mean_square = self._squares[name][rows]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient * gradient - mean_square)
            self._means[name][rows], self._squares[name][rows] = mean, mean_square
            self._weights[name][rows] -= (
                corrected_lr * mean / (np.sqrt(mean_square) + 1e-5)
            )
