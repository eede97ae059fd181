"""The Adam optimizer (Kingma and Ba, 2015) for named NumPy arrays."""

import math
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
# Added to every gradient so that the moment estimates of unused weights never decay into slow denormal numbers.
_EPSILON = 1e-15
# Chunk size at which the weights and their moment estimates stay in the CPU cache for the dozen passes of a step.
_VALUES_AT_A_TIME = 1 << 14


class SparseGradient(NamedTuple):
    """A gradient that is zero outside the distinct row indices `numbers`. Only those rows and their moments update."""

    numbers: np.ndarray
    values: np.ndarray


Gradients = dict[str, np.ndarray | SparseGradient]


def init_random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return random normal weights, scaled to preserve the variance of inputs along the last axis."""
    return (rng.standard_normal(shape) / math.sqrt(shape[-1])).astype(np.float32)


class Adam:
    """Adam optimizer that updates `weights` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Gradients, learning_rate: float) -> None:
        """Perform a single optimization step."""
        self._steps += 1
        step_size = (
            learning_rate
            * math.sqrt(1 - _SQUARE_DECAY**self._steps)
            / (1 - _MEAN_DECAY**self._steps)
        )
        for name, values in self._weights.items():
            gradient, arrays = gradients[name], (
                values,
                self._means[name],
                self._squares[name],
            )
            chunk_rows = 1 + _VALUES_AT_A_TIME // max(math.prod(values.shape[1:]), 1)
            for start in range(
                0,
                len(
                    gradient.numbers if isinstance(gradient, SparseGradient) else values
                ),
                chunk_rows,
            ):
                chunk = slice(start, start + chunk_rows)
                if isinstance(gradient, SparseGradient):
                    gathered = [
                        array.take(gradient.numbers[chunk], axis=0) for array in arrays
                    ]
                    _apply_adam_update(*gathered, gradient.values[chunk], step_size)
                    for array, updated_rows in zip(arrays, gathered):
                        _assign_rows(array, gradient.numbers[chunk], updated_rows)
                else:
                    _apply_adam_update(
                        *(array[chunk] for array in arrays), gradient[chunk], step_size
                    )


def _assign_rows(array: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Set `array[indices] = rows`. Short rows copy three times as fast when each is viewed as a single element."""
    if array.ndim == 2 and array.size and array.flags.c_contiguous:
        row_dtype = f"V{rows[0].nbytes}"
        array.view(row_dtype).put(indices, rows.view(row_dtype))
    else:
        array[indices] = rows


def _apply_adam_update(
    values: np.ndarray,
    mean: np.ndarray,
    mean_square: np.ndarray,
    gradient: np.ndarray,
    step_size: float,
) -> None:
    gradient = gradient + _EPSILON
    delta = gradient - mean
    mean += np.multiply(delta, 1 - _MEAN_DECAY, out=delta)
    np.subtract(np.square(gradient, out=gradient), mean_square, out=delta)
    mean_square += np.multiply(delta, 1 - _SQUARE_DECAY, out=delta)
    denominator = np.add(np.sqrt(mean_square, out=gradient), 1e-7, out=gradient)
    values -= np.divide(np.multiply(mean, step_size, out=delta), denominator, out=delta)
