"""Local solvers for the small dense terms-by-terms matrices that Spark aggregates from each store's rows."""

from collections.abc import Iterable

import numpy as np

from ticketrail.errors import ConvergenceError

# A column is collinear if its residual after projection onto other columns is below this fraction of its norm.
COLLINEARITY_TOLERANCE = 1e-9

# Added to the unit diagonal to keep the system nonsingular when terms are collinear.
_JITTER = 1e-13


def select_independent_columns(
    matrix: np.ndarray, candidates: Iterable[int]
) -> list[int]:
    """Return the candidate column indices in order, skipping any that are linearly dependent on earlier ones."""
    basis = np.empty((len(matrix), 0))
    selected = []
    for candidate in candidates:
        column = matrix[:, candidate]
        residual = column - basis @ (basis.T @ column)
        residual -= basis @ (basis.T @ residual)
        if np.linalg.norm(residual) > COLLINEARITY_TOLERANCE * np.linalg.norm(column):
            basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
            selected.append(candidate)
    return selected


def minimize_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimize a quadratic, defined by its Hessian and its gradient at `start`, plus the penalty sum(l1 * |weight|).

    Uses an active-set method (Osborne, Presnell and Turlach, 2000): solve for the non-zero weights with their signs
    fixed, drop a weight that would cross zero, and add the zero weight with the largest KKT violation. Each sign
    pattern improves on the previous ones, so a repeated pattern means the minimum is reached up to rounding error.
    """
    scale = np.sqrt(np.diag(hessian))
    scale = np.where(scale > 0, scale, 1.0)
    scaled_hessian = hessian / np.outer(scale, scale) + _JITTER * np.eye(len(scale))
    scaled_start, penalty = start * scale, l1 / scale
    weights, signs, unpenalized = scaled_start.copy(), np.sign(scaled_start), l1 == 0

    def negative_gradient() -> np.ndarray:
        return -gradient / scale - scaled_hessian @ (weights - scaled_start)

    visited_signs = set()
    for _ in range(1 + 50 * len(scale)):
        active = unpenalized | (signs != 0)
        step = np.zeros(len(scale))
        step[active] = np.linalg.solve(
            scaled_hessian[np.ix_(active, active)],
            (negative_gradient() - penalty * signs)[active],
        )
        zero_crossings = np.flatnonzero(~unpenalized & ((weights + step) * signs < 0))
        if len(zero_crossings):
            step_sizes = -weights[zero_crossings] / step[zero_crossings]
            weights += step_sizes.min() * step
            drop_idx = zero_crossings[step_sizes.argmin()]
            weights[drop_idx] = signs[drop_idx] = 0
            continue
        weights += step
        violations = np.where(
            active, 0, np.abs(negative_gradient()) - penalty * (1 + 1e-6)
        )
        if violations.max(initial=0) <= 0 or tuple(signs) in visited_signs:
            return weights / scale
        visited_signs.add(tuple(signs))
        signs[violations.argmax()] = np.sign(negative_gradient()[violations.argmax()])
    raise ConvergenceError("The search for the non-zero weights did not settle.")
