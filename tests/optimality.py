"""Duality gaps for checking that regularized fits are near-optimal. Any dual-feasible point gives a lower bound on the minimum."""

import numpy as np


def lasso_duality_gap(
    design_matrix: np.ndarray, target: np.ndarray, weights: np.ndarray, alpha: float
) -> float:
    """Return the relative duality gap, an upper bound on lasso suboptimality. The first column is the intercept."""
    residual = target - design_matrix @ weights
    primal_objective = (
        residual @ residual / (2 * len(target)) + alpha * np.abs(weights[1:]).sum()
    )
    dual = (residual - residual.mean()) / len(target)
    dual *= min(1, alpha / np.abs(design_matrix[:, 1:].T @ dual).max())
    return primal_objective / (dual @ target - len(target) * dual @ dual / 2) - 1


def logistic_duality_gap(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the relative duality gap for the summed log loss plus half the squared L2 norm of the weights."""
    signs = 2.0 * labels - 1
    margins = signs * (design_matrix @ weights)
    primal_objective = np.logaddexp(0, -margins).sum() + weights[1:] @ weights[1:] / 2
    dual = _balance_dual(np.exp(-np.logaddexp(0, margins)), signs).clip(
        1e-300, 1 - 1e-16
    )
    implied_weights = design_matrix[:, 1:].T @ (signs * dual)
    return (
        primal_objective
        / (
            -(dual * np.log(dual) + (1 - dual) * np.log1p(-dual)).sum()
            - implied_weights @ implied_weights / 2
        )
        - 1
    )


def sparse_svm_duality_gap(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray, cost: float
) -> float:
    """Return the relative duality gap for the L1 norm of the weights plus `cost` times the summed squared hinge loss."""
    signs = 2.0 * labels - 1
    slack = np.maximum(1 - signs * (design_matrix @ weights), 0)
    primal_objective = np.abs(weights[1:]).sum() + cost * slack @ slack
    dual = _balance_dual(2 * cost * slack, signs)
    dual /= max(1, np.abs(design_matrix[:, 1:].T @ (signs * dual)).max())
    return primal_objective / (dual.sum() - dual @ dual / (4 * cost)) - 1


def _balance_dual(dual: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rescale the dual variables so both classes have the same sum, as an unpenalized intercept requires."""
    class_totals = np.where(signs > 0, dual[signs > 0].sum(), dual[signs < 0].sum())
    return dual * class_totals.min() / class_totals
