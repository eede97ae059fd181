"""Per-store regularized linear classifiers, fitted by Newton's method with a line search.

Each pass sums the loss and its derivatives over a store's blocks. A store that fits in one block runs all its passes
in a single task. Larger stores are fitted together, with each pass running as Spark jobs, and only their weights are
materialized between passes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.errors import ConvergenceError
from ticketrail.keys import STORE_KEYS
from ticketrail.models.blocks import (
    BLOCK_ROWS,
    Blocks,
    CachedBlocks,
    pack_array,
    unpack_array,
    build_result_table,
)
from ticketrail.models.design import DesignSpec
from ticketrail.models.solvers import minimize_quadratic
from ticketrail.operators.grouping import aggregate_by_key, union_by_name
from ticketrail.sources.scratch import materialize

MAX_PASSES = 500

# A fit has converged when a Newton step's predicted relative decrease in the objective is below this threshold.
TOLERANCE = 1e-11

# Fractions of the proposed step that the line search evaluates on every pass.
_LINE_SEARCH_STEPS = np.append(0.5 ** np.arange(24), 0.0)


@dataclass(frozen=True)
class Objective:
    """A margin loss summed over rows, plus `l1` times the weights' L1 norm and `l2` times half their squared L2 norm.

    `derivatives` returns the first and second derivatives of the loss at each margin. The intercept is not penalized.
    """

    loss: Callable[[np.ndarray], np.ndarray]
    derivatives: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    l1: float = 0.0
    l2: float = 0.0


def logistic_objective(l2: float = 1.0) -> Objective:
    """Return the objective for logistic regression with an L2 (ridge) penalty."""

    def derivatives(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        error_prob = np.exp(-np.logaddexp(0, margin))
        return -error_prob, error_prob * (1 - error_prob)

    return Objective(lambda margin: np.logaddexp(0, -margin), derivatives, l2=l2)


def sparse_svm_objective(cost: float) -> Objective:
    """Return the objective for a squared hinge loss SVM with an L1 penalty, which sets most weights to exactly 0."""

    def derivatives(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -2 * cost * np.maximum(1 - margin, 0), 2 * cost * (margin < 1)

    return Objective(
        lambda margin: cost * np.maximum(1 - margin, 0) ** 2, derivatives, l1=1.0
    )


def fit_classifier(
    rows: DataFrame,
    design: DesignSpec,
    label: str,
    row_id: str,
    objective: Objective,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit a classifier per store for a 0/1 label, returning `n_rows` and `weights` in the order of the design's terms.

    A store with only one label value is not fitted. It gets that value as `only_label` and null weights.
    """
    only_label = f"if(min({label}) = max({label}), min({label}), NULL)"
    stores = materialize(
        aggregate_by_key(rows, STORE_KEYS, n_rows="count(*)", only_label=only_label),
        "label-counts",
    )
    small_stores, large_stores = (
        stores.filter(f"only_label IS NULL AND n_rows {op} {block_rows}")
        for op in ("<=", ">")
    )
    projected = rows.select(*STORE_KEYS, row_id, label, *design.columns)

    def build_signed_matrix(table: pa.Table) -> np.ndarray:
        return design.matrix(table) * (2.0 * table[label].to_numpy() - 1)[:, None]

    def fit_in_task(table: pa.Table) -> pa.Table:
        signed_matrix = build_signed_matrix(table.sort_by(row_id))
        state = np.zeros((2, signed_matrix.shape[1]))
        for _ in range(MAX_PASSES):
            state, converged = _advance_solver(
                state, _measure(signed_matrix, state, objective), objective
            )
            if converged:
                return build_result_table(table, STORE_KEYS, weights=[state[0]])
        raise _convergence_error(table["store_key"][0].as_py())

    single_blocks = Blocks.sized(
        projected, small_stores, STORE_KEYS, row_id, block_rows
    ).rows.groupBy(*STORE_KEYS, "block")
    models = single_blocks.applyInArrow(
        fit_in_task, "store_key bigint, weights array<double>"
    )
    if not large_stores.isEmpty():
        initial_state = F.lit(pack_array(np.zeros((2, 1))))
        states = large_stores.selectExpr(
            *STORE_KEYS, f"ceil(n_rows / {block_rows}) AS blocks"
        ).withColumn("state", initial_state)
        with Blocks.sized(
            projected, large_stores, STORE_KEYS, row_id, block_rows
        ).cached() as blocks:
            models = models.unionByName(
                _fit_in_passes(blocks, states, build_signed_matrix, objective)
            )
    return materialize(stores.join(models, STORE_KEYS, "left"), "classifiers")


def probability(log_odds: str) -> Column:
    """Return the probability of label 1 from a SQL log-odds expression, or `only_label` for a single-class store."""
    return F.expr(f"coalesce(CAST(only_label AS DOUBLE), 1 / (1 + exp(-({log_odds}))))")


def _fit_in_passes(
    blocks: CachedBlocks,
    states: DataFrame,
    build_signed_matrix: Callable[[pa.Table], np.ndarray],
    objective: Objective,
) -> DataFrame:
    """Fit multi-block stores in distributed passes until all have converged.

    The number of terms varies by store, so the initial state is a single column that NumPy broadcasts to all terms.
    """

    def evaluate_block(table: pa.Table, state: np.ndarray) -> np.ndarray:
        signed_matrix = build_signed_matrix(table)
        return _measure(
            signed_matrix,
            np.broadcast_to(state, (2, signed_matrix.shape[1])),
            objective,
        )

    def update_store_state(table: pa.Table) -> pa.Table:
        state, measured = (
            unpack_array(table[name][0].as_py()) for name in ("state", "summary")
        )
        n_terms = math.isqrt(len(measured) - len(_LINE_SEARCH_STEPS))
        state, converged = _advance_solver(
            np.broadcast_to(state, (2, n_terms)), measured, objective
        )
        return build_result_table(
            table,
            [*STORE_KEYS, "blocks"],
            state=[pack_array(state)],
            weights=[state[0]],
            done=[converged],
        )

    schema = "store_key bigint, blocks bigint, state binary, weights array<double>, done boolean"
    states = states.withColumn("done", F.lit(False))
    for _ in range(MAX_PASSES):
        active_states = states.filter("NOT done")
        measured = blocks.total(evaluate_block, active_states).join(
            active_states, STORE_KEYS
        )
        updated_states = measured.groupBy(*STORE_KEYS).applyInArrow(
            update_store_state, schema
        )
        states = materialize(
            union_by_name([updated_states, states.filter("done")]).repartition(
                *STORE_KEYS
            ),
            "classifier-states",
        )
        if states.filter("NOT done").isEmpty():
            return states.select(*STORE_KEYS, "weights")
    raise _convergence_error(
        states.filter("NOT done").agg(F.min("store_key")).first()[0]
    )


def _convergence_error(store: int) -> ConvergenceError:
    return ConvergenceError(
        f"The classifier of store {store} had not converged after {MAX_PASSES} passes."
    )


def _measure(
    signed_matrix: np.ndarray, state: np.ndarray, objective: Objective
) -> np.ndarray:
    """Return the loss at each line search step size, concatenated with the gradient and Hessian at the full step.

    `state` holds the accepted weights and the proposed step. `signed_matrix` is the design matrix with each row
    multiplied by its label as +1 or -1.
    """
    margin, margin_delta = state @ signed_matrix.T
    losses = [
        objective.loss(margin + step_size * margin_delta).sum()
        for step_size in _LINE_SEARCH_STEPS
    ]
    slope, curvature = objective.derivatives(margin + margin_delta)
    weighted = signed_matrix * np.sqrt(curvature)[:, None]
    return np.concatenate(
        [losses, slope @ signed_matrix, (weighted.T @ weighted).ravel()]
    )


def _advance_solver(
    state: np.ndarray, measured: np.ndarray, objective: Objective
) -> tuple[np.ndarray, bool]:
    """Return the next state and whether the fit has converged. A step that overshoots is shortened and re-evaluated."""
    weights, step = state
    losses, gradient, hessian = np.split(
        measured, [len(_LINE_SEARCH_STEPS), len(_LINE_SEARCH_STEPS) + len(weights)]
    )
    penalty_mask = np.arange(len(weights)) > 0
    l1 = objective.l1 * penalty_mask
    l2 = objective.l2 * penalty_mask

    trial_weights = weights + np.outer(_LINE_SEARCH_STEPS, step)
    objective_values = losses + np.abs(trial_weights) @ l1 + trial_weights**2 @ l2 / 2
    if step.any() and objective_values[0] >= objective_values[-1]:
        step_size = _LINE_SEARCH_STEPS[objective_values.argmin()]
        return np.array([weights, step_size * step]), bool(
            objective_values.min() >= objective_values[-1]
        )

    weights = trial_weights[0]
    gradient = gradient + l2 * weights
    next_weights = minimize_quadratic(
        hessian.reshape(len(weights), -1) + np.diag(l2), gradient, weights, l1
    )
    predicted_decrease = gradient @ (weights - next_weights) + l1 @ (
        np.abs(weights) - np.abs(next_weights)
    )
    return np.array([weights, next_weights - weights]), bool(
        predicted_decrease <= TOLERANCE * objective_values[0]
    )
