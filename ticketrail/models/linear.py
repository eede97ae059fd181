"""Per-store least squares and lasso regression in a single pass over the data.

Each block of rows is reduced to the triangular factor of its QR decomposition, and factors are merged the same way
(tall-and-skinny QR; Demmel, Grigori, Hoemmen and Langou, 2012). A factor has one column per term and a final column
for the target. It preserves every sum of squares over the rows, so all fits, standard errors and validation scores
can be computed from it without rescanning the data.

Fits return one row per store with `n_rows` and `weights` in the order of the design's terms.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.keys import STORE_KEYS
from ticketrail.models.blocks import (
    BLOCK_ROWS,
    Blocks,
    columns_to_matrix,
    unpack_array,
    build_result_table,
)
from ticketrail.models.design import DesignSpec
from ticketrail.models.solvers import (
    COLLINEARITY_TOLERANCE,
    select_independent_columns,
    minimize_quadratic,
)
from ticketrail.operators.grouping import group_without_coalescing, union_by_name

# The solver is slightly biased toward its starting point, so it is restarted from its own result.
_REFINEMENT_STEPS = 3

_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = "store_key bigint, n_rows bigint, weights array<double>"


def compute_qr_factors(
    rows: DataFrame,
    design: DesignSpec,
    target: str,
    row_id: str,
    by: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the serialized R factor, as `summary`, per store and any additional grouping columns in `by`."""

    def factorize_block(table: pa.Table) -> np.ndarray:
        return _merge_factors(
            [np.hstack([design.matrix(table), columns_to_matrix(table, [target])])]
        )

    projected = rows.select(*STORE_KEYS, *by, row_id, target, *design.columns)
    factors = Blocks.of(projected, [*STORE_KEYS, *by], row_id, block_rows).summarize(
        factorize_block, _merge_factors
    )
    return (
        factors
        if design.labor is None
        else factors.join(design.own_terms(rows).drop("classes"), STORE_KEYS)
    )


def fit_least_squares(factors: DataFrame, design: DesignSpec) -> DataFrame:
    """Fit ordinary least squares, returning classical `std_errors` and the number of terms used as `rank`.

    Terms are added in name order after the intercept. A term that is collinear with earlier ones gets weight 0 and a
    null standard error.
    """

    def fit_store(table: pa.Table) -> pa.Table:
        names = design.terms + (
            [] if design.labor is None else table["labor_terms"][0].as_py()
        )
        term_order = [0, *sorted(range(1, len(names)), key=names.__getitem__)]
        factor = _merge_factors(_unpack_factors(table))
        active_terms = select_independent_columns(factor, term_order)
        weights = _solve_least_squares(factor, active_terms)
        std_errors = np.full(len(term_order), np.nan)
        if _factor_row_count(factor) > len(active_terms):
            variance = _squared_error(factor, weights) / (
                _factor_row_count(factor) - len(active_terms)
            )
            r_inverse = np.linalg.inv(np.linalg.qr(factor[:, active_terms], mode="r"))
            std_errors[active_terms] = np.sqrt(variance * (r_inverse**2).sum(axis=1))
        return build_result_table(
            table,
            STORE_KEYS,
            n_rows=[_factor_row_count(factor)],
            weights=[weights],
            std_errors=pa.array([std_errors], _DOUBLE_ARRAY_TYPE, from_pandas=True),
            rank=[len(active_terms)],
        )

    return group_without_coalescing(factors, STORE_KEYS).applyInArrow(
        fit_store, f"{_MODEL_SCHEMA}, std_errors array<double>, rank bigint"
    )


def with_significance(terms: DataFrame) -> DataFrame:
    """Add the `t_value` and two-sided `p_value` of each `coefficient`, and drop `freedom` (the degrees of freedom)."""
    incomplete_beta = "reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', {}, {}, 0.5D)"
    p_value = incomplete_beta.format(
        "freedom / (freedom + pow(t_value, 2))", "freedom / 2"
    )
    with_t_values = terms.withColumn(
        "t_value", F.try_divide("coefficient", "std_error")
    )
    return with_t_values.withColumn(
        "p_value", F.expr(f"if(t_value IS NULL, NULL, CAST({p_value} AS DOUBLE))")
    ).drop("freedom")


def fit_lasso(factors: DataFrame, alpha: float) -> DataFrame:
    """Minimize half the mean squared error plus `alpha` times the weights' L1 norm, with an unpenalized intercept."""

    def fit_store(table: pa.Table) -> pa.Table:
        factor = _merge_factors(_unpack_factors(table))
        return build_result_table(
            table,
            STORE_KEYS,
            n_rows=[_factor_row_count(factor)],
            weights=list(_lasso_path(factor, [alpha])),
        )

    return group_without_coalescing(factors, STORE_KEYS).applyInArrow(
        fit_store, _MODEL_SCHEMA
    )


def cross_validate_lasso(fold_factors: DataFrame, alphas: Sequence[float]) -> DataFrame:
    """Cross-validate the lasso, returning the `mean_r2` over held-out folds per store and `alpha`."""
    alphas_desc = sorted(alphas, reverse=True)

    def validate_store(table: pa.Table) -> pa.Table:
        folds = _unpack_factors(table.sort_by("fold"))
        scores = [
            [_r2(held_out, weights) for weights in _lasso_path(train, alphas_desc)]
            for held_out, train in _iter_cv_splits(folds)
        ]
        return build_result_table(
            table,
            STORE_KEYS,
            alpha=pa.array(alphas_desc, pa.float64()),
            n_rows=[sum(map(_factor_row_count, folds))] * len(alphas_desc),
            mean_r2=_mean_scores(scores, len(alphas_desc)),
        )

    schema = "store_key bigint, alpha double, n_rows bigint, mean_r2 double"
    return group_without_coalescing(fold_factors, STORE_KEYS).applyInArrow(
        validate_store, schema
    )


def fit_backward_elimination(
    fold_factors: DataFrame, refit_factors: DataFrame | None = None
) -> DataFrame:
    """Repeatedly drop the term with the smallest absolute coefficient, and select the model size by cross-validation.

    Returns each store's selected `weights`, their `mean_r2`, the number of terms `n_selected`, and `ranks` in reverse
    elimination order: 1 for the last remaining term and 0 for the intercept. The selected terms are refitted on
    `refit_factors`, or on all folds by default.
    """

    def fit_store(table: pa.Table) -> pa.Table:
        folds = _unpack_factors(table.filter(table["fold"].is_valid()).sort_by("fold"))
        full_factor = _merge_factors(folds)
        (refit_factor,) = _unpack_factors(table.filter(table["fold"].is_null())) or [
            full_factor
        ]
        candidates = np.flatnonzero(_non_constant_mask(full_factor)[:-1]).tolist()
        scores = [
            [
                _r2(held_out, weights)
                for _, weights in _elimination_path(train, candidates)
            ]
            for held_out, train in _iter_cv_splits(folds)
        ]
        path = _elimination_path(full_factor, candidates)
        mean_r2 = _mean_scores(scores, len(path))
        n_selected = (
            int(np.argmax(mean_r2[1:])) + 1
            if scores and candidates
            else len(candidates)
        )
        ranks = np.full(full_factor.shape[1] - 1, None)
        ranks[[term for term, _ in path]] = range(len(path))
        return build_result_table(
            table,
            STORE_KEYS,
            n_rows=[_factor_row_count(full_factor)],
            weights=[
                _solve_least_squares(
                    refit_factor,
                    select_independent_columns(
                        refit_factor, [term for term, _ in path[: n_selected + 1]]
                    ),
                )
            ],
            ranks=pa.array([ranks.tolist()], pa.list_(pa.int32())),
            n_selected=[n_selected],
            mean_r2=mean_r2[n_selected : n_selected + 1],
        )

    schema = f"{_MODEL_SCHEMA}, ranks array<int>, n_selected bigint, mean_r2 double"
    factors = (
        fold_factors
        if refit_factors is None
        else union_by_name([fold_factors, refit_factors])
    )
    return group_without_coalescing(factors, STORE_KEYS).applyInArrow(fit_store, schema)


def summarize_elimination(
    models: DataFrame, design: DesignSpec, rows: DataFrame
) -> DataFrame:
    """Explode `fit_backward_elimination` models into one row per `term`, with `survival_rank`, `place` and `selected`.

    Constant terms have a null rank. `place` numbers all of a store's terms from 0, with constant terms last by name.
    """
    ranked = design.by_term(models, rows).withColumn(
        "survival_rank", F.expr("ranks[position]")
    )
    rank_window = Window.partitionBy(*STORE_KEYS).orderBy(
        F.asc_nulls_last("survival_rank"), "term"
    )
    numbered = ranked.drop("weights", "ranks").withColumn(
        "place", F.row_number().over(rank_window) - 1
    )
    return numbered.selectExpr(
        "*", "weight AS coefficient", "place <= greatest(n_selected, 1) AS selected"
    )


def _unpack_factors(table: pa.Table) -> list[np.ndarray]:
    return [unpack_array(summary) for summary in table["summary"].to_pylist()]


def _merge_factors(factors: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(factors), mode="r")


def _factor_row_count(factor: np.ndarray) -> int:
    """Return the number of input rows, which equals the squared norm of the all-ones intercept column."""
    return round(factor[0, 0] ** 2)


def _non_constant_mask(factor: np.ndarray) -> np.ndarray:
    """Return a mask of the non-constant columns. Below its first row, a factor describes the mean-centered columns."""
    return np.linalg.norm(factor[1:], axis=0) > COLLINEARITY_TOLERANCE * np.linalg.norm(
        factor, axis=0
    )


def _solve_least_squares(factor: np.ndarray, active_terms: list[int]) -> np.ndarray:
    reduced = np.linalg.qr(factor[:, [*active_terms, -1]], mode="r")[
        : len(active_terms)
    ]
    weights = np.zeros(factor.shape[1] - 1)
    weights[active_terms] = np.linalg.solve(reduced[:, :-1], reduced[:, -1])
    return weights


def _squared_error(factor: np.ndarray, weights: np.ndarray) -> float:
    residual_norm = np.linalg.norm(factor[:, :-1] @ weights - factor[:, -1])
    return (
        residual_norm**2
        if residual_norm > COLLINEARITY_TOLERANCE * np.linalg.norm(factor[:, -1])
        else 0.0
    )


def _r2(factor: np.ndarray, weights: np.ndarray) -> float:
    return 1 - _squared_error(factor, weights) / (factor[1:, -1] ** 2).sum()


def _iter_cv_splits(folds: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (held-out, training) factor pairs, skipping held-out folds with a constant target."""
    for i, fold in enumerate(folds):
        if _non_constant_mask(fold)[-1] and len(folds) > 1:
            yield fold, _merge_factors(folds[:i] + folds[i + 1 :])


def _mean_scores(scores: list[list[float]], n_models: int) -> pa.Array:
    return pa.array(
        np.mean(scores, axis=0) if scores else [None] * n_models, pa.float64()
    )


def _lasso_path(factor: np.ndarray, alphas: Iterable[float]) -> Iterator[np.ndarray]:
    """Yield the weights for each alpha, warm-starting from the previous solution. Constant terms stay at 0."""
    non_constant = np.flatnonzero(_non_constant_mask(factor)[:-1])
    centered = factor[1:, non_constant]
    target = factor[1:, -1]
    hessian = centered.T @ centered
    slopes = np.zeros(len(non_constant))
    for alpha in alphas:
        if alpha == 0:
            yield _solve_least_squares(
                factor, select_independent_columns(factor, [0, *non_constant])
            )
            continue
        penalty = np.full(len(non_constant), alpha * _factor_row_count(factor))
        for _ in range(_REFINEMENT_STEPS):
            slopes = minimize_quadratic(
                hessian, centered.T @ (centered @ slopes - target), slopes, penalty
            )
        weights = np.zeros(factor.shape[1] - 1)
        weights[non_constant] = slopes
        weights[0] = (factor[0, -1] - factor[0, non_constant] @ slopes) / factor[0, 0]
        yield weights


def _elimination_path(
    factor: np.ndarray, candidates: list[int]
) -> list[tuple[int, np.ndarray]]:
    """Run backward elimination, returning the weakest term and the weights for each model size from 0 up."""
    active_terms = select_independent_columns(factor, [0, *candidates])
    weights = _solve_least_squares(factor, active_terms)
    path = [(term, weights) for term in candidates if term not in active_terms]
    while len(active_terms) > 1:
        weakest_term = min(active_terms[1:], key=lambda term: abs(weights[term]))
        path.append((weakest_term, weights))
        active_terms.remove(weakest_term)
        weights = _solve_least_squares(factor, active_terms)
    return [(0, weights), *reversed(path)]
