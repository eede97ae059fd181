"""Deterministic k-means with ordered, non-empty clusters.

MLlib fits one model per call and may leave clusters empty, whereas these jobs need a clustering per store with
meaningful labels. Clusters are numbered from 0 in descending lexicographic order of their centers. The number of
clusters is `k`, or the number of distinct points if that is smaller.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.errors import ConvergenceError
from ticketrail.functions.numbers import z_score
from ticketrail.operators.grouping import aggregate_by_key, group_without_coalescing
from ticketrail.operators.scaling import fit_scaling

NUM_RESTARTS = 10
MAX_ITERATIONS = 300
INIT_SAMPLE_SIZE = 2048

# Compare coordinates to this many decimals so that floating-point summation order does not affect the result.
_DECIMALS = 9


def cluster_per_key(
    points_df: DataFrame, keys: Sequence[str], vector_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Cluster each key's points independently, replacing the array column `vector_col` with `cluster`.

    Each key runs in a single task, so its number of points should be bounded, such as the quarter hours of a week.
    """

    def cluster_group(table: pa.Table) -> pa.Table:
        coordinates = (
            table[vector_col]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )
        unique_points, row_to_point, weights = np.unique(
            coordinates.round(_DECIMALS),
            axis=0,
            return_inverse=True,
            return_counts=True,
        )
        labels, _ = _best_clustering(unique_points, weights, k, seed)
        return table.drop_columns(vector_col).append_column(
            "cluster", pa.array(labels[row_to_point], pa.int32())
        )

    return group_without_coalescing(points_df, keys).applyInArrow(
        cluster_group, points_df.drop(vector_col).schema.add("cluster", "integer")
    )


def cluster_rows(
    rows: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = 0,
    seed_points: int = INIT_SAMPLE_SIZE,
) -> DataFrame:
    """Cluster all rows on their standardized `columns` and add the label as `cluster`.

    Only the initial centers come from a sample, of at most `seed_points` points. All restarts are then fitted and
    scored on the full dataset, with one aggregation per iteration, so `rows` should be materialized.
    """
    moments = fit_scaling(rows, [], columns).first()
    if moments[f"mean_{columns[0]}"] is None:
        return rows.withColumn("cluster", F.lit(None).cast("int"))
    z_scores = [
        z_score(name, f"{moments[f'mean_{name}']!r}D", f"{moments[f'sd_{name}']!r}D")
        for name in columns
    ]
    points_df = rows.withColumn(
        "_point", F.array(*[F.round(score, _DECIMALS) for score in z_scores])
    )

    distinct_df = aggregate_by_key(
        points_df,
        ["_point"],
        weight="count(*)",
        ticket=F.min(F.xxhash64(F.lit(seed), *columns)),
    )
    sample = distinct_df.orderBy("ticket").limit(seed_points).collect()
    sample_points = np.array([row["_point"] for row in sample])
    weights = np.array([row["weight"] for row in sample])
    run_centers = np.array(
        [centers for _, centers in _restarts(sample_points, weights, k, seed)]
    )

    for _ in range(MAX_ITERATIONS):
        new_centers, costs = _update_centers(points_df, run_centers)
        if np.allclose(new_centers, run_centers, rtol=0, atol=10.0**-_DECIMALS):
            centers = run_centers[
                np.flatnonzero(np.isclose(costs, costs.min(), rtol=10.0**-_DECIMALS))[0]
            ]
            nearest = _nearest_center(
                _array_literal_sql(centers[_argsort_centers(centers)])
            )
            return points_df.withColumn("cluster", nearest["cluster"]).drop("_point")
        run_centers = new_centers
    raise ConvergenceError(
        f"K-means had not settled after {MAX_ITERATIONS} iterations."
    )


def _array_literal_sql(values: np.ndarray) -> str:
    return f"from_json('{json.dumps(values.tolist())}', '{'array<' * values.ndim}double{'>' * values.ndim}')"


def _nearest_center(centers_sql: str) -> Column:
    """Return a struct of the squared `distance` from `_point` to its nearest center and that center's `cluster` ID."""
    distance_sql = "aggregate(zip_with(_point, center, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    struct_sql = f"named_struct('distance', {distance_sql}, 'cluster', number)"
    return F.expr(
        f"array_min(transform({centers_sql}, (center, number) -> {struct_sql}))"
    )


def _update_centers(
    points_df: DataFrame, run_centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's centers recomputed as cluster means, and its sum of squared distances before the update.

    The center of an empty cluster is moved to the point farthest from its assigned center in that run.
    """
    exploded_df = points_df.selectExpr(
        "_point", f"posexplode({_array_literal_sql(run_centers)}) AS (run, centers)"
    )
    cluster_stats = aggregate_by_key(
        exploded_df.select(
            "_point", "run", F.inline(F.array(_nearest_center("centers")))
        ),
        ["run", "cluster"],
        mean=f"array({', '.join(f'avg(_point[{axis}])' for axis in range(run_centers.shape[2]))})",
        farthest="max(struct(distance, _point))",
        cost="sum(distance)",
    ).collect()
    new_centers = np.empty_like(run_centers)
    costs = np.zeros(len(run_centers))
    for run in range(len(run_centers)):
        _, new_centers[run] = max(
            row["farthest"] for row in cluster_stats if row["run"] == run
        )
    for row in cluster_stats:
        new_centers[row["run"], row["cluster"]] = row["mean"]
        costs[row["run"]] += row["cost"]
    return new_centers, costs


def _restarts(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run k-means `NUM_RESTARTS` times on distinct, weighted points and return each run's labels and centers."""
    rng = np.random.default_rng(seed)
    return [
        _run_lloyd(points, weights, _init_kmeans_plus_plus(points, weights, k, rng))
        for _ in range(NUM_RESTARTS)
    ]


def _best_clustering(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and centers of the run with the lowest inertia, renumbered by descending center."""
    runs = _restarts(points, weights, k, seed)
    labels, centers = min(
        runs, key=lambda run: weights @ ((points - run[1][run[0]]) ** 2).sum(axis=1)
    )
    order = _argsort_centers(centers)
    return np.argsort(order)[labels], centers[order]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centers with k-means++ (Arthur and Vassilvitskii, 2007)."""
    center_indices = []
    min_sq_distances = np.full(len(points), np.inf)
    sampling_weights = weights
    for _ in range(min(k, len(points))):
        center_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - points[center_indices[-1]]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return points[center_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.full(len(points), -1)
    cluster_ids = np.arange(len(centers))
    for _ in range(MAX_ITERATIONS):
        distances = ((points[:, None, :] - centers) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for empty_cluster in cluster_ids[
            np.bincount(nearest, minlength=len(centers)) == 0
        ]:
            can_reassign = np.bincount(nearest)[nearest] > 1
            nearest[np.where(can_reassign, distances.min(axis=1), -1).argmax()] = (
                empty_cluster
            )
        if np.array_equal(nearest, labels):
            return labels, centers
        labels = nearest
        membership = (labels == cluster_ids[:, None]) * weights
        centers = membership @ points / membership.sum(axis=1, keepdims=True)
    raise ConvergenceError(
        f"K-means had not settled after {MAX_ITERATIONS} iterations."
    )


def _argsort_centers(centers: np.ndarray) -> np.ndarray:
    return np.lexsort(-centers.round(_DECIMALS - 2).T[::-1])
