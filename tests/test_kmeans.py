"""K-means recovers synthetic clusters, ranks them, and handles small inputs and duplicate points."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tests.support import assert_kmeans_converged, standardize_columns, to_sorted_tuples
from ticketrail.errors import ConvergenceError
from ticketrail.operators import kmeans
from ticketrail.operators.kmeans import cluster_rows, cluster_per_key


@pytest.mark.parametrize("seed", [0, 1])
def test_recovers_true_clusters_per_key_in_descending_order(
    spark: SparkSession, seed: int
) -> None:
    rng = np.random.default_rng(8)
    points = [
        (
            store,
            level,
            (rng.normal(0, 0.1, 3) + [-store * level, level % 2, 0]).tolist(),
        )
        for store in (1, 2)
        for level in range(6)
        for _ in range(20)
    ]
    df = spark.createDataFrame(points, "store int, level int, point array<double>")
    assert (
        cluster_per_key(df, ["store"], "point", 6, seed)
        .where("level <> cluster")
        .isEmpty()
    )


def test_cluster_count_is_capped_at_distinct_point_count(spark: SparkSession) -> None:
    points = [
        (1, "a", [1.0, 1.0]),
        (1, "b", [1.0, 1.0]),
        (1, "c", [1.0, 2.0]),
        (2, "d", [0.0, 0.0]),
    ]
    df = spark.createDataFrame(points, "store int, name string, point array<double>")
    per_key_clusters_df = cluster_per_key(df, ["store"], "point", 6)
    assert to_sorted_tuples(per_key_clusters_df, "name", "cluster") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
        ("d", 0),
    ]

    global_clusters_df = cluster_rows(
        df.selectExpr("name", "point[1] AS x", "7.5D AS constant"), ["x", "constant"], 6
    )
    assert to_sorted_tuples(global_clusters_df, "name", "cluster") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
        ("d", 2),
    ]


def test_input_larger_than_seed_sample_converges_deterministically_in_spark(
    spark: SparkSession,
) -> None:
    rng = np.random.default_rng(9)
    stores = pd.DataFrame(
        rng.normal(size=(300, 2)) + 3 * rng.integers(0, 2, (300, 2)), columns=["x", "y"]
    )
    df = spark.createDataFrame(stores)

    clustered_df = cluster_rows(df, ["x", "y"], 4, seed_points=12)

    actual = clustered_df.toPandas()
    assert_kmeans_converged(
        standardize_columns(actual[["x", "y"]]), actual.cluster.to_numpy(), 4
    )
    assert actual.groupby("cluster").x.mean().is_monotonic_decreasing
    assert to_sorted_tuples(
        cluster_rows(df.repartition(3), ["x", "y"], 4, seed_points=12)
    ) == to_sorted_tuples(clustered_df)


def test_restarts_are_evaluated_on_all_rows(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Both initializations are local optima. The first separates the two small groups and merges the two large ones."""
    values = np.repeat([0.0, 10.0, 100.0, 130.0], [200, 200, 2, 2])
    initial_centers = (
        np.array([[5, 100, 130], [0, 10, 115]])[:, :, None] - values.mean()
    ) / values.std()
    monkeypatch.setattr(
        kmeans, "_restarts", lambda *_: [(None, centers) for centers in initial_centers]
    )
    clustered_df = cluster_rows(
        spark.createDataFrame(pd.DataFrame({"x": values})), ["x"], 3
    )
    assert to_sorted_tuples(clustered_df.distinct()) == [
        (0, 2),
        (10, 1),
        (100, 0),
        (130, 0),
    ]


def test_raises_when_clustering_does_not_converge(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        cluster_rows(spark.range(50), ["id"], 3)


def test_empty_input_returns_no_clusters(spark: SparkSession) -> None:
    assert cluster_rows(spark.createDataFrame([], "x double"), ["x"], 3).isEmpty()
