"""Tests that tree models match a brute-force search across partitioning, persistence, resumption and pooling."""

import math
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    Configure,
    assert_rows_equal,
    count_spark_jobs,
    reference_predict,
    to_sorted_tuples,
)
from ticketrail.concurrency import run_concurrently
from ticketrail.keys import STORE_KEYS
from ticketrail.models.task import Inputs, PredictionTask
from ticketrail.models.trees import models as tree_models
from ticketrail.models.trees.binning import MAX_BINS, TrainingSets
from ticketrail.models.trees.ensembles import Boosting, Ensemble, Forest
from ticketrail.models.trees.fitting import ExecutionConfig, fit_trees
from ticketrail.models.trees.models import CHAIN_KEYS, TreeModels
from ticketrail.sources.folders import Folder
from ticketrail.sources.scope import Stores
from ticketrail.sources.scratch import materialize

TASK = PredictionTask(
    Inputs({"items": "items", "class": "time_class"}, labor=True), "seconds", "id"
)
BOOSTING = Boosting(depth=3, min_leaf=12, trees=6)

# Store 3 has a single order and no labor data. Corrections can make labor hours negative.
STATIONS = {1: ["FRY", "Fry"], 2: ["FRY", "WOK"], 3: []}


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate synthetic orders with one column per station, null where the store does not have that station."""
    rng, n_rows = np.random.default_rng(3), 700
    orders_pdf = pd.DataFrame(
        {"id": range(n_rows), "store_key": [3, *rng.choice([1, 1, 2], n_rows - 1)]}
    )
    orders_pdf = orders_pdf.assign(
        items=rng.integers(0, 40, n_rows), time_class=rng.integers(-1, 3, n_rows)
    )
    for station in ("FRY", "Fry", "WOK"):
        has_station = [
            station in STATIONS[store_key] for store_key in orders_pdf.store_key
        ]
        orders_pdf[station] = np.where(
            has_station, rng.choice([-2.0, -0.5, 1.0, 2.5], n_rows), np.nan
        )
    effects = (
        6 * orders_pdf["items"]
        - 30 * orders_pdf.FRY.fillna(0)
        + 150 * (orders_pdf.WOK > 0)
        - 90 * (orders_pdf.Fry < 0)
    )
    return orders_pdf.assign(seconds=600 + effects + rng.normal(0, 25, n_rows))


@pytest.fixture(scope="module")
def orders(spark: SparkSession, planted: pd.DataFrame) -> DataFrame:
    rows = [
        (
            *[
                row[name]
                for name in ("id", "store_key", "items", "time_class", "seconds")
            ],
            get_store_labor_features(row),
        )
        for row in planted.to_dict("records")
    ]
    schema = "id long, store_key long, items long, time_class int, seconds double, labor map<string, double>"
    return materialize(spark.createDataFrame(rows, schema).coalesce(2), "orders")


@pytest.fixture(scope="module")
def fitted(orders: DataFrame) -> TreeModels:
    return fit_trees(orders, TASK, BOOSTING, seed=0)


def get_store_labor_features(row: dict) -> dict[str, float]:
    return {station: row[station] for station in STATIONS[row["store_key"]]}


def brute_force_tree_nodes(
    features: pd.DataFrame, residuals: pd.Series, depth: int, node_id: int = 1
) -> Iterator[tuple]:
    """Yield each node's ID, split feature, gain and residuals by evaluating every possible split."""
    best_split = (1e-9, None, None)
    parent_sse = residuals.var(ddof=0) * len(residuals)
    for feature in sorted(features.columns) if depth else ():
        feature_values, targets = features[feature].to_numpy(), residuals.to_numpy()
        for is_left in (
            feature_values <= threshold for threshold in np.unique(feature_values)
        ):
            if (
                BOOSTING.min_leaf
                <= is_left.sum()
                <= len(feature_values) - BOOSTING.min_leaf
            ):
                gain = parent_sse - sum(
                    targets[mask].var() * mask.sum() for mask in (is_left, ~is_left)
                )
                best_split = (
                    (gain, feature, is_left)
                    if gain > best_split[0] * (1 + 1e-12)
                    else best_split
                )
    gain, feature, is_left = best_split
    yield node_id, feature, gain if feature else None, residuals
    for child_offset, mask in enumerate((is_left, ~is_left) if feature else ()):
        yield from brute_force_tree_nodes(
            features[mask], residuals[mask], depth - 1, 2 * node_id + child_offset
        )


def fit_reference_boosting(train_pdf: pd.DataFrame) -> tuple[list[tuple], pd.Series]:
    features = (
        train_pdf[["items", "time_class", "FRY", "Fry", "WOK"]]
        .fillna(0)
        .rename(columns={"time_class": "class"})
    )
    predictions = pd.Series(train_pdf.seconds.mean(), train_pdf.index)
    nodes = [(0, 1, None, None, len(train_pdf), train_pdf.seconds.mean())]
    for tree_id in range(1, BOOSTING.trees + 1):
        for node_id, feature, gain, residuals in brute_force_tree_nodes(
            features, train_pdf.seconds - predictions, BOOSTING.depth
        ):
            nodes.append(
                (tree_id, node_id, feature, gain, len(residuals), residuals.mean() / 10)
            )
            predictions[residuals.index] += 0 if feature else residuals.mean() / 10
    return [pytest.approx(node, abs=1e-5) for node in sorted(nodes)], predictions


def test_per_store_and_pooled_trees_match_brute_force_search(
    planted: pd.DataFrame, orders: DataFrame, fitted: TreeModels
) -> None:
    pooled_models = fit_trees(orders, TASK, BOOSTING, seed=0, keys=CHAIN_KEYS)
    store_groups = [
        (f"store_key = {key}", group_pdf)
        for key, group_pdf in planted.groupby("store_key")
    ]
    for models, groups in [
        (pooled_models, [("true", planted)]),
        (fitted, store_groups),
    ]:
        predictions_by_id = dict(
            to_sorted_tuples(models.predict(orders), "id", "predicted_seconds")
        )
        for condition, group_pdf in groups:
            expected_nodes, expected_predictions = fit_reference_boosting(group_pdf)
            assert (
                to_sorted_tuples(
                    models.nodes.where(condition),
                    "tree",
                    "node",
                    "input",
                    "gain",
                    "n_rows",
                    "value",
                )
                == expected_nodes
            )
            np.testing.assert_allclose(
                group_pdf.id.map(predictions_by_id), expected_predictions
            )


@pytest.mark.parametrize(
    ("ensemble", "keys"),
    [
        (Boosting(2, 1, trees=5), STORE_KEYS),
        (Boosting(4, 1, trees=1), CHAIN_KEYS),
        (Forest(3, 1, trees=7), CHAIN_KEYS),
    ],
    ids=["a large store among small ones", "sparse rows of a chain", "forest"],
)
def test_distributed_fit_exactly_matches_single_task_fit(
    spark: SparkSession, orders: DataFrame, ensemble: Ensemble, keys: list[str]
) -> None:
    def fit(config: ExecutionConfig) -> DataFrame:
        return fit_trees(
            orders, TASK, ensemble, 0, keys, leaf_sizes=[5, 90], pace=config
        ).nodes

    assert_rows_equal(
        *run_concurrently(
            spark,
            lambda: fit(ExecutionConfig()),
            lambda: fit(ExecutionConfig(block_rows=300)),
        ),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "block_rows", [10_000, 4], ids=["one block each", "many blocks each"]
)
def test_job_count_is_independent_of_stores_and_leaf_sizes(
    spark: SparkSession, orders: DataFrame, configure: Configure, block_rows: int
) -> None:
    def count_fit_jobs(n_stores: int, leaf_sizes: range) -> int:
        df = orders.withColumn("store_key", F.col("id") % n_stores)
        config = ExecutionConfig(block_rows=block_rows)
        return count_spark_jobs(
            spark,
            lambda: fit_trees(
                df,
                TASK,
                Boosting(2, 1, trees=1),
                0,
                STORE_KEYS,
                leaf_sizes,
                pace=config,
            ),
        )

    configure("spark.sql.adaptive.enabled", "false")
    assert count_fit_jobs(40, range(1, 9)) == count_fit_jobs(1, range(1, 2))


def test_interrupted_fit_resumes_from_last_complete_checkpoint(
    spark: SparkSession, orders: DataFrame, fitted: TreeModels, tmp_path: Path
) -> None:
    def fit(df: DataFrame, n_trees: int) -> DataFrame:
        checkpoint_dir = Folder(spark, str(tmp_path))
        return fit_trees(
            df,
            TASK,
            replace(BOOSTING, trees=n_trees),
            0,
            progress=checkpoint_dir,
            pace=ExecutionConfig(2),
        ).nodes

    def list_stage_attempts() -> list[str]:
        return sorted(
            stage_dir.name.rsplit("-", 1)[0]
            for stage_dir in tmp_path.glob("fit-*/trees-*")
        )

    original_mark = Folder.mark

    def fail_before_second_marker(folder: Folder, name: str) -> None:
        if "trees-3-4" in folder.path:
            # Simulate an interrupted write by truncating a Parquet file.
            next(Path(folder.path).rglob("*.parquet")).write_bytes(b"PAR1")
            raise InterruptedError
        original_mark(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "mark", fail_before_second_marker)
        fit(orders, 6)
    assert_rows_equal(
        fit(orders.repartition(3), 5), fitted.nodes.where("tree <= 5"), tolerance=0
    )
    assert_rows_equal(fit(orders, 6), fitted.nodes, tolerance=0)
    assert list_stage_attempts() == [
        "trees-1-2",
        "trees-3-4",
        "trees-3-4",
        "trees-5-5",
        "trees-6-6",
    ]

    modified_df = orders.withColumn("seconds", F.expr("if(id = 0, 1, seconds)"))
    assert to_sorted_tuples(
        fit(modified_df, 1).where("store_key = 3 AND tree = 0"), "value"
    ) == [(1,)]
    assert "trees-1-1" in list_stage_attempts()


def test_staged_and_scenario_predictions_match_reference(
    planted: pd.DataFrame,
    orders: DataFrame,
    fitted: TreeModels,
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    monkeypatch.setattr(tree_models, "BLOCK_ROWS", 3)
    features = planted[:40].fillna(0).rename(columns={"time_class": "class"})
    staged_pdf = (
        fitted.predict_after(orders.where("id < 40"), [0, 2])
        .toPandas()
        .sort_values("id")
    )
    for n_trees in (0, 2):
        truncated_models = replace(
            fitted, nodes=fitted.nodes.where(f"tree <= {n_trees}")
        )
        np.testing.assert_allclose(
            staged_pdf[f"after_{n_trees}"],
            reference_predict(truncated_models, features).predicted_seconds,
        )

    load_scenarios = F.expr(
        "transform(array(0, 39), items -> named_struct('items', items, 'label', string(items)))"
    )
    scenarios_pdf = fitted.predict(
        orders.where("id < 40").withColumn("loads", load_scenarios), "loads"
    ).toPandas()
    for label, group_pdf in scenarios_pdf.sort_values("id").groupby("label"):
        expected = reference_predict(fitted, features.assign(items=int(label)))
        np.testing.assert_allclose(
            group_pdf.predicted_seconds, expected.predicted_seconds
        )
    with pytest.raises(ValueError, match="have 6 trees"):
        fitted.predict_after(orders, [7])


def test_saved_models_load_by_store_and_bind_features_by_name(
    spark: SparkSession, orders: DataFrame, fitted: TreeModels, tmp_path: Path
) -> None:
    fitted.save(spark, str(tmp_path))
    renamed_spec = Inputs({"class": "time_class", "items": "dishes"}, labor=True)
    loaded = TreeModels.load(spark, str(tmp_path), Stores(only=(2,))).bound_to(
        renamed_spec
    )
    reordered_labor = F.expr(
        "map_concat(map('GRILL', 9D), map_from_entries(reverse(map_entries(labor))))"
    )
    scoring_df = orders.withColumnRenamed("items", "dishes").withColumn(
        "labor", reordered_labor
    )
    expected_df = fitted.predict(orders).selectExpr(
        "id", "if(store_key = 2, predicted_seconds, NULL)"
    )
    assert to_sorted_tuples(
        loaded.predict(scoring_df), "id", "predicted_seconds"
    ) == to_sorted_tuples(expected_df)
    assert to_sorted_tuples(
        loaded.unknown_inputs(scoring_df.where("store_key = 2"))
    ) == [(2, "GRILL")]
    assert (loaded.ensemble, to_sorted_tuples(loaded.known, "input")) == (
        BOOSTING,
        [("FRY",), ("WOK",), ("class",), ("items",)],
    )


def test_partially_saved_model_is_rejected(
    spark: SparkSession,
    orders: DataFrame,
    fitted: TreeModels,
    tmp_path: Path,
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    monkeypatch.setattr(tree_models, "write_json", lambda *_: None)
    fitted.save(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="description"):
        TreeModels.load(spark, str(tmp_path))
    with pytest.raises(PythonException, match="it has 5 of 6 trees"):
        replace(fitted, nodes=fitted.nodes.where("tree <> 4")).predict(
            orders.where("store_key = 1")
        )


def test_high_cardinality_feature_gets_equal_frequency_bins(
    spark: SparkSession, tmp_path: Path
) -> None:
    df = spark.range(100 * MAX_BINS).selectExpr(
        "id", "1 AS store_key", "pow(id, 3) AS x"
    )
    training_sets = TrainingSets.of(
        df,
        PredictionTask(Inputs({"x": "x"}), "x", "id"),
        STORE_KEYS,
        0,
        Folder(spark, str(tmp_path)),
    )
    midpoints = [
        ((end - 1) ** 3 + end**3) / 2 for end in range(100, 100 * MAX_BINS, 100)
    ]
    assert to_sorted_tuples(training_sets.bins, "threshold") == [
        (bound,) for bound in (*midpoints, math.inf)
    ]


def test_random_forest_bootstraps_each_tree_and_predicts_within_target_range(
    orders: DataFrame,
) -> None:
    forest = fit_trees(orders, TASK, Forest(4, 3, trees=60), seed=0)
    root_sizes = [
        size
        for (size,) in to_sorted_tuples(
            forest.nodes.where("store_key = 1 AND node = 1"), "n_rows"
        )
    ]
    assert (
        np.mean(root_sizes[:-1]) / root_sizes[-1]
        == pytest.approx(1 - 1 / math.e, abs=0.02)
        and len(set(root_sizes)) > 15
    )
    scored_pdf = forest.predict(orders).toPandas()
    assert scored_pdf.predicted_seconds.between(
        scored_pdf.seconds.min(), scored_pdf.seconds.max()
    ).all()


def test_constant_target_yields_no_splits_and_empty_input_yields_no_model(
    spark: SparkSession, orders: DataFrame
) -> None:
    constant_models, empty_models = run_concurrently(
        spark,
        lambda: fit_trees(
            orders.withColumn("seconds", F.lit(0.1)), TASK, BOOSTING, seed=0
        ),
        lambda: fit_trees(
            orders.where("id < 0"), TASK, BOOSTING, seed=0, pace=ExecutionConfig(3)
        ),
    )
    assert set(to_sorted_tuples(constant_models.importances(), "importance")) == {(0,)}
    assert set(to_sorted_tuples(empty_models.predict(orders), "predicted_seconds")) == {
        (None,)
    }
    with pytest.raises(ValueError, match="one row in a leaf"):
        fit_trees(orders, TASK, Boosting(3, 0), seed=0)
