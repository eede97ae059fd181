"""The Java and NumPy implementations train identical trees."""

from pathlib import Path
from weakref import WeakKeyDictionary

import pytest
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal
from ticketrail.keys import STORE_KEYS
from ticketrail.models.task import Inputs, PredictionTask
from ticketrail.models.trees import compiled, fitting
from ticketrail.models.trees.ensembles import Boosting, Ensemble, Forest
from ticketrail.models.trees.fitting import ExecutionConfig, fit_trees
from ticketrail.models.trees.models import CHAIN_KEYS
from ticketrail.sources.scratch import materialize

TASK = PredictionTask(
    Inputs({"items": "items", "guests": "guests"}, labor=True), "seconds", "id"
)


@pytest.fixture(scope="module")
def orders(spark: SparkSession) -> DataFrame:
    """Return synthetic orders for two stores with different stations. Orders in the same hour share labor values."""
    base_df = spark.range(0, 900, 1, 2).selectExpr(
        "id",
        "id % 2 AS store_key",
        "pmod(hash(id), 200) AS items",
        "id % 7 AS guests",
        "id div 30 AS hour",
    )
    labor_expr = "map('FRY', hour % 5 - 2D, if(store_key = 0, 'WOK', 'GRILL'), hour / 4D) AS labor"
    seconds_expr = "3D * items + 20 * guests * (hour % 5) - 9 * hour + pmod(xxhash64(id), 1000) / 7D AS seconds"
    return materialize(base_df.selectExpr("*", labor_expr, seconds_expr), "orders")


@pytest.mark.parametrize(
    ("ensemble", "keys"),
    [(Boosting(6, 1, trees=40), STORE_KEYS), (Forest(4, 1, trees=40), CHAIN_KEYS)],
)
def test_jvm_trees_match_numpy_fallback(
    orders: DataFrame,
    monkeypatch: pytest.MonkeyPatch,
    ensemble: Ensemble,
    keys: list[str],
) -> None:
    def raise_py4j_error(spark: SparkSession) -> Path:
        raise Py4JError("Not allowed")

    with monkeypatch.context() as patch:
        patch.setattr(compiled, "_classes", WeakKeyDictionary())
        patch.setattr(compiled, "_jar", raise_py4j_error)
        expected_nodes = fit_trees(orders, TASK, ensemble, 0, keys, [2, 60, 500]).nodes
    monkeypatch.delattr(fitting, "grow_in_tasks")
    jvm_nodes = fit_trees(
        orders,
        TASK,
        ensemble,
        0,
        keys,
        [2, 60, 500],
        pace=ExecutionConfig(stage_trees=30),
    ).nodes
    assert_rows_equal(jvm_nodes, expected_nodes, tolerance=0)


@pytest.mark.parametrize(
    ("ensemble", "keys", "block_rows"),
    [
        (Boosting(4, 1, trees=8), STORE_KEYS, 200),
        (Forest(3, 1, trees=30), CHAIN_KEYS, 3000),
    ],
)
def test_multi_block_models_train_without_per_level_queries(
    orders: DataFrame,
    monkeypatch: pytest.MonkeyPatch,
    ensemble: Ensemble,
    keys: list[str],
    block_rows: int,
) -> None:
    monkeypatch.delattr(fitting, "grow_by_level")
    monkeypatch.setattr(compiled, "FAN_IN", 4)
    distributed_nodes = fit_trees(
        orders,
        TASK,
        ensemble,
        0,
        keys,
        [2, 150],
        pace=ExecutionConfig(block_rows=block_rows),
    ).nodes
    assert_rows_equal(
        distributed_nodes,
        fit_trees(orders, TASK, ensemble, 0, keys, [2, 150]).nodes,
        tolerance=0,
    )


def test_models_over_size_limit_fall_back_to_spark_with_identical_splits(
    orders: DataFrame, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(compiled, "_MOST_NUMBERS", 100)
    monkeypatch.delattr(compiled, "grow_across_blocks")
    distributed_nodes = fit_trees(
        orders,
        TASK,
        Boosting(2, 5, trees=2),
        0,
        CHAIN_KEYS,
        pace=ExecutionConfig(block_rows=500),
    ).nodes
    assert_rows_equal(
        distributed_nodes,
        fit_trees(orders, TASK, Boosting(2, 5, trees=2), 0, CHAIN_KEYS).nodes,
        tolerance=0,
    )
