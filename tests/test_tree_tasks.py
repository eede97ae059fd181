"""Test that the longest-running fits are scheduled first, in separate Spark tasks."""

from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import to_sorted_tuples
from ticketrail.keys import STORE_KEYS
from ticketrail.models.task import Inputs, PredictionTask
from ticketrail.models.trees.binning import TrainingSets
from ticketrail.models.trees.ensembles import Boosting
from ticketrail.models.trees.single_block import grow_in_tasks, assign_tasks_by_size
from ticketrail.sources.folders import Folder


def test_stores_are_assigned_to_tasks_in_snake_order_largest_first(
    spark: SparkSession,
) -> None:
    sizes_df = spark.createDataFrame(
        list(enumerate([10, 900, 30, 30, 500, 20, 5])), "store_key long, n_rows long"
    )
    assert to_sorted_tuples(assign_tasks_by_size(sizes_df, STORE_KEYS, 3)) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 1),
        (5, 1),
        (6, 0),
    ]


def test_each_store_is_trained_in_partition_matching_its_size_rank(
    spark: SparkSession, tmp_path: Path
) -> None:
    df = spark.range(16).selectExpr("id", "bigint(sqrt(id)) AS store_key")
    training_sets = TrainingSets.of(
        df,
        PredictionTask(Inputs({"x": "id"}), "id", "id"),
        STORE_KEYS,
        0,
        Folder(spark, str(tmp_path)),
    )
    nodes_df = grow_in_tasks(
        training_sets.binned(1, 100),
        training_sets,
        Boosting(1, 1),
        [1],
        range(1, 2),
        tasks=4,
    )
    assert set(
        to_sorted_tuples(nodes_df.selectExpr("store_key", "spark_partition_id()"))
    ) == {(3, 0), (2, 1), (1, 2), (0, 3)}
