"""Test that network training rows are shuffled and cached without feature names."""

from unittest.mock import patch

from pyspark.sql import SparkSession

from ticketrail.models.blocks import Blocks
from ticketrail.models.network import TrainingSchedule, NetworkConfig, fit_network
from ticketrail.models.task import Inputs, PredictionTask


def test_blocks_omit_feature_names_but_distinguish_stations(
    spark: SparkSession,
) -> None:
    labor_expr = "map(if(id % 2 = 0, 'FRY', 'WOK'), 1D) AS labor"
    df = spark.range(0, 200, 1, 2).selectExpr(
        "id", "id % 5 AS items", labor_expr, "300D + 600 * (id % 2) AS seconds"
    )
    task = PredictionTask(Inputs({"items": "items"}, labor=True), "seconds", "id")
    with patch.object(Blocks, "of", side_effect=Blocks.of) as blocks_spy:
        network = fit_network(
            df, task, NetworkConfig(8, 0.0), 0, TrainingSchedule(passes=4)
        )
    assert "string" not in blocks_spy.call_args.args[0].schema.simpleString()
    assert network.predict(df).filter("abs(seconds - predicted_seconds) > 60").isEmpty()
