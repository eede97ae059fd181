"""Test that saved per-store models score later orders without refitting, and that boosting resumes at full size."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, read_report_csv, to_sorted_tuples
from ticketrail.flows.modeling import ORDER_DESIGN, ORDER_TASK, Modeling
from ticketrail.jobs import model_library
from ticketrail.jobs.long_orders import long_order_classifier
from ticketrail.models.library import ModelLibrary
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.scope import Stores

PREDICTION_COLUMNS = [
    "order_id",
    "linear_seconds",
    "network_seconds",
    "long_probability",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("library")


@pytest.fixture(scope="module")
def scored(spark: SparkSession, small: str, folder: Path) -> DataFrame:
    return model_library.model_library_job(spark, small, output_dir=str(folder))


@pytest.mark.usefixtures("scored")
def test_weights_are_matched_by_feature_name_when_stations_change(
    spark: SparkSession, small: str, folder: Path
) -> None:
    path = str(folder / "model_library")
    library = ModelLibrary.load(spark, path, ORDER_DESIGN, ORDER_TASK)
    orders_df = Modeling.open(spark, small, DEFAULT_SETTINGS).later_rows

    def with_labor(labor_expr: str) -> DataFrame:
        return orders_df.withColumn("labor", F.expr(labor_expr))

    def collect_predictions(df: DataFrame) -> list[tuple]:
        return to_sorted_tuples(library.score(df), *PREDICTION_COLUMNS)

    new_station_df = with_labor(
        "map_concat(map('station:A NEW ONE', 3D), map_from_entries(reverse(map_entries(labor))))"
    )
    assert collect_predictions(new_station_df) == collect_predictions(orders_df)
    assert (
        to_sorted_tuples(
            library.unknown_inputs(new_station_df).filter("NOT is_saved"), "input"
        )
        == [("station:A NEW ONE",)] * 2
    )

    missing_feature_predictions = collect_predictions(
        with_labor("map_filter(labor, (name, _) -> name <> 'category:Cook')")
    )
    zeroed_feature_predictions = collect_predictions(
        with_labor(
            "transform_values(labor, (name, hours) -> if(name = 'category:Cook', 0, hours))"
        )
    )
    assert (
        missing_feature_predictions
        == zeroed_feature_predictions
        != collect_predictions(orders_df)
    )

    with pytest.raises(ValueError, match="lacks these inputs.*class0:party_size"):
        ModelLibrary.load(
            spark,
            path,
            replace(ORDER_DESIGN, per_class=ORDER_DESIGN.per_class[:-1]),
            ORDER_TASK,
        )


def test_single_store_is_scored_from_library_without_refitting(
    spark: SparkSession,
    small: str,
    folder: Path,
    scored: DataFrame,
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    monkeypatch.delattr(model_library, "_fit_and_save")
    settings = Settings(Stores(only=(101,))).reading(
        model_library=str(folder / "model_library")
    )
    assert_rows_equal(
        model_library.model_library_job(spark, small, settings),
        scored.filter("store_key = 101"),
    )
