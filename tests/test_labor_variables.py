"""Labor variables are keyed by exact name, and each store's rows contain only that store's variables."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal, to_sorted_tuples
from ticketrail.models import linear
from ticketrail.models.design import DesignSpec
from ticketrail.models.network import TrainingSchedule, NetworkConfig, fit_network
from ticketrail.models.task import Inputs, PredictionTask
from ticketrail.models.trees.binning import TrainingSets
from ticketrail.models.trees.ensembles import Boosting
from ticketrail.models.trees.fitting import fit_trees
from ticketrail.models.trees.models import CHAIN_KEYS, with_chain_key
from ticketrail.plans import features
from ticketrail.sources.scratch import materialize, workspace

BUSINESS_DATE = date(2019, 6, 14)
STORES, STATIONS = 700, 3


def with_labor(df: DataFrame, entries_df: DataFrame) -> DataFrame:
    return features.with_labor(
        df,
        features.aggregate_hourly_labor(entries_df),
        features.store_variables(entries_df),
    )


def test_names_are_case_sensitive_and_unicode_safe_and_missing_labor_is_zero(
    spark: SparkSession,
) -> None:
    labor_entries = [
        (0, "station:FRY", None, 90),
        (0, "station:Fry", None, 30),
        (1, "station:前菜", None, 60),
        *[(0, "category:Cook", 125, None)] * 2,
        (0, "category:Prep", None, None),
    ]
    schema = "store_key long, business_date date, labor_hour int, variable string, hundredths long, minutes long"
    entries_df = spark.createDataFrame(
        [(1, BUSINESS_DATE, *entry) for entry in labor_entries], schema
    )
    store_hours = [
        (1, BUSINESS_DATE, 12),
        (1, BUSINESS_DATE, 24),
        (2, BUSINESS_DATE, 24),
    ]
    df = with_labor(
        spark.createDataFrame(
            store_hours, "store_key long, business_date date, clock_hour int"
        ),
        entries_df,
    )
    names = [
        "category:Cook",
        "category:Prep",
        "station:FRY",
        "station:Fry",
        "station:前菜",
    ]
    assert to_sorted_tuples(
        df, "store_key", "clock_hour", "cook_hours", "all_station_hours", "labor"
    ) == [
        (1, 12, 0, 0, list(zip(names, [0] * 5))),
        (1, 24, 2.5, 2, list(zip(names, [2.5, 0, 1.5, 0.5, 0]))),
        (2, 24, 0, 0, []),
    ]


def test_models_support_thousands_of_station_names(spark: SparkSession) -> None:
    """Each store has three unique stations, and each labor hour at the first reduces the target by 40 seconds."""
    hours_df = spark.range(STORES * 8).selectExpr(
        "id",
        "id div 8 AS store_key",
        f"DATE '{BUSINESS_DATE}' AS business_date",
        "int(id % 8) AS clock_hour",
    )
    entries_df = hours_df.selectExpr(
        "*", f"explode(sequence(1, {STATIONS})) AS station"
    ).selectExpr(
        "store_key",
        "business_date",
        "clock_hour AS labor_hour",
        "concat('station:', store_key, '/', station) AS variable",
        "CAST(NULL AS BIGINT) AS hundredths",
        "pmod(xxhash64(id, station), 240) AS minutes",
    )
    seconds_expr = "600 - 40 * labor[concat('station:', store_key, '/1')] AS seconds"
    df = materialize(
        with_labor(hours_df, entries_df).selectExpr("*", seconds_expr), "rows"
    )
    names = sorted(
        name for (name,) in to_sorted_tuples(entries_df.select("variable").distinct())
    )
    assert len(names) == STORES * STATIONS

    design = DesignSpec({}, labor=names)
    models_df = materialize(
        linear.fit_least_squares(
            linear.compute_qr_factors(df, design, "seconds", "id"), design
        ),
        "models",
    )
    np.testing.assert_allclose(
        [row[0] for row in to_sorted_tuples(models_df, "weights")],
        [[600, -40, 0, 0]] * STORES,
        atol=1e-6,
    )
    weights_by_term = dict(
        to_sorted_tuples(
            design.by_term(models_df.filter("store_key = 5"), df), "term", "weight"
        )
    )
    assert weights_by_term == pytest.approx(
        {**dict.fromkeys(names, 0), "intercept": 600, "station:5/1": -40}, abs=1e-6
    )

    task = PredictionTask(Inputs({}, labor=True), "seconds", "id")
    model = fit_trees(df, task, Boosting(1, 1, trees=1), seed=0)
    importances_df = model.importances(["store_key"]).filter("store_key = 5")
    assert to_sorted_tuples(importances_df, "place", "feature")[0] == (1, "station:5/1")
    with workspace(spark) as folder:
        pooled_sets = TrainingSets.of(
            with_chain_key(df, CHAIN_KEYS), task, CHAIN_KEYS, 0, folder
        )
        assert pooled_sets.bins.select("input").distinct().count() == len(names)
        assert to_sorted_tuples(
            pooled_sets.binned(1, 2000).selectExpr("size(cells)").distinct()
        ) == [(STATIONS,)]
    network = fit_network(
        df, task, NetworkConfig(4, 0.1), 0, TrainingSchedule(passes=1, tolerance=1)
    )
    assert (
        network.names == names
        and network.predict(df).filter("abs(predicted_seconds - 520) > 200").isEmpty()
    )


def test_chain_model_predictions_match_for_sparse_and_dense_features(
    spark: SparkSession,
) -> None:
    names = [f"station{index:02}" for index in range(12)]
    labor_expr = "map('station00', double(id % 3), printf('station%02d', 1 + id % 11), id % 7 - 2D) AS labor"
    sparse_df = spark.range(900, numPartitions=2).selectExpr(
        "id", labor_expr, "400D + id % 11 * (id % 7) AS seconds"
    )
    df = materialize(
        sparse_df.selectExpr(
            "*", *[f"coalesce(labor['{name}'], 0D) AS {name}" for name in names]
        ),
        "rows",
    )
    tasks = [
        PredictionTask(inputs, "seconds", "id")
        for inputs in (Inputs({}, labor=True), Inputs(dict(zip(names, names))))
    ]
    tree_models = [
        fit_trees(df, task, Boosting(4, 10, trees=5), 0, CHAIN_KEYS) for task in tasks
    ]
    networks = [
        fit_network(
            df, task, NetworkConfig(6, 0.1), 0, TrainingSchedule(passes=1, tolerance=1)
        )
        for task in tasks
    ]
    for model_pair in (tree_models, networks):
        assert_rows_equal(
            *[
                model.predict(df).select("id", "predicted_seconds")
                for model in model_pair
            ],
            tolerance=0,
        )
