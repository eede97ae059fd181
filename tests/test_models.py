"""Test that models recover known synthetic signals, whether a store is fitted in one block or many."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession

from tests.optimality import (
    lasso_duality_gap,
    logistic_duality_gap,
    sparse_svm_duality_gap,
)
from tests.support import assert_rows_equal, to_sorted_tuples
from ticketrail.errors import ConvergenceError
from ticketrail.models import classifiers, linear, metrics, network
from ticketrail.models.classifiers import (
    fit_classifier,
    logistic_objective,
    sparse_svm_objective,
)
from ticketrail.models.design import DesignSpec
from ticketrail.models.network import Network, TrainingSchedule, NetworkConfig
from ticketrail.models.task import Inputs, PredictionTask
from ticketrail.models.trees.ensembles import Boosting, Forest, limit_trees
from ticketrail.models.trees.fitting import fit_trees, predict_across_folds
from ticketrail.models.trees.models import CHAIN_KEYS, TreeModels
from ticketrail.settings import DEFAULT_SETTINGS
from ticketrail.sources.scratch import materialize

PLAIN_DESIGN = DesignSpec(
    {name: name for name in ("items", "cooks", "noise", "double_cooks", "constant")}
)
PER_CLASS_DESIGN = DesignSpec({"cooks": "cooks"}, ["items"], classes=3)
TASK = PredictionTask(
    Inputs({name: name for name in ("items", "cooks", "noise", "constant")}),
    "seconds",
    "id",
)
NOISE_SECONDS = 30


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate synthetic orders where each item adds 12 seconds and each cook saves 15.

    The data is skewed: store 1 has most of the orders, and store 3 has only one.
    """
    rng, n_rows = np.random.default_rng(10), 4000
    orders = pd.DataFrame(
        {
            "id": range(n_rows),
            "store_key": [3, *rng.choice([1, 1, 1, 1, 1, 2], n_rows - 1)],
            "fold": np.arange(n_rows, dtype="int32") % 5,
            "time_class": pd.array(rng.choice([0, 1, None], n_rows), "Int32"),
            "items": rng.integers(0, 80, n_rows),
            "cooks": rng.integers(4, 16, n_rows).astype(float),
            "noise": rng.normal(size=n_rows) * 100,
            "constant": 0.1,
        }
    )
    orders["double_cooks"] = 2 * orders.cooks
    orders["seconds"] = (
        400
        + 12 * orders["items"]
        - 15 * orders.cooks
        + rng.normal(0, NOISE_SECONDS, n_rows)
    )
    orders["long"] = (orders.seconds + rng.normal(0, 150, n_rows) > 1250).astype(int)
    return orders


@pytest.fixture(scope="module")
def orders(spark: SparkSession, planted: pd.DataFrame) -> DataFrame:
    return materialize(spark.createDataFrame(planted), "planted")


def build_design_matrix(design: DesignSpec, pdf: pd.DataFrame) -> np.ndarray:
    return design.matrix(pa.Table.from_pandas(pdf))


def collect_by_store(models_df: DataFrame) -> pd.DataFrame:
    return models_df.toPandas().set_index("store_key")


def rmse(scored_df: DataFrame) -> float:
    return metrics.compute_regression_metrics(scored_df, [], "seconds").first()["rmse"]


@pytest.mark.parametrize("block_rows", [50_000, 60])
def test_least_squares_matches_closed_form(
    orders: DataFrame, planted: pd.DataFrame, block_rows: int
) -> None:
    factors_df = linear.compute_qr_factors(
        orders, PLAIN_DESIGN, "seconds", "id", block_rows=block_rows
    )
    models = collect_by_store(linear.fit_least_squares(factors_df, PLAIN_DESIGN))

    store_pdf = planted[planted.store_key == 1]
    design_matrix = build_design_matrix(PLAIN_DESIGN, store_pdf)[:, :4]
    weights, (rss,), *_ = np.linalg.lstsq(design_matrix, store_pdf.seconds)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
        * rss
        / (len(store_pdf) - 4)
    )
    np.testing.assert_allclose(models.weights[1], [*weights, 0, 0], rtol=1e-8)
    np.testing.assert_allclose(
        models.std_errors[1], [*std_errors, np.nan, np.nan], rtol=1e-8
    )
    np.testing.assert_allclose(weights[:3], [400, 12, -15], rtol=0.02)
    assert (models.n_rows[1], models["rank"][1], models["rank"][3]) == (
        len(store_pdf),
        4,
        1,
    )


def test_spark_scoring_matches_design_matrix_product(
    orders: DataFrame, planted: pd.DataFrame
) -> None:
    models_df = linear.fit_least_squares(
        linear.compute_qr_factors(orders, PER_CLASS_DESIGN, "seconds", "id"),
        PER_CLASS_DESIGN,
    )
    models_df = materialize(models_df.where("store_key = 2"), "models")
    scored_pdf = (
        PER_CLASS_DESIGN.score(orders, models_df, "score").orderBy("id").toPandas()
    )
    expected = (
        build_design_matrix(PER_CLASS_DESIGN, planted[planted.store_key == 2])
        @ collect_by_store(models_df).weights[2]
    )
    np.testing.assert_allclose(scored_pdf.score, expected)
    reported_terms = [
        term
        for (term,) in to_sorted_tuples(
            PER_CLASS_DESIGN.by_term(models_df, orders), "term"
        )
    ]
    assert reported_terms == sorted(
        term for term in PER_CLASS_DESIGN.terms if not term.startswith("class2")
    )


def test_p_values_match_students_t_table(spark: SparkSession) -> None:
    estimates = [
        (12.706205, 1.0, 1),
        (-4.456278, 2.0, 10),
        (2.575829, 1.0, 10**9),
        (0.0, 1.0, 5),
        (3.0, 0.0, 5),
    ]
    terms_df = spark.createDataFrame(
        estimates, "coefficient double, std_error double, freedom long"
    )
    p_values = linear.with_significance(terms_df).toPandas().p_value
    np.testing.assert_allclose(p_values, [0.05, 0.05, 0.01, 1, np.nan], rtol=1e-5)


def test_lasso_converges_and_gives_constant_features_zero_weight(
    orders: DataFrame, planted: pd.DataFrame
) -> None:
    models = collect_by_store(
        linear.fit_lasso(
            linear.compute_qr_factors(
                orders, PLAIN_DESIGN, "seconds", "id", block_rows=500
            ),
            alpha=200.0,
        )
    )
    store_pdf = planted[planted.store_key == 1]
    assert (
        abs(
            lasso_duality_gap(
                build_design_matrix(PLAIN_DESIGN, store_pdf),
                store_pdf.seconds.to_numpy(),
                models.weights[1],
                200.0,
            )
        )
        < 1e-6
    )
    selected_terms = [
        term for term, weight in zip(PLAIN_DESIGN.terms, models.weights[1]) if weight
    ]
    assert selected_terms == ["intercept", "items", "double_cooks"]
    np.testing.assert_allclose(models.weights[3], [planted.seconds[0], 0, 0, 0, 0, 0])


def test_cross_validation_scores_match_refitting_each_fold(
    orders: DataFrame, planted: pd.DataFrame
) -> None:
    store_pdf = planted[planted.store_key == 2]

    def mean_r2(columns: list[int]) -> float:
        design_matrix = build_design_matrix(PLAIN_DESIGN, store_pdf)[:, columns]
        scores = []
        for test_mask in (store_pdf.fold == fold for fold in range(5)):
            residuals = (
                store_pdf.seconds
                - design_matrix
                @ np.linalg.lstsq(
                    design_matrix[~test_mask], store_pdf.seconds[~test_mask]
                )[0]
            )
            scores.append(
                1
                - (residuals[test_mask] ** 2).mean()
                / store_pdf.seconds[test_mask].var(ddof=0)
            )
        return np.mean(scores)

    factors_df = materialize(
        linear.compute_qr_factors(orders, PLAIN_DESIGN, "seconds", "id", by=["fold"]),
        "factors",
    )
    lasso_r2 = (
        linear.cross_validate_lasso(factors_df, [0.0, 1e9])
        .toPandas()
        .set_index(["store_key", "alpha"])
        .mean_r2
    )
    np.testing.assert_allclose(
        [lasso_r2[2, 0.0], lasso_r2[2, 1e9]], [mean_r2([0, 1, 2, 3]), mean_r2([0])]
    )
    assert np.isnan(lasso_r2[3, 0.0])

    reduced_models = collect_by_store(linear.fit_backward_elimination(factors_df))
    r2_by_size = [mean_r2(columns) for columns in ([0, 2], [0, 2, 1], [0, 2, 1, 3])]
    np.testing.assert_array_equal(reduced_models.ranks[2], [0, 2, 1, 3, 4, np.nan])
    assert (reduced_models.n_selected[2], reduced_models.mean_r2[2]) == (
        np.argmax(r2_by_size) + 1,
        pytest.approx(max(r2_by_size)),
    )


@pytest.mark.parametrize("block_rows", [50_000, 1000])
def test_classifiers_converge_to_optimum(
    orders: DataFrame, planted: pd.DataFrame, block_rows: int
) -> None:
    logistic_models = collect_by_store(
        fit_classifier(
            orders, PER_CLASS_DESIGN, "long", "id", logistic_objective(), block_rows
        )
    )
    svm_models = collect_by_store(
        fit_classifier(
            orders,
            PER_CLASS_DESIGN,
            "long",
            "id",
            sparse_svm_objective(0.01),
            block_rows,
        )
    )
    for store_key in (1, 2):
        store_pdf = planted[planted.store_key == store_key]
        design_matrix = build_design_matrix(PER_CLASS_DESIGN, store_pdf)
        labels = store_pdf.long.to_numpy()
        assert (
            abs(
                logistic_duality_gap(
                    design_matrix, labels, logistic_models.weights[store_key]
                )
            )
            < 0.01
        )
        assert (
            abs(
                sparse_svm_duality_gap(
                    design_matrix, labels, svm_models.weights[store_key], 0.01
                )
            )
            < 0.01
        )
    assert (logistic_models.only_label[3], logistic_models.weights[3]) == (
        planted.long[0],
        None,
    )


@pytest.mark.parametrize(
    "ensemble",
    [Boosting(4, 20, trees=40), Forest(5, 20, trees=8)],
    ids=["boosting", "forest"],
)
def test_trees_generalize_are_deterministic_and_round_trip(
    spark: SparkSession, orders: DataFrame, ensemble: Boosting | Forest, tmp_path: Path
) -> None:
    train_df = orders.where("fold > 0")
    test_df = orders.where("fold = 0")
    model = fit_trees(train_df, TASK, ensemble, seed=0, keys=CHAIN_KEYS)
    assert rmse(model.predict(test_df)) < 1.7 * NOISE_SECONDS
    importances = to_sorted_tuples(
        model.importances(), "place", "feature", "importance"
    )
    assert [feature for _, feature, _ in importances[:2]] == ["items", "cooks"]
    assert sum(importance for *_, importance in importances) == pytest.approx(1)

    model.save(spark, str(tmp_path))
    refitted_model = fit_trees(
        train_df.repartition(3), TASK, ensemble, seed=0, keys=CHAIN_KEYS
    )
    for other_model in (TreeModels.load(spark, str(tmp_path)), refitted_model):
        assert_rows_equal(
            other_model.predict(test_df), model.predict(test_df), tolerance=0
        )
    with pytest.raises(ValueError, match="cooks"):
        model.bound_to(
            Inputs({"items": "items", "noise": "noise", "constant": "constant"})
        )


def test_unconverged_classifier_raises_error_naming_the_store(
    orders: DataFrame, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(classifiers, "MAX_PASSES", 2)
    for block_rows, error_type in [(50_000, PythonException), (1000, ConvergenceError)]:
        with pytest.raises(error_type, match="store 1 had not converged"):
            fit_classifier(
                orders.where("store_key = 1"),
                PER_CLASS_DESIGN,
                "long",
                "id",
                logistic_objective(),
                block_rows,
            )


@pytest.mark.parametrize(
    "ensemble",
    [Boosting(5, 30, trees=6), Forest(5, 30, trees=20)],
    ids=["boosting", "forest"],
)
def test_trees_respect_max_depth_and_min_distinct_rows_per_leaf(
    orders: DataFrame, ensemble: Boosting | Forest
) -> None:
    train_df = orders.where("id < 700")
    nodes = (
        fit_trees(train_df, TASK, ensemble, seed=0, keys=CHAIN_KEYS)
        .nodes.where("tree > 0")
        .toPandas()
    )
    assert nodes.tree.nunique() == ensemble.trees
    assert 4 <= int(nodes.node.max()).bit_length() - 1 <= 5
    leaves = nodes[nodes.input.isna()]
    assert 30 <= leaves.n_rows.min() < 60
    assert (leaves.groupby("tree").n_rows.sum() <= 700).all()


def test_each_boosting_round_reduces_residuals_by_ten_percent(
    spark: SparkSession,
) -> None:
    """Targets are 45 and 55 seconds above and below their mean, and a depth-2 tree separates all four values."""
    df = spark.range(8).selectExpr(
        "id", "id % 2 AS a", "id div 4 AS b", "100D * (id % 2) + 10 * (id div 4) AS y"
    )
    model = fit_trees(
        df,
        PredictionTask(Inputs({"a": "a", "b": "b"}), "y", "id"),
        Boosting(2, 1, trees=3),
        0,
        CHAIN_KEYS,
    )
    abs_errors_df = model.predict(df).selectExpr("abs(y - predicted_seconds)")
    assert to_sorted_tuples(abs_errors_df) == [
        (pytest.approx(initial_error * 0.9**3),)
        for initial_error in [45] * 4 + [55] * 4
    ]


def test_ensembles_use_default_tree_count_unless_capped(
    caplog: pytest.LogCaptureFixture,
) -> None:
    assert [
        limit_trees(ensemble_cls(5, 30), DEFAULT_SETTINGS.max_trees).trees
        for ensemble_cls in (Boosting, Forest)
    ] == [2000, 1500]
    assert limit_trees(Boosting(5, 30), 20).trees == 20
    assert caplog.messages == ["Growing only 20 of 2000 trees, as max_trees asks"]


def test_shared_fits_across_leaf_sizes_match_separate_fits(orders: DataFrame) -> None:
    leaf_sizes = [1, 2, 900]
    predictions_df = predict_across_folds(
        orders, TASK, Boosting(2, 1, trees=3), leaf_sizes, 5, seed=0
    ).where("fold = 4")
    for min_leaf in leaf_sizes:
        separate_model = fit_trees(
            orders.where("fold <> 4"), TASK, Boosting(2, min_leaf, trees=3), seed=0
        )
        expected_df = separate_model.predict(orders.where("fold = 4")).select(
            "seconds", "predicted_seconds"
        )
        assert_rows_equal(
            predictions_df.where(f"min_leaf = {min_leaf}").select(*expected_df.columns),
            expected_df,
            tolerance=0,
        )


def test_multi_block_network_fits_nonlinear_target_is_deterministic_and_round_trips(
    spark: SparkSession, orders: DataFrame, tmp_path: Path
) -> None:
    nonlinear_df = orders.withColumn(
        "seconds", orders.seconds + (orders["items"] - 40) ** 2 / 4
    )
    train_df = nonlinear_df.where("fold > 0")
    test_df = nonlinear_df.where("fold = 0")
    config = NetworkConfig(30, alpha=0.001)
    schedule = TrainingSchedule(passes=6, block_rows=1000, batch_rows=20)
    model = network.fit_network(train_df, TASK, config, 0, schedule)
    assert rmse(model.predict(test_df)) < 1.3 * NOISE_SECONDS

    model.save(spark, str(tmp_path / "network"))
    assert Network.load(spark, str(tmp_path / "network")) == model
    assert (
        network.fit_network(train_df.repartition(3), TASK, config, 0, schedule) == model
    )


def test_network_trains_until_convergence_or_raises(orders: DataFrame) -> None:
    config = NetworkConfig(10, alpha=0.001)
    slow_schedule = TrainingSchedule(passes=1, learning_rate=0.004)
    assert (
        rmse(
            network.fit_network(orders, TASK, config, 0, slow_schedule).predict(orders)
        )
        < 1.3 * NOISE_SECONDS
    )
    with pytest.raises(ConvergenceError, match="after 2 passes.*hidden_units=10"):
        network.fit_network(
            orders, TASK, config, 0, replace(slow_schedule, max_passes=2)
        )


def test_out_of_fold_predictions_have_no_target_leakage(orders: DataFrame) -> None:
    perturbed_df = orders.withColumn(
        "seconds", orders.seconds + 10_000 * (orders.fold == 2).cast("int")
    )
    configs = [NetworkConfig(5, 0.5), NetworkConfig(8, 0.9)]
    schedule = TrainingSchedule(passes=2)
    baseline_predictions, perturbed_predictions = (
        to_sorted_tuples(
            network.predict_out_of_fold(df, TASK, configs, 5, 0, schedule).where(
                "fold = 2"
            ),
            "predicted_seconds",
        )
        for df in (orders, perturbed_df)
    )
    assert baseline_predictions == perturbed_predictions


def test_hyperparameters_are_ranked_by_mean_r2_with_ties_broken_by_smallest_value(
    spark: SparkSession,
) -> None:
    error_by_leaf_size = {10: 2.0, 20: 1.0, 30: 1.0}
    rows = [
        (leaf_size, fold, seconds, seconds + error)
        for leaf_size, error in error_by_leaf_size.items()
        for fold, seconds in [(0, 0.0), (0, 4.0), (1, 5.0), (1, 5.0)]
    ]
    predictions_df = spark.createDataFrame(
        rows, "leaf int, fold int, seconds double, predicted_seconds double"
    )
    ranked_df = metrics.rank_hyperparameters(predictions_df, ["leaf"], "seconds")
    assert to_sorted_tuples(ranked_df, "leaf", "fold", "r2", "mean_r2", "is_best") == [
        (10, 0, 0.0, 0.0, False),
        (10, 1, None, 0.0, False),
        (20, 0, 0.75, 0.75, True),
        (20, 1, None, 0.75, True),
        (30, 0, 0.75, 0.75, False),
        (30, 1, None, 0.75, False),
    ]
