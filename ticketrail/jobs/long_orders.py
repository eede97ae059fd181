"""Jobs that predict which orders are likely to take unusually long."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.flows.modeling import ORDER_DESIGN, Modeling
from ticketrail.keys import STORE_KEYS
from ticketrail.models.classifiers import (
    fit_classifier,
    probability,
    sparse_svm_objective,
)
from ticketrail.models.metrics import compute_confusion_metrics
from ticketrail.operators.grouping import top_n_per_key
from ticketrail.plans.features import IN_TIME_FILTER
from ticketrail.plans.orders import LONG_ORDER_MINUTES, build_long_order_flag
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.outputs import Outputs

# Long orders are rare and costly, so even a low probability is worth flagging.
FLAG_THRESHOLD = 0.005

_SPLIT_KEYS = [*STORE_KEYS, "split"]


def long_order_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    minutes: int = LONG_ORDER_MINUTES,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Predict each order's probability of exceeding `minutes` with a per-store logistic regression.

    Flags orders at or above `threshold`, and writes the accuracy and per-class recall for each store and split.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    predictions_df = _classify_orders(
        Modeling.open(spark, data_dir, settings), minutes, threshold
    )
    outputs.write_csv(
        "long_order_metrics",
        compute_confusion_metrics(predictions_df, _SPLIT_KEYS, "long_order"),
        _SPLIT_KEYS,
    )
    return predictions_df.select(
        "order_id", *_SPLIT_KEYS, "long_order", "probability", "flagged"
    )


def long_order_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    minutes: int = LONG_ORDER_MINUTES,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Report the classifier's accuracy and its recall for long and normal orders, per store and split."""
    return compute_confusion_metrics(
        _classify_orders(Modeling.open(spark, data_dir, settings), minutes, threshold),
        _SPLIT_KEYS,
        "long_order",
    )


def riskiest_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    minutes: int = LONG_ORDER_MINUTES,
    per_store: int = 100,
) -> DataFrame:
    """Return each store's top orders by long-order probability, with their concurrent load."""
    predictions_df = _classify_orders(
        Modeling.open(spark, data_dir, settings), minutes, FLAG_THRESHOLD
    )
    riskiest_df = top_n_per_key(
        predictions_df, STORE_KEYS, [F.desc("probability"), "order_id"], per_store
    )
    return riskiest_df.select(
        *STORE_KEYS,
        "place",
        "order_id",
        "probability",
        "on_site_orders",
        "on_site_items",
        "long_order"
    )


def long_order_feature_selection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    minutes: int = LONG_ORDER_MINUTES,
    cost: float = 0.01,
) -> DataFrame:
    """Select the features that separate long from normal orders, using a sparse SVM per store.

    `cost` is the misclassification penalty; lower values select fewer features.
    """
    flow = Modeling.open(spark, data_dir, settings)
    labeled_df = flow.order_rows.filter(IN_TIME_FILTER).withColumn(
        "long_order", build_long_order_flag(minutes)
    )
    models_df = fit_classifier(
        labeled_df,
        flow.order_design,
        "long_order",
        "order_id",
        sparse_svm_objective(cost),
    )
    terms_df = flow.order_design.by_term(
        models_df.filter("only_label IS NULL"), flow.order_rows
    )
    selected_expr = "position > 0 AND weight <> 0 AS selected"
    return terms_df.selectExpr(
        *STORE_KEYS, "term", "n_rows AS n_orders", "weight", selected_expr
    )


def _classify_orders(flow: Modeling, minutes: int, threshold: float) -> DataFrame:
    labeled_df = flow.split_rows.withColumn(
        "long_order", build_long_order_flag(minutes)
    )
    return (
        ORDER_DESIGN.score(labeled_df, flow.long_order_models(minutes), "log_odds")
        .withColumn("probability", probability("log_odds"))
        .withColumn("flagged", (F.col("probability") >= threshold).cast("int"))
    )
