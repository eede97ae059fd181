"""Model evaluation metrics. Regression metrics read `predicted_seconds`; classification metrics read `flagged`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.keys import STORE_KEYS
from ticketrail.operators.grouping import aggregate_by_key, unpivot_measures, named
from ticketrail.operators.selection import continuous_quantiles
from ticketrail.sources.scratch import materialize


def compute_regression_metrics(
    predictions_df: DataFrame, keys: Sequence[str], target_col: str
) -> DataFrame:
    """Compute the target's mean, standard deviation and total sum of squares, plus SSE, RMSE and R squared, per key.

    R squared is null when the target is constant.
    """
    stats_df = aggregate_by_key(
        predictions_df,
        keys,
        n_rows="count(*)",
        mean_seconds=f"avg({target_col})",
        variance=f"if(min({target_col}) = max({target_col}), 0, var_pop({target_col}))",
        squared_error=f"sum(pow({target_col} - predicted_seconds, 2))",
    )
    return stats_df.selectExpr(
        *keys,
        "n_rows",
        "mean_seconds",
        "sqrt(variance) AS sd_seconds",
        "variance * n_rows AS total_squares",
        "squared_error",
        "sqrt(squared_error / n_rows) AS rmse",
        "1 - try_divide(squared_error, variance * n_rows) AS r2",
    )


def rank_hyperparameters(
    predictions_df: DataFrame, param_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Return metrics per hyperparameter combination and `fold`, with the combination's `mean_r2` and `is_best` flag.

    Ties go to the lowest hyperparameter values. There is one row per grid point and fold, so the windows are small.
    """
    fold_metrics_df = compute_regression_metrics(
        predictions_df, [*param_cols, "fold"], target_col
    )
    scores_df = fold_metrics_df.withColumn(
        "mean_r2", F.avg("r2").over(_fold_order_window(param_cols))
    )
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("mean_r2"), *param_cols))
    return scores_df.withColumn("is_best", rank == 1).select(
        *param_cols,
        "fold",
        "n_rows",
        "total_squares",
        "squared_error",
        "r2",
        "mean_r2",
        "is_best",
    )


def _fold_order_window(param_cols: Sequence[str]) -> Window:
    window = Window.partitionBy(*param_cols).orderBy("fold")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def compute_confusion_metrics(
    predictions_df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the confusion matrix, accuracy and per-class recall for each key. Recall is null for an absent class."""
    return aggregate_by_key(
        predictions_df,
        keys,
        n_orders="count(*)",
        true_positives=f"count_if({label_col} = 1 AND flagged = 1)",
        false_negatives=f"count_if({label_col} = 1 AND flagged = 0)",
        false_positives=f"count_if({label_col} = 0 AND flagged = 1)",
        true_negatives=f"count_if({label_col} = 0 AND flagged = 0)",
    ).selectExpr(
        "*",
        "(true_positives + true_negatives) / n_orders AS accuracy",
        "try_divide(true_positives, true_positives + false_negatives) AS recall_long",
        "try_divide(true_negatives, true_negatives + false_positives) AS recall_normal",
    )


def predicted_vs_actual(
    predictions_df: DataFrame, dimensions: Mapping[str, str], target_col: str
) -> DataFrame:
    """Compute the mean and 90th percentile of actual and predicted values per store, dimension and value `x`."""
    keys = [*STORE_KEYS, "dimension", "x"]
    materialized_df = materialize(
        predictions_df.select(
            *STORE_KEYS, target_col, "predicted_seconds", *named(dimensions)
        ),
        "predictions",
    )
    unpivoted_df = unpivot_measures(
        materialized_df, "dimension", "x", {name: name for name in dimensions}, "BIGINT"
    )
    means_df = aggregate_by_key(
        unpivoted_df,
        keys,
        n_rows="count(*)",
        actual_mean=f"avg({target_col})",
        predicted_mean="avg(predicted_seconds)",
    )
    p90_df = continuous_quantiles(
        unpivoted_df,
        keys,
        {"actual_p90": target_col, "predicted_p90": "predicted_seconds"},
        0.9,
    )
    metric_cols = [
        "n_rows",
        "actual_mean",
        "actual_p90",
        "predicted_mean",
        "predicted_p90",
    ]
    return means_df.join(p90_df, keys).select(*keys, *metric_cols)
