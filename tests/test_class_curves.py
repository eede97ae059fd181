"""Time class curves shuffle the per-order, per-measure rows only once."""

from pyspark.sql import SparkSession

from tests.support import get_final_plan, to_sorted_tuples
from ticketrail.plans.order_curves import (
    CLASS_CURVE_SUPPORT_THRESHOLDS,
    aggregate_by_time_class,
)


def test_aggregate_by_time_class_shuffles_measures_once(spark: SparkSession) -> None:
    load_exprs = [f"id % 2 AS {name}" for name in CLASS_CURVE_SUPPORT_THRESHOLDS]
    key_exprs = "id div 3000 AS store_key", "id % 2 AS time_class"
    curves_df = aggregate_by_time_class(
        spark.range(3000).selectExpr(
            *key_exprs, *load_exprs, "pow(id % 3 * 3, 2) AS order_minutes"
        )
    )
    assert (
        len(
            [
                line
                for line in get_final_plan(curves_df).splitlines()
                if "Exchange" in line and "measure" in line
            ]
        )
        == 1
    )
    assert to_sorted_tuples(
        curves_df, "n_orders", "mean_minutes", "median_minutes"
    ) == [(1500, 15, 9)] * 2 * len(load_exprs)
