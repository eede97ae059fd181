"""Mean labor is computed without exploding the labor map into one row per variable."""

from pyspark.sql import SparkSession

from tests.support import assert_rows_equal, get_final_plan
from ticketrail.plans.features import compute_labor_statistics, compute_mean_labor


def test_means_by_position_match_means_by_name(spark: SparkSession) -> None:
    labor_maps_expr = "array(map('FRY', id % 4 / 3D, 'WOK', id % 5 - 1D), map('GRILL', id % 7 / 2D), map())"
    df = spark.range(300).selectExpr(
        "id % 3 AS store_key",
        "id % 2 AS day",
        f"{labor_maps_expr}[int(id % 3)] AS labor",
    )
    keys = ["store_key", "day"]
    actual_df = compute_mean_labor(df, keys)
    expected_df = compute_labor_statistics(df, keys, labor="mean")
    assert "Generate" not in get_final_plan(actual_df)
    assert_rows_equal(
        *[
            means_df.selectExpr(*keys, "explode_outer(labor)")
            for means_df in (actual_df, expected_df)
        ]
    )
