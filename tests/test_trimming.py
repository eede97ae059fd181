"""Tests that outlier trimming on value counts matches iterative row-level trimming."""

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from tests.support import to_sorted_tuples
from ticketrail.operators.trimming import trim_outliers


def outliers_of(values: pd.Series, tail_min_rows: int) -> pd.Series:
    mean, stddev = values.mean(), values.std(ddof=0)
    lower_bounds = [mean - 2.58 * stddev, values.quantile(0.005)]
    if len(values) >= tail_min_rows:
        tail_cutoffs = [(values.quantile(0.025), 1.96), (values.quantile(0.05), 1.65)]
        lower_bounds += [
            cutoff
            for cutoff, z_score in tail_cutoffs
            if cutoff < mean - z_score * stddev - 1e-6
        ]
    return (values < max(lower_bounds) - 1e-6) | (
        values > min(mean + 2.58 * stddev, values.quantile(0.995)) + 1e-6
    )


def test_trim_outliers_matches_row_level_reference(spark: SparkSession) -> None:
    rng, n_rows = np.random.default_rng(6), 9000
    store_keys = rng.choice([1, 2, 3], n_rows)
    menu_sizes = np.choose(store_keys - 1, [2, 20, 900])
    pdf = pd.DataFrame(
        {
            "id": range(n_rows),
            "store": store_keys,
            "dish": rng.zipf(1.5, n_rows) % menu_sizes,
        }
    )
    pdf["seconds"] = (400 + 40 * rng.standard_t(3, n_rows)).round()

    expected = pd.Series(np.nan, pdf.index)
    for _, store_pdf in pdf.groupby("store"):
        remaining_pdf = store_pdf
        for pass_number in range(1, 12):
            if 10 * len(remaining_pdf) > 7 * len(store_pdf):
                is_outlier = (
                    remaining_pdf.groupby("dish")
                    .seconds.transform(outliers_of, 150)
                    .astype(bool)
                )
                expected[remaining_pdf.index[is_outlier]] = pass_number
                remaining_pdf = remaining_pdf[~is_outlier]

    result = trim_outliers(
        spark.createDataFrame(pdf), "seconds", ["store"], ["dish"], "150"
    )

    np.testing.assert_array_equal(
        result.rows.toPandas().sort_values("id").removed_in_pass, expected
    )
    assert result.passes.toPandas().rows_removed.sum() == expected.count()


def test_removes_two_value_groups_and_keeps_constant_groups(
    spark: SparkSession,
) -> None:
    rows = [
        (1, "pair", 100.0),
        (1, "pair", 200.0),
        (2, "one", 7.0),
        *[(2, "equal", 0.1)] * 3,
    ]
    df = spark.createDataFrame(rows, "store int, dish string, seconds double")
    trimmed_df = trim_outliers(df, "seconds", ["store"], ["dish"]).rows
    assert set(to_sorted_tuples(trimmed_df, "dish", "removed_in_pass")) == {
        ("pair", 1),
        ("one", None),
        ("equal", None),
    }
