"""Test exact quantiles, histograms and rank selection against NumPy and pandas."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from ticketrail.operators import selection
from ticketrail.operators.quantiles import describe_by_key, quantile_of_each
from ticketrail.operators.weighted import SortedGroups


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Generate skewed groups of one to thousands of rows, with duplicates, negative values and nulls."""
    rng, n_rows = np.random.default_rng(7), 5000
    nullable_ints = np.where(
        rng.random(n_rows) < 0.1, np.nan, rng.integers(-20, 60, n_rows)
    )
    return pd.DataFrame(
        {
            "key": rng.zipf(1.6, n_rows) % 300,
            "whole": nullable_ints,
            "real": rng.normal(0, 500, n_rows),
        }
    )


def test_summary_statistics_match_pandas(
    spark: SparkSession, values: pd.DataFrame
) -> None:
    groups = values.groupby("key").whole
    expected = [
        groups.size(),
        groups.count(),
        groups.mean(),
        groups.std(ddof=0),
        groups.min(),
        groups.max(),
    ]
    expected += [groups.quantile(quantile) for quantile in (0.005, 0.5, 0.9)]
    summary_df = describe_by_key(
        spark.createDataFrame(values),
        ["key"],
        "whole",
        {"low": 0.005, "median": 0.5, "high": 0.9},
    )
    np.testing.assert_allclose(
        summary_df.toPandas().set_index("key").sort_index(),
        np.column_stack(expected),
        atol=1e-9,
    )


@pytest.mark.parametrize("operator", [quantile_of_each, selection.continuous_quantiles])
def test_multi_column_quantiles_match_pandas(
    spark: SparkSession, values: pd.DataFrame, operator: Callable
) -> None:
    actual = operator(
        spark.createDataFrame(values), ["key"], {"a": "whole", "b": "real"}, 0.9
    ).toPandas()
    np.testing.assert_allclose(
        actual.sort_values("key")[["a", "b"]],
        values.groupby("key").quantile(0.9),
        atol=1e-9,
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-9, 9), st.integers(1, 5)), min_size=1
    ),
    st.floats(0, 1),
)
def test_weighted_statistics_match_repeated_values(
    entries: list[tuple[int, int, int]], quantile: float
) -> None:
    labels, numbers, weights = np.array(entries).T
    unique_labels, groups = SortedGroups.from_labels(
        labels, numbers.astype(float), weights
    )
    expanded_groups = [
        np.repeat(numbers[labels == label], weights[labels == label])
        for label in unique_labels
    ]
    np.testing.assert_allclose(
        groups.quantile(quantile),
        [np.quantile(group, quantile) for group in expanded_groups],
        atol=1e-9,
    )
    np.testing.assert_allclose(
        groups.deviation(), [group.std() for group in expanded_groups], atol=1e-9
    )


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(
    spark: SparkSession,
) -> None:
    df = spark.range(30_000)
    sample = to_sorted_tuples(selection.sample_exactly(df, "id", 3000, seed=1))
    assert len(set(sample)) == len(sample) == 3000
    assert np.abs(np.bincount(np.ravel(sample) // 3000) - 300).max() < 5 * np.sqrt(300)
    assert (
        to_sorted_tuples(
            selection.sample_exactly(
                df.repartition(5).orderBy(F.desc("id")), "id", 3000, seed=1
            )
        )
        == sample
    )
    assert to_sorted_tuples(selection.sample_exactly(df, "id", 3000, seed=2)) != sample


def test_folds_are_contiguous_with_larger_folds_first(spark: SparkSession) -> None:
    group_sizes = [1, 3, 5, 7, 64]
    df = spark.createDataFrame(
        [(size, position) for size in group_sizes for position in range(-1, size)],
        "key int, place int",
    )
    folds_df = selection.assign_consecutive_folds(
        df, ["key"], F.col("place"), F.expr("place div 6"), 5, among="place >= 0"
    )
    expected = []
    for size in group_sizes:
        splits = np.array_split(np.arange(size), 5)
        expected += [
            (size, -1, None),
            *[
                (size, position, fold)
                for fold, split in enumerate(splits)
                for position in split
            ],
        ]
    assert to_sorted_tuples(folds_df) == expected
