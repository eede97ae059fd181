"""Imputation with a custom aggregate matches a row-by-row reference implementation."""

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_frames_equal, assert_rows_equal, get_final_plan
from ticketrail.cli import main
from ticketrail.operators.aggregate_fills import Aggregate, fill_by_group
from ticketrail.operators.imputation import FillStep, apply_fills, plan_fills
from ticketrail.sources.scratch import materialize

FILL_STEPS = [
    FillStep(("day", "hour"), 3, 0.6, among={"holiday": 0}),
    FillStep(("hour",), 8, 0.7),
    FillStep((), 20, 0.8),
]


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(4), 900
    cardinalities = {
        "product": 12,
        "day": 3,
        "hour": 4,
        "holiday": 2,
        "guests": 5,
        "seconds": 9,
    }
    pdf = pd.DataFrame(
        {
            name: rng.integers(0, cardinality, num_rows)
            for name, cardinality in cardinalities.items()
        }
    ).astype("Int64")
    pdf.loc[rng.random(num_rows) < pdf["product"] / 16, "seconds"] = None
    pdf.loc[::50, "hour"] = None
    return pdf.reset_index(names="id")


@pytest.fixture(scope="module")
def items(spark: SparkSession, planted: pd.DataFrame) -> DataFrame:
    return materialize(spark.createDataFrame(planted).coalesce(2), "items")


def reference_impute(
    pdf: pd.DataFrame, agg_func: Callable[[pd.DataFrame], float]
) -> pd.DataFrame:
    pdf = pdf.astype(float).assign(fill_step=np.where(pdf.seconds.notna(), 0, np.nan))
    for step_number, step in enumerate(FILL_STEPS, start=1):
        eligible = pdf.dropna(subset="hour").query(
            "holiday == 0" if step.among else "id >= 0"
        )
        keys = ["product", *step.by]
        for index, missing_row in eligible[eligible.seconds.isna()].iterrows():
            group = eligible[(eligible[keys] == missing_row[keys]).all(axis=1)]
            non_null = group.dropna(subset="seconds")
            if (
                len(non_null) >= step.min_known
                and len(non_null) / len(group) >= step.min_share
            ):
                if not np.isnan(value := agg_func(non_null)):
                    pdf.loc[index, ["seconds", "fill_step"]] = value, step_number
    return pdf


@pytest.mark.parametrize(
    ("measure", "by_hand"),
    [
        (
            lambda seconds: F.sum(seconds * (F.col("guests") + 1))
            / F.sum(F.col("guests") + 1),
            lambda non_null: np.average(non_null.seconds, weights=non_null.guests + 1),
        ),
        (
            "max_by(seconds, id) FILTER (WHERE guests = 4) + count(*)",
            lambda non_null: [np.nan, *non_null.seconds[non_null.guests == 4]][-1]
            + len(non_null),
        ),
    ],
    ids=["a weighted mean as a function", "SQL that is sometimes null"],
)
def test_fill_by_group_matches_row_by_row_reference(
    planted: pd.DataFrame,
    items: DataFrame,
    measure: Aggregate,
    by_hand: Callable[[pd.DataFrame], float],
) -> None:
    filled_df = fill_by_group(items, "seconds", ["product"], FILL_STEPS, measure)
    expected = reference_impute(planted, by_hand)
    assert set(expected.fill_step.fillna(-1)) == {-1, 0, 1, 2, 3}
    assert_frames_equal(
        filled_df.select("id", "seconds", "fill_step").toPandas(), expected
    )
    assert "Python" not in get_final_plan(filled_df)


def test_custom_median_matches_builtin_median(items: DataFrame) -> None:
    expected_df = apply_fills(
        items,
        "seconds",
        materialize(plan_fills(items, "seconds", ["product"], FILL_STEPS), "fills"),
    )
    assert_rows_equal(
        fill_by_group(items, "seconds", ["product"], FILL_STEPS, F.median), expected_df
    )


def test_job_imputes_custom_column_with_custom_group_keys(
    spark: SparkSession, small: str, tmp_path: Path
) -> None:
    job_options = {
        "column": "table_minutes",
        "measure": "max(table_minutes)",
        "keys": ["store_key"],
        "steps": [{"by": ["party_size"], "min_known": 100, "min_share": 0}],
        "otherwise": "NULL",
    }
    cli_args = [
        f"--set={name}={json.dumps(value)}" for name, value in job_options.items()
    ]
    main(["run", "caller_aggregate_fill", small, "--output", str(tmp_path), *cli_args])
    filled = pd.read_parquet(tmp_path / "results" / "caller_aggregate_fill")
    assert set(filled.fill_step.fillna(-1)) == {-1, 0, 1}
    for _, group in filled.groupby(["store_key", "party_size"]):
        observed = group.table_minutes[group.fill_step == 0]
        imputed = group.table_minutes[group.fill_step != 0]
        assert (
            (imputed == observed.max()).all()
            if len(observed) >= 100
            else imputed.isna().all()
        )


def test_empty_input_returns_empty_result(items: DataFrame) -> None:
    assert fill_by_group(
        items.limit(0), "seconds", ["product"], FILL_STEPS, F.mode
    ).isEmpty()
