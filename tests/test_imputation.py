"""Cascading imputation over value counts matches a row-level reference that applies each step in turn."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import Configure, to_sorted_tuples
from ticketrail.operators.imputation import (
    STATISTICS,
    FillStep,
    apply_fills,
    plan_fills,
)
from ticketrail.plans.cleaning import (
    TABLE_FILL_STEPS,
    TICKET_FILL_STEPS,
    ValidityLimits,
    with_valid_durations,
)
from ticketrail.sources.scratch import materialize


def run_imputation(df: DataFrame, steps: Sequence[FillStep]) -> DataFrame:
    return apply_fills(
        df,
        "seconds",
        materialize(plan_fills(df, "seconds", ["product"], steps), "fills"),
    )


def reference_impute(pdf: pd.DataFrame, steps: Sequence[FillStep]) -> pd.DataFrame:
    pdf = pdf.assign(fill_step=np.where(pdf.seconds.isna(), np.nan, 0))
    for step_number, step in enumerate(steps, start=1):
        eligible = pdf[(pdf[list(step.among)] == list(step.among.values())).all(axis=1)]
        groups = eligible.groupby(["product", *step.by]).seconds
        non_null_count = groups.transform("count")
        group_size = groups.transform("size")
        fill_index = eligible.index[
            eligible.seconds.isna()
            & (non_null_count >= step.min_known)
            & (non_null_count / group_size >= step.min_share)
        ]
        pdf.loc[fill_index, "seconds"] = groups.transform(step.statistic)[fill_index]
        pdf.loc[fill_index, "fill_step"] = step_number
    return pdf


@pytest.mark.parametrize(
    "steps", [TICKET_FILL_STEPS, TABLE_FILL_STEPS], ids=["tickets", "tables"]
)
def test_imputation_matches_row_by_row_reference(
    spark: SparkSession, configure: Configure, steps: Sequence[FillStep]
) -> None:
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng, num_rows = np.random.default_rng(5), 12_000
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            "product": rng.zipf(1.4, num_rows) % 40,
            "holiday": (rng.random(num_rows) < 0.15).astype(int),
            "day_of_week": rng.choice([0, 4, 5], num_rows),
            "half_hour": rng.choice([12.0, 12.5, 18.0, 18.5, 24.5], num_rows),
        }
    )
    pdf = pdf.assign(
        is_weekday=(pdf.day_of_week < 5).astype(int),
        clock_hour=pdf.half_hour.astype(int),
    )
    pdf["seconds"] = np.where(
        rng.random(num_rows) < 0.33, np.nan, rng.integers(91, 500, num_rows)
    )

    expected = reference_impute(pdf, steps)
    actual = (
        run_imputation(spark.createDataFrame(pdf), steps).toPandas().sort_values("id")
    )

    assert expected.fill_step.nunique() >= 10
    np.testing.assert_array_equal(
        actual[["seconds", "fill_step"]], expected[["seconds", "fill_step"]]
    )


@pytest.mark.parametrize(
    ("step", "missing", "expected"),
    [
        (FillStep((), 3, 0.5), 3, 200.0),
        (FillStep((), 3, 0.5), 4, None),
        (FillStep((), 4, 0.0), 1, None),
        (FillStep((), 3, 0.0, statistic="mean"), 4, 300.0),
    ],
)
def test_group_requires_minimum_non_null_count_and_share(
    spark: SparkSession, step: FillStep, missing: int, expected: float | None
) -> None:
    rows = [
        ("stew", 100.0),
        ("stew", 200.0),
        ("stew", 600.0),
        *[("stew", None)] * missing,
        (None, 5.0),
        (None, None),
    ]
    filled_df = run_imputation(
        spark.createDataFrame(rows, "product string, seconds double"), [step]
    )
    originally_null_df = filled_df.where("fill_step IS DISTINCT FROM 0")
    assert to_sorted_tuples(originally_null_df, "product", "seconds") == [
        (None, None),
        *[("stew", expected)] * missing,
    ]


def test_every_statistic_includes_values_imputed_by_earlier_steps(
    spark: SparkSession,
) -> None:
    rng, num_rows = np.random.default_rng(6), 400
    pdf = pd.DataFrame(
        {"id": range(num_rows), "product": rng.integers(3, size=num_rows)}
    )
    pdf["hour"] = rng.zipf(1.3, num_rows) % 30
    pdf["seconds"] = np.where(
        rng.random(num_rows) < 0.4, np.nan, rng.integers(1, 9, num_rows)
    )
    steps = [FillStep(("hour",), 3, 0.5, within=("hour",)), FillStep((), 2, 0.1)]
    statistic_by_column = {f"by_{statistic}": statistic for statistic in STATISTICS}
    fills = plan_fills(
        spark.createDataFrame(pdf),
        "seconds",
        ["product"],
        steps,
        "id",
        statistic_by_column,
    ).toPandas()
    imputed = pdf[pdf.seconds.isna()].merge(fills, how="left")
    assert set(imputed.fill_step) == {1, 2}
    for column, statistic in statistic_by_column.items():
        expected = reference_impute(
            pdf, [replace(step, statistic=statistic) for step in steps]
        )
        np.testing.assert_allclose(
            imputed[column], expected.seconds[imputed.id], atol=1e-12
        )


def test_unknown_statistic_raises() -> None:
    with pytest.raises(
        ValueError, match="Cannot fill with 'mode'. Choose from median, mean"
    ):
        FillStep((), 1, 0.5, statistic="mode")


def test_validity_limits(spark: SparkSession) -> None:
    rows = [
        (90, 100, 29),
        (91, 100, 30),
        (119, 400, 300),
        (120, 400, 301),
        (200, 0, None),
        (201, None, 60),
    ]
    df = spark.createDataFrame(
        rows, "ticket_time long, sent_time int, table_open_minutes int"
    )
    assert to_sorted_tuples(
        with_valid_durations(df, ValidityLimits()),
        "ticket_time",
        "ticket_seconds",
        "table_minutes",
    ) == [
        (90, None, None),
        (91, 91, 30),
        (119, None, 300),
        (120, 120, None),
        (200, 200, None),
        (201, 201, 60),
    ]
