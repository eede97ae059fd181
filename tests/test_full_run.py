"""Tests for the resumable end-to-end analysis job and the CLI."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from tests.support import read_report_csv, to_sorted_tuples
from ticketrail import cli
from ticketrail.cli import all_jobs, main
from ticketrail.plans.features import ModelPeriods
from ticketrail.plans.labor import StaffingFilter
from ticketrail.plans.orders import OrderCaps
from ticketrail.settings import Settings

FAST_SETTINGS = Settings(max_trees=4)


@pytest.mark.usefixtures("spark")
def test_cli_parses_json_options_into_settings_and_staffing_filter(
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    captured_args = []

    def stub_job(
        spark: SparkSession,
        _: str,
        settings: Settings = FAST_SETTINGS,
        staffing: StaffingFilter = StaffingFilter(),
    ) -> DataFrame:
        captured_args.extend([settings, staffing])
        return spark.range(0)

    monkeypatch.setattr(cli, "all_jobs", lambda: {"probe": stub_job})
    options = [
        "--caps",
        '{"minutes": 45}',
        "--periods",
        '{"first": "2019-01-01", "last_holdout": null}',
    ]
    main(
        [
            "run",
            "probe",
            "warehouse",
            *options,
            "--set",
            'staffing={"exactly": {"cook_hours": [7]}}',
        ]
    )
    periods = ModelPeriods(date(2019, 1, 1), last_holdout=None)
    assert captured_args == [
        Settings(caps=OrderCaps(45), periods=periods, max_trees=None),
        StaffingFilter({"cook_hours": [7]}),
    ]
