"""Tests for job output files and the effects of job parameters and scope."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support import read_report_csv
from ticketrail.jobs.cleaning import filled_items_job, ticket_time_imputation
from ticketrail.jobs.order_times import order_file_job
from ticketrail.jobs.stations import station_item_counts, station_load_report
from ticketrail.jobs.week import time_slot_clusters
from ticketrail.models.metrics import compute_regression_metrics
from ticketrail.plans.cleaning import ValidityLimits
from ticketrail.settings import Settings

FAST_SETTINGS = Settings(max_trees=4)


def test_stricter_limits_impute_more_ticket_times(
    spark: SparkSession, small: str
) -> None:
    imputed_df = ticket_time_imputation(
        spark, small, Settings(limits=ValidityLimits(ticket_seconds_above=300))
    )
    assert (
        imputed_df.filter("fill_step = 0").selectExpr("min(ticket_seconds)").first()[0]
        == 301
    )
