"""Test that in-progress item counts reuse the store-day bucketing of the extracted items."""

from pathlib import Path

from pyspark.sql import SparkSession

from tests.awkward_warehouse import write_edge_case_warehouse
from tests.support import assert_rows_equal, get_shuffle_columns
from ticketrail.flows.stations import Stations
from ticketrail.keys import STORE_DAY_KEYS
from ticketrail.settings import DEFAULT_SETTINGS
from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec
from ticketrail.sources.warehouse import Warehouse


def test_bucketed_counts_avoid_shuffle_and_match_unbucketed(
    spark: SparkSession, tmp_path: Path
) -> None:
    warehouse = Warehouse(spark, write_edge_case_warehouse(tmp_path))
    bucketed = Stations(warehouse, DEFAULT_SETTINGS)
    unbucketed = Stations(warehouse, DEFAULT_SETTINGS)
    bucketed.buckets, unbucketed.buckets = BucketSpec(STORE_DAY_KEYS, 3), NO_BUCKETS
    assert not bucketed.counted.isEmpty()
    assert_rows_equal(bucketed.counted, unbucketed.counted)
    assert get_shuffle_columns(bucketed.counted) == set()
