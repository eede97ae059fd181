"""Test that rerunning into an existing output directory, or from stored inputs, matches a clean run."""

import os
import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support import to_sorted_tuples
from ticketrail.jobs import stations
from ticketrail.jobs.refresh import station_counts_refresh
from ticketrail.sources.schemas import WAREHOUSE_SCHEMAS
from ticketrail.streaming.live_tables import LiveTable, OrderCompletion, StationSlotLoad
from ticketrail.streaming.partitions import STORES_PER_BUCKET


def copy_warehouse(warehouse_dir: str, folder: Path) -> Path:
    folder.mkdir()
    for table in WAREHOUSE_SCHEMAS:
        shutil.copyfile(
            Path(warehouse_dir) / f"{table}.parquet", folder / f"{table}.parquet"
        )
    return folder


@pytest.mark.parametrize("kind", [OrderCompletion, StationSlotLoad])
def test_late_arriving_line_rewrites_only_its_date_and_store_bucket_partition(
    spark: SparkSession, small: str, tmp_path: Path, kind: type[LiveTable]
) -> None:
    def list_data_files() -> set[Path]:
        return set((tmp_path / "rows").rglob("*.parquet"))

    line = (
        pq.read_table(f"{small}/kitchen_lines.parquet")
        .drop_null()
        .slice(0, 1)
        .to_pylist()[0]
    )
    line |= {"store_key": 0, "bumped_at": line["order_start_at"] + timedelta(minutes=5)}
    other_bucket_line = line | {"store_key": 3 * STORES_PER_BUCKET}
    live_table = kind(spark, str(tmp_path))
    schema = WAREHOUSE_SCHEMAS["kitchen_lines"]
    live_table.apply(spark.createDataFrame([line, other_bucket_line], schema), 0)
    files_before = list_data_files()

    live_table.apply(
        spark.createDataFrame([other_bucket_line | {"check_num": -1}], schema), 1
    )

    assert {file.parent.name for file in files_before & list_data_files()} == {
        "store_bucket=0"
    }
    assert {file.parent.name for file in files_before ^ list_data_files()} == {
        "store_bucket=3"
    }
