"""Test reading the warehouse and item files, writing outputs, and managing intermediate tables."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support import (
    Configure,
    DuckDbWarehouse,
    assert_rows_equal,
    at,
    get_final_plan,
    read_report_csv,
    to_sorted_tuples,
)
from ticketrail.jobs.channels import off_premise_share_report
from ticketrail.jobs.efficiency import item_labor_efficiency
from ticketrail.jobs.stations import station_item_counts
from ticketrail.sources import scratch
from ticketrail.sources.csv_format import WRITE_OPTIONS
from ticketrail.sources.folders import Folder
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.schemas import ITEMS_SCHEMA, SchemaError
from ticketrail.sources.scope import Dates, Stores
from ticketrail.sources.scratch import materialize, get_shared_folder, workspace
from ticketrail.sources.warehouse import Warehouse


def format_item_line(**fields: str) -> str:
    return ",".join(
        [
            "0",
            *[
                {"store_key": "7", **fields}.get(name, "")
                for name in ITEMS_SCHEMA.names
            ],
        ]
    )


def write_item_file(
    path: Path,
    lines: list[str],
    columns: list[str] = ITEMS_SCHEMA.names,
    newline: str = "\n",
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(newline.join([",".join(["", *columns]), *lines, ""]).encode())


def test_store_and_date_filters_are_pushed_down_to_scan(
    spark: SparkSession, small: str, configure: Configure
) -> None:
    configure("spark.sql.maxMetadataStringLength", "1000")
    warehouse = Warehouse(spark, small, Stores(only=(101,))).between(
        Dates(date(2019, 6, 1))
    )
    plan = get_final_plan(warehouse.table("kitchen_lines").select("line_id"))
    assert "EqualTo(store_key,101)" in plan
    assert "GreaterThanOrEqual(date_key," in plan
    assert warehouse.between(Dates(date(2030, 1, 1))).table("kitchen_lines").isEmpty()


def test_schema_validation_reports_all_errors(
    spark: SparkSession, tmp_path: Path
) -> None:
    pq.write_table(
        pa.table({"store_key": ["100"], "productive_sqft": [1.0]}),
        tmp_path / "stores.parquet",
    )
    expected_message = "store_key is string, not bigint; stores.productive_seats is missing; menu_products is missing"
    with pytest.raises(SchemaError, match=expected_message):
        Warehouse(spark, str(tmp_path)).check_schemas(["stores", "menu_products"])


def test_warehouse_reads_csv_and_unions_extra_files(
    spark: SparkSession, small: str, small_sql: DuckDbWarehouse, tmp_path: Path
) -> None:
    daily_df = Warehouse(spark, small).table("daily_channel_orders")
    warehouse_dir = tmp_path / "warehouse"
    extra_path = str(tmp_path / "more.parquet")
    daily_df.filter("store_key = 100").write.options(**WRITE_OPTIONS).csv(
        str(warehouse_dir / "daily_channel_orders.csv")
    )
    daily_df.filter("store_key <> 100").write.parquet(extra_path)

    Warehouse(spark, str(warehouse_dir)).check_schemas(["daily_channel_orders"])
    shares_df = off_premise_share_report(
        spark, str(warehouse_dir), more_files=[extra_path]
    )
    assert_rows_equal(shares_df, small_sql.result("off_premise_share_report"))


def test_rerun_writes_new_report_version(spark: SparkSession, tmp_path: Path) -> None:
    for run in (1, 2):
        Outputs(spark, str(tmp_path)).write_csv("report", spark.range(run, run + 1))
    assert len(list((tmp_path / "report").iterdir())) == 2
    assert read_report_csv(tmp_path / "report") == [{"id": "2"}]


def test_rerun_overwrites_only_affected_store_partitions(
    spark: SparkSession, small: str, tmp_path: Path
) -> None:
    outputs = Outputs(spark, str(tmp_path), small)
    schema = "store_key long, run string"
    outputs.write_by_store(
        "orders",
        spark.createDataFrame([(1, "first"), (1, "first"), (2, "first")], schema),
    )
    published_df = outputs.publish(
        "orders", spark.createDataFrame([(1, "second")], schema)
    )
    assert to_sorted_tuples(published_df) == [(1, "second"), (2, "first")]


@pytest.mark.parametrize("output", ["data", "data/out", "."])
def test_rejects_output_path_overlapping_input(
    spark: SparkSession, tmp_path: Path, output: str
) -> None:
    Outputs(spark, str(tmp_path / "data-out"), str(tmp_path / "data"))
    with pytest.raises(ValueError, match="overlaps"):
        Outputs(spark, str(tmp_path / output), (tmp_path / "data").as_uri())


def test_csv_preserves_special_characters_and_row_order(
    spark: SparkSession, small: str, tmp_path: Path
) -> None:
    notes = [
        " fry\t",
        'say "go", then\r\nwait',
        "back\\slash",
        "crêpe\nline",
        "#1",
        "return\rhere",
    ]
    df = spark.createDataFrame(list(enumerate(notes)), "place int, note string")
    Outputs(spark, str(tmp_path), small).write_csv(
        "notes", df.repartition(3), ["place"]
    )
    assert [row["note"] for row in read_report_csv(tmp_path / "notes")] == notes


def test_delete_intermediates_removes_only_current_application_folder(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    other_app_df = materialize(spark.range(3), "numbers")
    monkeypatch.setattr(scratch, "_application_folders", {})
    current_app_file = Folder(
        spark, materialize(spark.range(3), "numbers").inputFiles()[0]
    )
    scratch.delete_intermediates(spark)
    assert not current_app_file.exists()
    assert other_app_df.count() == 3


def test_workspace_is_created_in_shared_folder_and_deleted_on_exit(
    spark: SparkSession,
) -> None:
    with workspace(spark) as folder:
        assert materialize(spark.range(3), "numbers", folder).count() == 3
        assert folder.overlaps(get_shared_folder(spark))
    assert not folder.exists()
    assert get_shared_folder(spark).exists()
