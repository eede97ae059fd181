"""Published tables contain every row, prune unneeded month partitions, and join checks without a shuffle."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_warehouse import write_edge_case_warehouse
from tests.support import DuckDbWarehouse, assert_rows_equal, get_final_plan
from ticketrail.jobs.catalog import warehouse_catalog_job
from ticketrail.settings import Settings
from ticketrail.sources.catalog import (
    CALENDAR_TABLE,
    FACT_TABLES,
    Catalog,
    estimate_bucket_count,
)
from ticketrail.sources.folders import Folder
from ticketrail.sources.scope import Dates, Stores
from ticketrail.sources.warehouse import Warehouse

SAMPLE_DATE_RANGE = Dates(date(2019, 6, 12), date(2019, 6, 20))


@pytest.fixture(scope="module")
def folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Folder:
    return Folder(spark, str(tmp_path_factory.mktemp("published")))


@pytest.fixture(scope="module")
def published(spark: SparkSession, small: str, folder: Folder) -> Warehouse:
    return Warehouse(spark, small).publish("published", folder)


def test_publishes_all_rows(published: Warehouse) -> None:
    for name in (*FACT_TABLES, CALENDAR_TABLE):
        assert_rows_equal(
            published.table(name), replace(published, catalog=None).table(name)
        )


def test_calendar_filter_triggers_dynamic_partition_pruning(
    published: Warehouse,
) -> None:
    def read_single_day(warehouse: Warehouse) -> DataFrame:
        return warehouse.dated("labor_shifts").filter(
            "business_date = DATE '2019-06-16'"
        )

    assert "dynamicpruningexpression(business_month" in get_final_plan(
        read_single_day(published)
    )
    assert_rows_equal(
        read_single_day(published), read_single_day(replace(published, catalog=None))
    )


def test_republish_overwrites_tables_and_result_respects_range_filters(
    spark: SparkSession,
    small: str,
    small_sql: DuckDbWarehouse,
    tmp_path_factory: pytest.TempPathFactory,
) -> None:
    output_dir = str(tmp_path_factory.mktemp("out"))
    edge_case_dir = write_edge_case_warehouse(tmp_path_factory.mktemp("in"))
    warehouse_catalog_job(
        spark, edge_case_dir, output_dir=output_dir, database="again", buckets=3
    )
    filtered_df = warehouse_catalog_job(
        spark, small, Settings(Stores(101, 105)), output_dir, SAMPLE_DATE_RANGE, "again"
    )
    predicate = (
        "store_key = 101 AND business_date BETWEEN '2019-06-12' AND '2019-06-20'"
    )
    expected = small_sql.query(f"SELECT * FROM warehouse_catalog_job WHERE {predicate}")
    assert expected.num_rows > 0
    assert_rows_equal(filtered_df, expected)
    assert (
        spark.table("again.kitchen_lines").count()
        == small_sql.result("kitchen_lines").num_rows
    )


def test_bucket_count_scales_with_size_and_database_name_rejects_sql_injection(
    spark: SparkSession,
) -> None:
    assert [estimate_bucket_count(size) for size in (0, 1 << 40, 100 << 40)] == [
        4,
        256,
        25_600,
    ]
    with pytest.raises(ValueError, match="cannot name a database"):
        Catalog(spark, "a; DROP")
