"""Intermediate tables used only to build the cleaned items are deleted once those items are materialized."""

from pathlib import Path

from pyspark.sql import SparkSession
from ticketrail.flows.kitchen import Kitchen
from ticketrail.settings import DEFAULT_SETTINGS
from ticketrail.sources.scratch import get_shared_folder
from ticketrail.sources.warehouse import Warehouse


def list_intermediate_tables(spark: SparkSession) -> set[Path]:
    return set(
        Path(get_shared_folder(spark).uri().removeprefix("file:")).glob(
            "ticketrail-*/*"
        )
    )


def labels(tables: set[Path]) -> list[str]:
    return sorted(table.name.rpartition("-")[0] for table in tables)


def test_previously_materialized_step_is_reused_and_retained(
    spark: SparkSession, small: str
) -> None:
    kitchen = Kitchen(Warehouse(spark, small), DEFAULT_SETTINGS)
    existing_tables = list_intermediate_tables(spark)
    timed_items_df = kitchen.timed_items
    with kitchen.transient() as transient_kitchen:
        assert transient_kitchen.timed_items is timed_items_df
        assert transient_kitchen.frequent_items.count() > 0
    assert labels(list_intermediate_tables(spark) - existing_tables) == ["timed-items"]
