"""Job that publishes the warehouse as catalog tables and reconciles the published data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ticketrail.plans.audits import reconcile
from ticketrail.plans.stations import REPORT_QUARTER
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.scope import Dates
from ticketrail.sources.warehouse import Warehouse


def warehouse_catalog_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    dates: Dates = REPORT_QUARTER,
    database: str = "kitchen_warehouse",
    buckets: int | None = None,
) -> DataFrame:
    """Publish the fact tables and the calendar to the catalog, and reconcile kitchen lines with their checks.

    All rows are published, overwriting any previous version. Other jobs read them with `Settings(catalog=database)`.
    The result is read from the catalog tables and has one row per store and day in `settings.stores` and `dates`. It
    counts each table's rows, the lines with no posted check, and the checks with no lines.
    """
    database_dir = Outputs(spark, output_dir, data_dir).folder / database
    published_warehouse = Warehouse(spark, data_dir).publish(
        database, database_dir, buckets
    )
    return reconcile(
        replace(published_warehouse, stores=settings.stores).between(dates).table
    )
