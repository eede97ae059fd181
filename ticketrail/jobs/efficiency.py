"""Jobs that compare cooking station load with the labor hours worked."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.stations import Stations
from ticketrail.plans import efficiency
from ticketrail.plans.labor import StaffingFilter
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.outputs import Outputs

# The most common peak staffing level across the chain.
STATION_CURVE_STAFFING = StaffingFilter(
    exactly={"cook_hours": [15, 16], "prep_hours": [2, 3], "server_hours": [21, 22, 23]}
)


def item_labor_efficiency(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the base table for all efficiency reports: entrées with load counts, category labor and station labor.

    Also writes the shift-to-station mapping.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    flow = Stations.open(spark, data_dir, settings)
    item_labor_df = flow.with_all_labor.select(*efficiency.ITEM_LABOR_COLUMNS)
    published_df, _ = run_concurrently(
        spark,
        lambda: outputs.publish("item_labor", item_labor_df),
        lambda: outputs.write_by_store("shift_stations", flow.labor.shift_stations),
    )
    return published_df


def cook_labor_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each station's median ticket time by the store's cook hours and by items per cook hour."""
    return efficiency.aggregate_by_cook_labor(
        Stations.open(spark, data_dir, settings).with_service_hours
    )


def station_labor_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute median order time by minutes worked at the station, for holidays and non-holidays."""
    return efficiency.aggregate_by_station_labor(
        Stations.open(spark, data_dir, settings).with_station_labor
    )


def items_per_labor_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each station's ticket times by items per labor hour, to show the load at which they start to rise."""
    return efficiency.aggregate_by_items_per_labor(
        Stations.open(spark, data_dir, settings).with_station_labor
    )


def store_items_per_labor_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the items-per-labor curve for each store, to compare stations across stores."""
    return efficiency.aggregate_by_store_items_per_labor(
        Stations.open(spark, data_dir, settings).with_station_labor
    )


def fixed_staffing_station_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    staffing: StaffingFilter = STATION_CURVE_STAFFING,
) -> DataFrame:
    """Compute the chain-wide median ticket time by station load, for the hours that match `staffing`."""
    return efficiency.aggregate_at_fixed_staffing(
        Stations.open(spark, data_dir, settings).with_service_hours, staffing
    )


def overloaded_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return items cooked with implausibly low recorded labor, a sign of understaffing or bad time clock data."""
    return efficiency.filter_overloaded_items(
        Stations.open(spark, data_dir, settings).with_station_labor
    )


def demand_vs_labor_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare demand, labor and the resulting durations for each hour of the week, overall and per station."""
    return efficiency.aggregate_weekly_demand_and_labor(
        Stations.open(spark, data_dir, settings).with_all_labor
    )
