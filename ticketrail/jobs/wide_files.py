"""Jobs that pivot load into spreadsheet-friendly wide tables, with columns for every station in the data."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.flows.kitchen import Kitchen
from ticketrail.keys import SLOT_KEYS
from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.operators.pivot import MAX_COLUMNS, pivot_measures
from ticketrail.operators.wide_tables import WideTables
from ticketrail.plans import week
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.schemas import SLOT_LOAD_SCHEMA

# Maps each station measure to the result column that holds its wide-table column name.
_MEASURE_COLUMN_FIELDS = {
    "open_items": "items_column",
    "bottleneck_orders": "orders_column",
}


def wide_slot_file_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Write each store's load per quarter hour as a wide table, with two columns for each of the store's stations.

    The columns hold the station's open items and bottleneck orders (those it finishes last). A rerun overwrites a
    store's data and schema. Returns the data read back, one row per slot and station, with the stored column names.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    tables = WideTables(outputs, "wide_slot_load", SLOT_LOAD_SCHEMA, "station_name")
    tables.write(
        *Kitchen.open(spark, data_dir, settings).slot_tables,
        SLOT_KEYS,
        list(_MEASURE_COLUMN_FIELDS),
        max_columns,
    )
    return aggregate_by_key(
        tables.cells(),
        [*SLOT_KEYS, "station_name", "slot_start", "total_items", "total_orders"],
        **{
            measure: f"max(cell) FILTER (WHERE measure = '{measure}')"
            for measure in _MEASURE_COLUMN_FIELDS
        },
        **{
            name: f"max(column_name) FILTER (WHERE measure = '{measure}')"
            for measure, name in _MEASURE_COLUMN_FIELDS.items()
        },
    )


def chain_station_week(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Pivot the chain's average week into two columns per station: mean open items and mean bottleneck orders.

    Returns one row per weekday and quarter hour within opening hours. Stores that have the station are weighted
    equally, and a value is null if none of them was open. Writes the mapping from column to station and measure.
    """
    kitchen = Kitchen.open(spark, data_dir, settings)
    _, station_load = kitchen.slot_tables
    profile = week.build_station_profile(
        kitchen.weekly_slots(["all_days"]), station_load
    )
    measures = {
        "open_items": "avg(mean_items)",
        "bottleneck_orders": "avg(mean_bottleneck_orders)",
    }
    pivoted = pivot_measures(
        profile,
        ["day_of_week", "quarter_hour"],
        "station_name",
        measures,
        max_columns=max_columns,
    )
    Outputs(spark, output_dir, data_dir).write_csv(
        "chain_station_week_columns", pivoted.columns, ["position"]
    )
    return pivoted.rows
