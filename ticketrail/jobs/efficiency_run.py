"""End-to-end station and labor pipeline: write extracts from the warehouse, then build reports from the extracts."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.labor import Labor
from ticketrail.flows.stations import Stations
from ticketrail.jobs.efficiency import STATION_CURVE_STAFFING
from ticketrail.jobs.store_groups import LABOR_CLASSES
from ticketrail.operators.grouping import union_by_name
from ticketrail.plans import efficiency, labor, stations
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.csv_records import read_csv
from ticketrail.sources.outputs import Outputs, read_parquet
from ticketrail.sources.scope import ALL_STORES

# A stage's control total sums the expression for the first of these columns present in its schema.
CONTROL_TOTAL_MEASURES = {
    "items": "items",
    "station_minutes": "station_minutes",
    "primary_minutes": "primary_minutes",
    "labor_minutes": "labor_minutes",
    "labor_hours": "labor_hours",
    "items_at_station": "items_at_station",
    "location_name": "length(location_name)",
}


def labor_efficiency_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the labor extracts, station item counts and all efficiency reports, and return control totals per stage.

    Only the first five stages read the warehouse; the rest read upstream stage outputs. Each stage's output matches
    the job of the same name for `settings.stores` and `settings.station_dates`. `n_rows` and `control_total` are
    computed from the written files so that downstream consumers can verify them. A rerun fully overwrites every stage,
    regardless of which stores it covers, because the chain-wide reports must stay consistent with the other tables.
    """
    outputs = Outputs(
        spark, output_dir, data_dir, *settings.inputs.paths, stores=ALL_STORES
    )
    labor_flow = Labor.open(spark, data_dir, settings)
    stage_outputs = {}

    def run_stages(**stages: Callable[[], DataFrame]) -> list[DataFrame]:
        written_dfs = run_concurrently(
            spark,
            *[partial(_store, outputs, name, build) for name, build in stages.items()],
        )
        stage_outputs.update(zip(stages, written_dfs))
        return written_dfs

    schedule_df, category_labor_df, cook_labor_df, shift_stations_df, item_counts_df = (
        run_stages(
            schedule_extract=lambda: labor_flow.schedule,
            category_labor_extract=lambda: labor_flow.categories,
            cook_labor_extract=lambda: labor_flow.cooks,
            shift_station_match=lambda: labor_flow.shift_stations,
            station_item_counts=lambda: Stations.open(
                spark, data_dir, settings
            ).counted,
        )
    )
    matched_shifts_df = schedule_df.join(
        shift_stations_df, ["shift_id", "store_key", "employee_key"]
    )
    (station_hours_df,) = run_stages(
        station_labor_hours=lambda: labor.convert_station_labor_to_hours(
            labor.station_labor(matched_shifts_df, cook_labor_df)
        )
    )

    with_station_labor_df = efficiency.with_station_labor(
        efficiency.with_duration_minutes(item_counts_df), station_hours_df
    )
    with_all_labor_df = efficiency.with_service_hours(
        with_station_labor_df, labor.service_hours(category_labor_df)
    )
    (item_labor_df,) = run_stages(
        item_labor_efficiency=lambda: with_all_labor_df.select(
            *efficiency.ITEM_LABOR_COLUMNS
        )
    )
    run_stages(
        station_median_times=lambda: stations.compute_median_times_by_load(
            item_counts_df
        ),
        fixed_staffing_station_curve=lambda: efficiency.aggregate_at_fixed_staffing(
            item_labor_df, STATION_CURVE_STAFFING
        ),
        cook_labor_curves=lambda: efficiency.aggregate_by_cook_labor(item_labor_df),
        station_labor_curve=lambda: efficiency.aggregate_by_station_labor(
            item_labor_df
        ),
        items_per_labor_curve=lambda: efficiency.aggregate_by_items_per_labor(
            item_labor_df
        ),
        store_items_per_labor_curve=lambda: efficiency.aggregate_by_store_items_per_labor(
            item_labor_df
        ),
        demand_vs_labor_profile=lambda: efficiency.aggregate_weekly_demand_and_labor(
            item_labor_df
        ),
        overloaded_items=lambda: efficiency.filter_overloaded_items(item_labor_df),
        store_labor_clusters=lambda: efficiency.cluster_stores_by_labor(
            item_labor_df, LABOR_CLASSES, settings.seed
        ),
    )
    return _compute_control_totals(stage_outputs)


def _store(outputs: Outputs, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Overwrite a stage's output and read it back.

    Extracts are written as CSV, store-level tables are partitioned by store, and chain-wide reports are unpartitioned.
    """
    df = build()
    if name.endswith("_extract"):
        return read_csv(outputs.spark, outputs.replace(name, df, "csv"), df.schema)
    if "store_key" in df.columns:
        return outputs.publish(name, df)
    return read_parquet(outputs.spark, outputs.replace(name, df), df.schema)


def _compute_control_totals(stage_outputs: Mapping[str, DataFrame]) -> DataFrame:
    def compute_stage_totals(name: str, df: DataFrame) -> DataFrame:
        measure_expr = next(
            (
                expr
                for column, expr in CONTROL_TOTAL_MEASURES.items()
                if column in df.columns
            ),
            "0",
        )
        total_expr = (
            f"CAST(coalesce(sum({measure_expr}), 0) AS DECIMAL(38, 2)) AS control_total"
        )
        return df.selectExpr(f"'{name}' AS stage", "count(*) AS n_rows", total_expr)

    return union_by_name(
        compute_stage_totals(name, df) for name, df in stage_outputs.items()
    )
