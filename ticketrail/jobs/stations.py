"""Jobs that analyze cooking station load over the `settings.station_dates` range."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.stations import Stations
from ticketrail.keys import CHECK_KEYS
from ticketrail.operators.selection import sample_exactly
from ticketrail.plans import stations
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.scratch import materialize


def station_item_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select guest entrées at cooking stations, with their time features, durations and ranks within the order."""
    return Stations.open(spark, data_dir, settings).ranked_entrees.select(
        "line_id",
        *CHECK_KEYS,
        "product_key",
        "station_name",
        "full_hour",
        "half_hour",
        "quarter_hour",
        "holiday",
        "start_minute",
        "sent_time",
        *stations.COOKING_INTERVAL_COLUMNS,
        *stations.DURATION_COLUMNS,
        "slowest_rank",
        "repeat_rank",
    )


def station_item_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    keep_idle: bool = False,
) -> DataFrame:
    """Count the concurrent items at each entrée's station, and in the whole kitchen, when it started cooking.

    The output is partitioned by store. Entrées started at an idle station are excluded unless `keep_idle` is set.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    entrees_df = Stations.open(spark, data_dir, settings).cooking
    return outputs.publish(
        "station_items", stations.count_items_cooking(entrees_df, keep_idle)
    )


def cross_station_concurrency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the concurrent items at every active station when each entrée started cooking."""
    return stations.count_items_cooking_per_station(
        Stations.open(spark, data_dir, settings).cooking
    )


def station_load_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute chain-wide mean times by station load, and write reports for holidays, non-holidays and all days."""
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    report_df = materialize(
        stations.compute_mean_times_by_load(
            Stations.open(spark, data_dir, settings).counted
        ),
        "station-load",
    )

    def write_report(day_type: str) -> None:
        day_type_df = report_df.filter(report_df.day_type == day_type)
        outputs.write_csv(
            f"station_load_{day_type}",
            day_type_df,
            ["station_name", "items_at_station"],
        )

    run_concurrently(
        spark,
        *[partial(write_report, day_type) for day_type in stations.DAY_TYPE_FILTERS],
    )
    return report_df


def station_median_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute chain-wide median times and percent of standard by station load, for holidays and non-holidays."""
    return stations.compute_median_times_by_load(
        Stations.open(spark, data_dir, settings).counted
    )


def station_item_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    size: int = 2_000_000,
) -> DataFrame:
    """Export a uniform sample of at most `size` entrées with their load counts as CSV, using `settings.seed`."""
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    item_counts_df = Stations.open(spark, data_dir, settings).counted.drop(
        "sent_time", "total_items"
    )
    sample_df = sample_exactly(
        materialize(item_counts_df, "counted-items"), "line_id", size, settings.seed
    )
    outputs.write_csv("station_item_sample", sample_df)
    return sample_df
