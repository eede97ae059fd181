"""Jobs that profile each store's average week and cluster its time slots into classes."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.kitchen import Kitchen
from ticketrail.keys import STORE_KEYS, TIME_OF_WEEK_KEYS
from ticketrail.operators.grouping import union_by_name
from ticketrail.plans import week
from ticketrail.plans.week import BOTTLENECK_VARIANT, LOAD_VARIANT
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.outputs import Outputs


def weekly_load_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return mean orders, items and guests per weekday and quarter hour for all days, non-holidays and recent days."""
    return week.build_load_profile(
        Kitchen.open(spark, data_dir, settings).weekly_slots()
    )


def weekly_station_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each station's mean open items and bottleneck orders per store, weekday and quarter hour."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    _, station_load = kitchen.slot_tables
    profile = week.build_station_profile(kitchen.weekly_slots(), station_load)
    return profile.select(
        "scope",
        *TIME_OF_WEEK_KEYS,
        "station_name",
        "mean_items",
        "mean_bottleneck_orders"
    )


def slot_cluster_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the raw and standardized load and station-mix features for both clustering variants."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    return union_by_name(
        kitchen.cluster_features(variant)
        for variant in (LOAD_VARIANT, BOTTLENECK_VARIANT)
    )


def time_slot_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster each store's weekly time slots into six classes by load, where class 0 is the busiest.

    Writes the class assignments, their centroids, a weekly class calendar, and the items labeled with their class.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    kitchen = Kitchen.open(spark, data_dir, settings)
    classes = kitchen.time_classes
    run_concurrently(
        spark,
        lambda: outputs.write_by_store(
            "clustered_items", _label_items_with_time_class(kitchen)
        ),
        lambda: outputs.write_by_store("time_classes", classes),
        lambda: outputs.write_by_store(
            "time_cluster_centers", _compute_time_centers(kitchen)
        ),
        lambda: outputs.write_csv(
            "time_class_calendar",
            week.build_class_calendar(classes),
            [*STORE_KEYS, "quarter_hour"],
        ),
    )
    return classes


def time_cluster_centers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each time class's size, mean load and mean station mix in unstandardized units."""
    return _compute_time_centers(Kitchen.open(spark, data_dir, settings))


def time_class_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each store's time classes into a quarter-hour by weekday calendar for shift planning."""
    return week.build_class_calendar(
        Kitchen.open(spark, data_dir, settings).time_classes
    )


def clustered_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label every cleaned item with the time class of its weekday and quarter hour, if one exists."""
    return _label_items_with_time_class(Kitchen.open(spark, data_dir, settings))


def bottleneck_slot_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster each store's weekly time slots into five classes by load and bottleneck stations.

    Writes each class's size and feature means.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    kitchen = Kitchen.open(spark, data_dir, settings)
    outputs.write_csv(
        "bottleneck_class_centers",
        _compute_bottleneck_centers(kitchen),
        [*STORE_KEYS, "bottleneck_class", "feature"],
    )
    return kitchen.bottleneck_classes


def bottleneck_cluster_centers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each bottleneck class's size, mean load and per-station share of bottleneck orders."""
    return _compute_bottleneck_centers(Kitchen.open(spark, data_dir, settings))


def _compute_time_centers(kitchen: Kitchen) -> DataFrame:
    return week.compute_class_centroids(
        kitchen.load_features, kitchen.time_classes, LOAD_VARIANT
    )


def _compute_bottleneck_centers(kitchen: Kitchen) -> DataFrame:
    return week.compute_class_centroids(
        kitchen.bottleneck_features, kitchen.bottleneck_classes, BOTTLENECK_VARIANT
    )


def _label_items_with_time_class(kitchen: Kitchen) -> DataFrame:
    labeled = week.with_time_class(kitchen.cleaned_items, kitchen.time_classes)
    return labeled.selectExpr(
        "line_id",
        *TIME_OF_WEEK_KEYS,
        "holiday",
        "time_class IS NOT NULL AS has_class",
        "time_class"
    )
