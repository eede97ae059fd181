"""Jobs that compute order times and analyze the factors that affect them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.kitchen import Kitchen
from ticketrail.keys import STORE_KEYS
from ticketrail.plans import audits, order_curves, orders, outliers
from ticketrail.plans.week import with_time_class
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.buckets import bucket_by_bucket
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.schemas import TIMED_ORDERS_SCHEMA
from ticketrail.sources.scope import Dates
from ticketrail.sources.scratch import materialize


def order_file_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each order's time from its last entrée, and add its concurrent load and bottleneck station.

    Returns all orders. Those within `settings.caps` are written with their time class, partitioned by store, along
    with a report of the row count after each filter.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    kitchen = Kitchen.open(spark, data_dir, settings)
    order_times_df, time_classes_df = run_concurrently(
        spark,
        lambda: materialize(
            kitchen.order_file.select(*TIMED_ORDERS_SCHEMA.names),
            "order-file",
            compact=True,
        ),
        lambda: kitchen.time_classes,
    )
    filter_counts_df = audits.order_filter_counts(
        kitchen.cleaned_items,
        kitchen.entrees,
        order_times_df,
        settings.caps.minutes * 60,
    )
    run_concurrently(
        spark,
        lambda: outputs.write_by_store(
            "orders", with_time_class(order_times_df.filter("kept"), time_classes_df)
        ),
        lambda: outputs.write_csv("order_filter_counts", filter_counts_df, STORE_KEYS),
    )
    return order_times_df


def order_time_by_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each store's order times by the number of concurrent orders and items in the kitchen."""
    return order_curves.aggregate_by_load(
        Kitchen.open(spark, data_dir, settings).order_file
    )


def order_time_by_guests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute mean order time by seated guests, by on-site and off-site party size, and by load for parties of two."""
    return order_curves.aggregate_by_guests(
        Kitchen.open(spark, data_dir, settings).order_file
    )


def order_time_by_time_of_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each store's mean order time in seconds by time of day and day of week."""
    return order_curves.aggregate_by_time_of_day(
        Kitchen.open(spark, data_dir, settings).kept_order_times
    )


def cluster_load_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate order times by load, seated guests and party size within each time class."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    order_times_df, time_classes_df = run_concurrently(
        spark, lambda: kitchen.order_file, lambda: kitchen.time_classes
    )
    return order_curves.aggregate_by_time_class(
        with_time_class(order_times_df, time_classes_df)
    )


def holiday_name_curves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = order_curves.HOLIDAY_YEAR_DATES,
) -> DataFrame:
    """Compute mean order time by the number of concurrent items for each named holiday in `dates`."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    holidays = order_curves.holidays(kitchen.warehouse.table("calendar_days"), dates)
    return order_curves.aggregate_by_holiday_name(kitchen.kept_orders, holidays)


def holiday_load_curves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = order_curves.HOLIDAY_YEAR_DATES,
) -> DataFrame:
    """Compare the load curves of busy holidays and other holidays in `dates` with those of non-holidays."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    holidays = order_curves.holidays(kitchen.warehouse.table("calendar_days"), dates)
    return order_curves.aggregate_by_holiday_segment(kitchen.kept_orders, holidays)


def ticket_time_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the spread and tails of the ticket time distribution for each group of comparable entrées."""
    return outliers.compute_ticket_distribution(
        Kitchen.open(spark, data_dir, settings).tiered_entrees
    )


def ticket_time_trimming(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Label each entrée with the outlier trimming pass that removed it, if any, and write a per-pass summary."""
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    trimming = Kitchen.open(spark, data_dir, settings).trimming
    outputs.write_csv("trimming_passes", trimming.passes, [*outliers.TIER_KEYS, "pass"])
    return trimming.rows.select(
        "line_id", *outliers.TIER_KEYS, "ticket_seconds", "removed_in_pass"
    )


def trimming_pass_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report, per store and tier, the number of entrées each trimming pass removed and the share remaining."""
    return Kitchen.open(spark, data_dir, settings).trimming.passes


def trimmed_order_time_by_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the load curves without ticket time outliers, to measure how much of the slowdown they cause."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    with bucket_by_bucket(spark):
        inliers_df = kitchen.buckets.deal(
            kitchen.trimming.rows.filter("removed_in_pass IS NULL")
        )
    order_times_df = orders.compute_order_times(
        orders.roll_up_orders(inliers_df, entree=F.lit(True)), settings.caps
    )
    return order_curves.aggregate_by_load(
        kitchen.with_load(order_times_df, kitchen.rolled_orders)
    )
