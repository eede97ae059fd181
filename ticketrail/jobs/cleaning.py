"""Jobs that clean the items and compute concurrent kitchen load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.kitchen import Kitchen
from ticketrail.keys import CHECK_KEYS, STORE_DAY_KEYS, ORDER, STORE_PRODUCT_KEYS
from ticketrail.operators.aggregate_fills import Aggregate, fill_by_group
from ticketrail.operators.imputation import FillStep
from ticketrail.plans import audits, cleaning, items, orders
from ticketrail.plans.load import LOAD_COLUMNS
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.buckets import bucket_by_bucket
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.schemas import FILLED_ITEMS_SCHEMA


def item_time_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive each item's business-day time, time slot, date parts, order minute, and holiday and off-site flags."""
    features_df = items.with_calendar_labels(
        items.with_time_features(Kitchen.open(spark, data_dir, settings).items)
    )
    return features_df.select(
        "line_id",
        *STORE_DAY_KEYS,
        "slot_label",
        "quarter_hour",
        "half_hour",
        "clock_hour",
        "slot_start",
        "half_hour_start",
        "day_of_week",
        "day_name",
        "iso_week",
        "is_weekday",
        "order_minute",
        "holiday",
        "off_site",
    )


def items_in_scope(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter to items of frequent products ordered during opening hours, imputing missing party sizes."""
    scoped_df = Kitchen.open(spark, data_dir, settings).scoped_items
    return scoped_df.select(
        "line_id", *CHECK_KEYS, "product_key", "party_size", "product_items"
    )


def ticket_time_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing or implausibly short ticket times with the product's median at similar times of the week.

    `fill_step` identifies which of the progressively coarser groups supplied the value; 0 means it was not imputed.
    """
    kitchen = Kitchen.open(spark, data_dir, settings)
    return cleaning.fill_ticket_times(
        kitchen.frequent_items, kitchen.ticket_fills
    ).selectExpr(
        "line_id",
        *STORE_PRODUCT_KEYS,
        "ticket_seconds",
        "ticket_fill_step AS fill_step",
        "repaired_bump_at",
    )


def table_minutes_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute implausible table times of on-site items with the median for the same party size at similar times."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    return cleaning.fill_table_minutes(
        kitchen.scoped_items.filter("off_site = 0"), kitchen.table_fills
    ).selectExpr(
        "line_id",
        "store_key",
        "party_size",
        "table_minutes",
        "table_fill_step AS fill_step",
    )


def imputation_by_aggregate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    statistics: Sequence[str] = ("mean", "median", "min", "max", "first", "last"),
) -> DataFrame:
    """Compare the values that each aggregate would impute for missing or invalid ticket and table times.

    `first` and `last` are the non-null values with the lowest and highest line ID. `sum`, `count`, `std` and `var` are
    also supported.
    """
    return cleaning.compare_fill_statistics(
        Kitchen.open(spark, data_dir, settings).scoped_items, statistics
    )


def caller_aggregate_fill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    measure: Aggregate = "sum(ticket_seconds * party_size) / sum(party_size)",
    column: str = "ticket_seconds",
    keys: Sequence[str] = tuple(STORE_PRODUCT_KEYS),
    steps: Sequence[FillStep] = cleaning.TICKET_FILL_STEPS,
    otherwise: str = "sent_time",
) -> DataFrame:
    """Impute missing or invalid ticket times with a custom aggregate, by default the mean weighted by party size.

    `measure` is a SQL expression or a function of the column, evaluated over each group's rows where `column` is not
    null. It may reference other columns. `steps` define the groups within `keys`, and both thresholds. Remaining nulls
    fall back to the SQL expression `otherwise`, which counts as one more step. `table_minutes` can be imputed in the
    same way.
    """
    imputed_df = fill_by_group(
        Kitchen.open(spark, data_dir, settings).scoped_items,
        column,
        keys,
        steps,
        measure,
    )
    return imputed_df.selectExpr(
        "line_id",
        "store_key",
        "party_size",
        f"coalesce({column}, {otherwise}) AS {column}",
        f"coalesce(fill_step, if(({otherwise}) IS NULL, NULL, {len(steps) + 1})) AS fill_step",
    )


def kitchen_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate items into orders, including appetizers, and identify the station that finished each order last."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    imputed_df = cleaning.fill_ticket_times(
        kitchen.frequent_items, kitchen.ticket_fills
    )
    return orders.select_kitchen_orders(orders.roll_up_orders(imputed_df))


def table_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each dine-in party's seating and departure times. Departure is never earlier than its last dish."""
    return orders.build_table_seatings(
        Kitchen.open(spark, data_dir, settings).repaired_items
    )


def order_concurrent_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the orders and items of other checks, and all seated guests, at the minute each order was placed."""
    return Kitchen.open(spark, data_dir, settings).order_load.select(
        *ORDER, *LOAD_COLUMNS
    )


def slot_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the orders, items and guests active at any point in each quarter hour in which an item was ordered."""
    return Kitchen.open(spark, data_dir, settings).slot_load


def slot_station_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, per quarter hour and station, the open items and the open orders for which it is the bottleneck."""
    return Kitchen.open(spark, data_dir, settings).slot_station_load


def filled_items_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean all items using `settings.limits`, add their concurrent load, and write them partitioned by store.

    Also writes both slot load tables and a report of the nulls remaining after each cleaning step.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    kitchen = Kitchen.open(spark, data_dir, settings)
    with bucket_by_bucket(spark):
        audit_df = audits.cleaning_steps(kitchen.timed_items, kitchen.repaired_items)
        published_df, *_ = run_concurrently(
            spark,
            lambda: outputs.publish("filled_items", kitchen.filled_items),
            lambda: outputs.write_by_store("slot_load", kitchen.slot_load),
            lambda: outputs.write_by_store(
                "slot_station_load", kitchen.slot_station_load
            ),
            lambda: outputs.write_csv("cleaning_steps", audit_df),
        )
    return published_df.select(*FILLED_ITEMS_SCHEMA.names)
