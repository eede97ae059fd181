"""Restaurant load: concurrent orders, items and seated guests, at each order's minute and per quarter hour."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions import clock
from ticketrail.keys import CHECK_KEYS, STORE_DAY_KEYS, SLOT_KEYS
from ticketrail.operators.grouping import aggregate_by_key, named, union_by_name
from ticketrail.operators.intervals import (
    IntervalCount,
    count_open_intervals,
    with_running_totals,
    sum_deltas,
    intervals_to_deltas,
)
from ticketrail.plans.items import with_time_of_week

ORDER_COUNTS = {"on_site_orders": "1 - off_site", "off_site_orders": "off_site"}
ITEM_COUNTS = {"on_site_items": "1 - off_site", "off_site_items": "off_site"}
GUEST_COUNTS = {"seated_guests": "party_size"}

KITCHEN_COUNTS = [*ORDER_COUNTS, *ITEM_COUNTS]
LOAD_COUNTS = [*KITCHEN_COUNTS, *GUEST_COUNTS]
LOAD_COLUMNS = [
    *ORDER_COUNTS,
    "total_orders",
    *ITEM_COUNTS,
    "total_items",
    *GUEST_COUNTS,
]


def with_load_totals(df: DataFrame) -> DataFrame:
    """Add `total_orders` and `total_items`, the sums of the on-site and off-site counts."""
    return df.selectExpr(
        "*",
        "on_site_orders + off_site_orders AS total_orders",
        "on_site_items + off_site_items AS total_items",
    )


def with_concurrent_load(
    probes: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    tables: DataFrame,
    skewed_days: DataFrame | None,
) -> DataFrame:
    """Add the concurrent load at the `order_minute` of each order in `probes`.

    Orders and items on the row's own check are excluded, but its seated guests are included. A check can have several
    open orders, so its own load is summed the same way as the store's and then subtracted.
    """

    def to_intervals(
        df: DataFrame, start_col: str, end_col: str, weights: Mapping[str, str]
    ) -> DataFrame:
        return df.select(
            *CHECK_KEYS,
            *named({"open_from": start_col, "open_until": end_col, **weights}),
        )

    intervals = [
        to_intervals(items, "order_start_at", "repaired_bump_at", ITEM_COUNTS),
        to_intervals(orders, "order_start_at", "finished_at", ORDER_COUNTS),
        to_intervals(tables, "open_at", "close_at", GUEST_COUNTS),
    ]
    store_counts = {name: IntervalCount(name) for name in LOAD_COUNTS}
    own_check_counts = {
        f"own_{name}": IntervalCount(name, same=("check_num",))
        for name in KITCHEN_COUNTS
    }
    probes_with_counts = count_open_intervals(
        probes,
        "order_minute",
        union_by_name(intervals),
        ("open_from", "open_until"),
        STORE_DAY_KEYS,
        {**own_check_counts, **store_counts},
        include_start=True,
        crowded=skewed_days,
    )
    net_count_exprs = [f"{name} - own_{name} AS {name}" for name in KITCHEN_COUNTS]
    return with_load_totals(
        probes_with_counts.selectExpr(*probes.columns, *net_count_exprs, *GUEST_COUNTS)
    )


def _get_overlapping_slot_range(start_col: str, end_col: str) -> tuple[Column, Column]:
    """Return the half-open tick range of the quarter hours that overlap the interval."""
    return clock.floor_to_tick(
        start_col, clock.SECONDS_PER_QUARTER_HOUR
    ), clock.ceil_to_tick(end_col, clock.SECONDS_PER_QUARTER_HOUR)


def get_observed_slots(items: DataFrame) -> DataFrame:
    """Return the quarter-hour slots in which at least one item was ordered, with their holiday flag and tick."""
    slots = aggregate_by_key(items, SLOT_KEYS, holiday="max(holiday)")
    return slots.withColumn("tick", clock.slot_tick("business_date", "time_key"))


def compute_station_slot_deltas(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the change in each station's open items and bottleneck orders between consecutive quarter hours."""
    keys = [*STORE_DAY_KEYS, "station_name"]
    bottleneck_orders = orders.withColumnRenamed("bottleneck_station", "station_name")
    deltas = [
        intervals_to_deltas(
            bottleneck_orders,
            keys,
            *_get_overlapping_slot_range("order_start_at", "finished_at"),
            ORDER_COUNTS,
        ),
        intervals_to_deltas(
            items,
            keys,
            *_get_overlapping_slot_range("order_start_at", "repaired_bump_at"),
            ITEM_COUNTS,
        ),
    ]
    return sum_deltas(union_by_name(deltas), keys, KITCHEN_COUNTS)


def compute_slot_load(
    slots: DataFrame, station_deltas: DataFrame, tables: DataFrame
) -> DataFrame:
    """Count the orders, items and guests active at any point during each observed slot."""
    guest_deltas = intervals_to_deltas(
        tables,
        STORE_DAY_KEYS,
        *_get_overlapping_slot_range("open_at", "close_at"),
        GUEST_COUNTS,
    )
    running_totals = with_running_totals(
        slots,
        union_by_name(
            [station_deltas, sum_deltas(guest_deltas, STORE_DAY_KEYS, GUEST_COUNTS)]
        ),
        STORE_DAY_KEYS,
        LOAD_COUNTS,
    )
    slot_start = clock.tick_to_timestamp(
        F.col("tick"), clock.SECONDS_PER_QUARTER_HOUR
    ).alias("slot_start")
    return with_load_totals(with_time_of_week(running_totals)).select(
        *SLOT_KEYS, slot_start, "quarter_hour", "day_of_week", "holiday", *LOAD_COLUMNS
    )


def compute_station_slot_load(slots: DataFrame, station_deltas: DataFrame) -> DataFrame:
    """Count open items and bottleneck orders per observed slot, for each station with open items.

    A station's bottleneck orders are the open orders for which it is the last station to finish.
    """
    keys = [*STORE_DAY_KEYS, "station_name"]
    deltas = station_deltas.filter("station_name IS NOT NULL").selectExpr(
        *keys,
        "tick",
        "on_site_items + off_site_items AS open_items",
        "on_site_orders + off_site_orders AS bottleneck_orders",
    )
    probes = slots.drop("holiday").join(deltas.select(*keys).distinct(), STORE_DAY_KEYS)
    running_totals = with_running_totals(
        probes, deltas, keys, ["open_items", "bottleneck_orders"]
    )
    return running_totals.filter("open_items > 0").select(
        *SLOT_KEYS, "station_name", "open_items", "bottleneck_orders"
    )
