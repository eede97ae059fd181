"""Aggregate items to order and table level.

An order is the set of items on a check that were entered in the same minute. It completes when its last item does, so
that item represents the whole order and its station is the order's bottleneck.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.clock import (
    add_seconds,
    business_timestamp,
    whole_seconds_between,
)
from ticketrail.keys import CHECK_KEYS, ORDER
from ticketrail.operators.grouping import aggregate_by_key, last_per_key
from ticketrail.plans.items import with_time_of_week
from ticketrail.plans.load import LOAD_COUNTS

# If a table closed before its last item was bumped, assume the party stayed this long after the bump.
MINUTES_TO_EAT = 10

# Orders that take longer than this are considered abnormally slow.
LONG_ORDER_MINUTES = 40

# Columns that an order inherits from its last item and from its last entree.
_FINISH_COLUMNS = (
    "line_id",
    "station_name",
    "off_site",
    "order_start_at",
    "repaired_bump_at",
)
_SEATING_COLUMNS = ("party_size", "table_minutes", "open_hour", "open_minute")
_LAST_ITEM_COLUMNS = (*_FINISH_COLUMNS, *_SEATING_COLUMNS)
_TIMING_COLUMNS = (*_FINISH_COLUMNS, "party_size", "time_key", "holiday")


@dataclass(frozen=True)
class OrderCaps:
    """Upper limits for orders. Those above them are banquets or forgotten tickets, which would bias a model."""

    minutes: int = 50
    party_size: int = 25


def build_finish_sort_key(finished_at: str, line_id: str = "line_id") -> Column:
    """Build a sort key that orders items by finish time, nulls first. On ties, the smallest id sorts last."""
    return F.expr(f"struct({finished_at}, ~{line_id})")


def build_long_order_flag(minutes: int = LONG_ORDER_MINUTES) -> Column:
    """Return 1 if `order_seconds` exceeds the limit, else 0."""
    return F.expr(f"if(order_seconds > {minutes * 60}, 1, 0)")


def roll_up_orders(
    items: DataFrame, entree: Column | None = None, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per order with its `items` count and last item, the basis for load, seatings and order times.

    If the `entree` predicate is given, add an `entree` struct holding the last matching item, or null if there is none.
    The struct includes `extra_columns` and any load count columns present in the input.
    """
    non_key_columns = [name for name in items.columns if name not in ORDER]
    measures = {"items": "count(*)"}
    if entree is not None:
        entree_columns = [
            name
            for name in non_key_columns
            if name in (*_TIMING_COLUMNS, *LOAD_COUNTS, *extra_columns)
        ]
        measures["entree"] = F.max_by(
            F.struct(*entree_columns),
            F.when(entree, build_finish_sort_key("repaired_bump_at")),
        )
    last_item = F.max_by(
        F.struct(*[name for name in non_key_columns if name in _LAST_ITEM_COLUMNS]),
        build_finish_sort_key("repaired_bump_at"),
    )
    return aggregate_by_key(items, ORDER, last=last_item, **measures).select(
        *ORDER, "last.*", *measures
    )


def select_kitchen_orders(order_rollup: DataFrame) -> DataFrame:
    """Select orders with all courses included, the grain at which kitchen load is counted."""
    return order_rollup.selectExpr(
        *ORDER,
        "items",
        "line_id AS last_line_id",
        "station_name AS bottleneck_station",
        "off_site",
        "order_start_at",
        "repaired_bump_at AS finished_at",
    )


def build_table_seatings(df: DataFrame) -> DataFrame:
    """Return one row per dine-in check with its table open and close times, from items or rolled-up orders."""
    dine_in = df.filter("off_site = 0").select(
        *CHECK_KEYS, "line_id", "repaired_bump_at", *_SEATING_COLUMNS
    )
    return (
        last_per_key(dine_in, CHECK_KEYS, build_finish_sort_key("repaired_bump_at"))
        .withColumn(
            "open_at", business_timestamp("business_date", "open_hour", "open_minute")
        )
        .withColumn("paid_at", add_seconds("open_at", F.expr("table_minutes * 60")))
        .selectExpr(
            *CHECK_KEYS,
            "party_size",
            "table_minutes",
            "repaired_bump_at AS last_bump_at",
            "open_at",
            f"if(paid_at <= repaired_bump_at, repaired_bump_at + INTERVAL {MINUTES_TO_EAT} MINUTES, paid_at)"
            " AS close_at",
        )
    )


def compute_order_times(
    order_rollup: DataFrame, caps: OrderCaps = OrderCaps()
) -> DataFrame:
    """Compute the guest wait time of each order that has an entree, and flag orders within the caps as `kept`."""
    within_caps = f"order_seconds BETWEEN 0 AND {caps.minutes * 60} AND party_size <= {caps.party_size}"
    return (
        with_time_of_week(
            order_rollup.filter("entree.line_id IS NOT NULL").select(*ORDER, "entree.*")
        )
        .withColumnsRenamed(
            {"line_id": "order_id", "station_name": "bottleneck_station"}
        )
        .withColumn(
            "order_seconds", whole_seconds_between("order_start_at", "repaired_bump_at")
        )
        .selectExpr(
            "*",
            "order_seconds / 60 AS order_minutes",
            f"coalesce({within_caps}, false) AS kept",
        )
    )
