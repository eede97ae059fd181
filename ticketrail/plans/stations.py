"""Measure station load when each entree started cooking, and its effect on the entree's durations."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.functions import clock
from ticketrail.functions.dates import strict_holiday_flag
from ticketrail.functions.stations import EXPO_STATION
from ticketrail.keys import CHECK_KEYS, STORE_DAY_KEYS, WAREHOUSE_CHECK_KEYS
from ticketrail.operators.grouping import aggregate_by_key, explode_segments
from ticketrail.operators.intervals import (
    IntervalCount,
    count_open_intervals,
    crowded_keys,
)
from ticketrail.operators.quantiles import quantile_of_each
from ticketrail.operators.ranking import row_numbers, row_numbers_in_slices
from ticketrail.plans.items import extract_items
from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec
from ticketrail.sources.scope import Dates
from ticketrail.sources.scratch import materialize

REPORT_QUARTER = Dates(date(2019, 4, 1), date(2019, 6, 30))
ENTREE_COURSE = "ENTREES"
DURATION_COLUMNS = ["ticket_time", "cook_time", "order_time"]
PERCENT_OF_STANDARD_SQL = "try_divide(100 * ticket_time, sent_time)"
DAY_TYPE_FILTERS = {
    "holiday": "holiday = 1",
    "non_holiday": "holiday = 0",
    "all": "true",
}

COOKING_INTERVAL_COLUMNS = ("cooking_at", "bumped_at")
ITEM_COLUMNS = [
    "line_id",
    *STORE_DAY_KEYS,
    "full_hour",
    "holiday",
    "check_num",
    "product_key",
    "station_name",
    "sent_time",
    *DURATION_COLUMNS,
]


def extract_guest_entrees(
    lines: DataFrame,
    checks: DataFrame,
    employee_meals: DataFrame,
    calendar: DataFrame,
    buckets: BucketSpec = NO_BUCKETS,
) -> DataFrame:
    """Extract entree items at cooking stations, excluding employee meals, and add wall-clock time columns."""
    entree_lines = lines.filter(
        f"course_name = '{ENTREE_COURSE}' AND station_name <> '{EXPO_STATION}'"
    )
    employee_checks = (
        employee_meals.filter("employee_key IS NOT NULL")
        .select(*WAREHOUSE_CHECK_KEYS)
        .distinct()
    )
    quarter_hour = clock.wall_clock("time_key")
    return (
        extract_items(
            entree_lines,
            checks.join(employee_checks, WAREHOUSE_CHECK_KEYS, "left_anti"),
            calendar,
            buckets,
        )
        .filter("channel_name IS NOT NULL")
        .withColumns(
            {
                "quarter_hour": quarter_hour,
                "half_hour": clock.floor_to_half_hour(quarter_hour),
                "full_hour": clock.floor_to_hour(quarter_hour),
                "holiday": strict_holiday_flag("holiday_desc"),
                "start_minute": clock.truncate_to_minute("order_start_at"),
            }
        )
    )


def with_duration_ranks(entrees: DataFrame, has_huge_checks: bool) -> DataFrame:
    """Rank items of the same product within an order by descending ticket time, both overall and per station."""
    partition_keys = [*CHECK_KEYS, "product_key", "start_minute"]
    slowest_first = [F.desc_nulls_last("ticket_time"), "line_id"]
    rank_fn = row_numbers_in_slices if has_huge_checks else row_numbers
    return rank_fn(
        entrees,
        partition_keys,
        slowest_first,
        {"slowest_rank": [], "repeat_rank": ["station_name"]},
    )


def count_items_cooking(entrees: DataFrame, keep_idle: bool = False) -> DataFrame:
    """Count the items already cooking when each item started, at its station and across the kitchen.

    Items that started at an idle station are dropped unless `keep_idle` is set.
    """
    counts = {
        "items_at_station": IntervalCount(same=("station_name",)),
        "total_items": IntervalCount(),
    }
    items_with_load = _count_cooking(
        entrees.select(*ITEM_COLUMNS, "cooking_at"), entrees, counts
    )
    return items_with_load.filter(
        "true" if keep_idle else "items_at_station > 0"
    ).select(*ITEM_COLUMNS, *counts)


def count_items_cooking_per_station(entrees: DataFrame) -> DataFrame:
    """Return one row per item and station that was busy when the item started cooking."""
    stations = materialize(
        entrees.select(*STORE_DAY_KEYS, "station_name").distinct(), "stations-by-day"
    )
    probes = entrees.selectExpr(
        "line_id", *STORE_DAY_KEYS, "station_name AS own_station", "cooking_at"
    ).join(stations, STORE_DAY_KEYS)
    return (
        _count_cooking(
            probes, entrees, {"items_cooking": IntervalCount(same=("station_name",))}
        )
        .filter("items_cooking > 0")
        .selectExpr(
            "line_id",
            "station_name AS busy_station",
            "store_key",
            "own_station",
            "items_cooking",
        )
    )


def _count_cooking(
    probes: DataFrame, entrees: DataFrame, counts: Mapping[str, IntervalCount]
) -> DataFrame:
    skewed_keys = crowded_keys(entrees, STORE_DAY_KEYS)
    return count_open_intervals(
        probes,
        "cooking_at",
        entrees,
        COOKING_INTERVAL_COLUMNS,
        STORE_DAY_KEYS,
        counts,
        include_start=False,
        crowded=skewed_keys,
    )


def compute_mean_times_by_load(items_with_load: DataFrame) -> DataFrame:
    """Compute mean durations per station and station load, for holidays, non-holidays and all days."""
    items_by_day_type = explode_segments(items_with_load, "day_type", DAY_TYPE_FILTERS)
    means = {f"avg_{name}": f"avg({name})" for name in DURATION_COLUMNS}
    return aggregate_by_key(
        items_by_day_type,
        ["day_type", "station_name", "items_at_station"],
        items="count(*)",
        **means,
    )


def compute_median_times_by_load(
    items_with_load: DataFrame, item_threshold: int = 30
) -> DataFrame:
    """Compute median durations and percent of standard time per station, station load and holiday flag."""
    keys = ["station_name", "items_at_station", "holiday"]
    medians = {
        "median_order_minutes": "order_time / 60",
        "median_cook_minutes": "cook_time / 60",
        "median_ticket_minutes": "ticket_time / 60",
        "median_percent_of_standard": PERCENT_OF_STANDARD_SQL,
    }
    group_medians = quantile_of_each(items_with_load, keys, medians).filter(
        f"n_rows > {item_threshold}"
    )
    return group_medians.selectExpr(*keys, "n_rows AS items", *medians)
