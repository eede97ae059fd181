"""Per-store curves of order time by load, guests, time of day and holiday."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.clock import floor_to_half_hour
from ticketrail.functions.dates import BUSY_HOLIDAYS, holiday_flag, holiday_name
from ticketrail.keys import STORE_KEYS
from ticketrail.operators.curves import mean_curve, median_curve
from ticketrail.operators.grouping import aggregate_by_key, unpivot_measures
from ticketrail.operators.quantiles import describe_by_key
from ticketrail.plans.week import pivot_by_weekday
from ticketrail.sources.scope import Dates

LOAD_MEASURES = {"total_orders": "total_orders", "total_items": "total_items"}

# Within a time class, a curve point is kept only if its order count exceeds the measure's threshold.
CLASS_CURVE_SUPPORT_THRESHOLDS = {
    "total_orders": 18,
    "total_items": 14,
    "seated_guests": 0,
    "party_size": 0,
}

# Spans one year so that each holiday is counted once.
HOLIDAY_YEAR_DATES = Dates(date(2018, 6, 26), date(2019, 6, 26))


def _aggregate_mean_minutes(
    orders: DataFrame, keys: Sequence[str], support_threshold: int = 0
) -> DataFrame:
    return mean_curve(
        orders,
        [*STORE_KEYS, *keys],
        "order_minutes",
        count_as="n_orders",
        mean_as="mean_minutes",
        more_than=support_threshold,
    )


def aggregate_by_load(orders: DataFrame, support_threshold: int = 20) -> DataFrame:
    """Compute mean order minutes by the number of open orders and by the number of open items."""
    return _aggregate_mean_minutes(
        unpivot_measures(orders, "measure", "x", LOAD_MEASURES, "BIGINT"),
        ["measure", "x"],
        support_threshold,
    )


def aggregate_median_by_items(
    orders: DataFrame, support_threshold: int = 5
) -> DataFrame:
    """Compute median order minutes by the number of open items."""
    keys = [*STORE_KEYS, "total_items"]
    return median_curve(
        orders,
        keys,
        "order_seconds / 60",
        count_as="n_orders",
        median_as="median_minutes",
        more_than=support_threshold,
    )


def aggregate_by_guests(orders: DataFrame, party_size: int = 2) -> DataFrame:
    """Compute mean order minutes by seated guests, by party size, and by load for the given `party_size`."""
    curve_exprs = {
        "seated_guests": "seated_guests",
        "party_size": "party_size",
        "party_size_on_site": "if(off_site = 0, party_size, NULL)",
        "party_size_off_site": "if(off_site = 1, party_size, NULL)",
        f"total_orders_party_of_{party_size}": f"if(party_size = {party_size}, total_orders, NULL)",
    }
    return _aggregate_mean_minutes(
        unpivot_measures(orders, "curve", "x", curve_exprs, "BIGINT").filter(
            "x IS NOT NULL"
        ),
        ["curve", "x"],
    )


def aggregate_by_time_class(orders: DataFrame) -> DataFrame:
    """Compute mean and median order minutes by load and guest counts within each `time_class`."""
    keys = [*STORE_KEYS, "time_class", "measure", "x"]
    measures = {name: name for name in CLASS_CURVE_SUPPORT_THRESHOLDS}
    # Co-locate equal order times before unpivoting, so counting them does not shuffle the expanded rows.
    classified_orders = orders.filter("time_class IS NOT NULL").repartition(
        *STORE_KEYS, "time_class", "order_minutes"
    )
    points = unpivot_measures(classified_orders, "measure", "x", measures, "BIGINT")
    threshold_cases = " ".join(
        f"WHEN '{name}' THEN {threshold}"
        for name, threshold in CLASS_CURVE_SUPPORT_THRESHOLDS.items()
    )
    return (
        describe_by_key(points, keys, "order_minutes", {"median_minutes": 0.5})
        .filter(f"n_values > CASE measure {threshold_cases} END")
        .selectExpr(
            *keys, "n_values AS n_orders", "mean AS mean_minutes", "median_minutes"
        )
    )


def aggregate_by_time_of_day(orders: DataFrame) -> DataFrame:
    """Compute mean order seconds per quarter hour and per half hour, pivoted by weekday."""
    grains = {"quarter_hour": "quarter_hour", "half_hour": "half_hour"}
    orders_with_half_hour = orders.withColumn(
        "half_hour", floor_to_half_hour(F.col("quarter_hour"))
    )
    unpivoted = unpivot_measures(
        orders_with_half_hour, "grain", "clock", grains, "DOUBLE"
    )
    return pivot_by_weekday(
        unpivoted, [*STORE_KEYS, "grain", "clock"], "avg", "order_seconds"
    )


def holidays(calendar: DataFrame, date_range: Dates = HOLIDAY_YEAR_DATES) -> DataFrame:
    """Return the holidays in the date range with their name and a `busy` flag."""
    holiday_days = calendar.filter(
        date_range.condition() & (holiday_flag("holiday_desc") == 1)
    )
    holiday_names = aggregate_by_key(
        holiday_days,
        ["business_date"],
        holiday_name=F.min(holiday_name("holiday_desc")),
    )
    return holiday_names.withColumn("busy", F.col("holiday_name").isin(*BUSY_HOLIDAYS))


def aggregate_by_holiday_name(orders: DataFrame, holiday_days: DataFrame) -> DataFrame:
    """Compute mean order minutes by the number of open items, for each holiday."""
    holiday_orders = orders.filter("holiday = 1").join(holiday_days, "business_date")
    return _aggregate_mean_minutes(
        holiday_orders, ["holiday_name", "total_items", "busy"]
    )


def aggregate_by_holiday_segment(
    orders: DataFrame, holiday_days: DataFrame, support_threshold: int = 15
) -> DataFrame:
    """Compute load curves for non-holidays, busy holidays and other holidays, dropping holidays not in `holiday_days`."""
    is_busy = F.col("busy")
    segment = (
        F.when(F.col("holiday") == 0, "non_holiday")
        .when(is_busy, "busy_holiday")
        .when(~is_busy, "other_holiday")
    )
    segmented_orders = orders.join(holiday_days, "business_date", "left").withColumn(
        "segment", segment
    )
    points = unpivot_measures(
        segmented_orders.filter("segment IS NOT NULL"),
        "measure",
        "x",
        LOAD_MEASURES,
        "BIGINT",
    )
    return _aggregate_mean_minutes(
        points, ["segment", "measure", "x"], support_threshold
    )
