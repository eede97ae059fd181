"""Chain-wide analysis of station load relative to labor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.dates import day_name
from ticketrail.functions.numbers import rounded_quotient
from ticketrail.keys import STORE_DAY_KEYS, LABOR_HOUR_KEYS, STORE_KEYS
from ticketrail.operators.curves import median_curve
from ticketrail.operators.grouping import (
    aggregate_by_key,
    unpivot_measures,
    explode_segments,
)
from ticketrail.operators.kmeans import cluster_rows
from ticketrail.operators.quantiles import quantile_of_each
from ticketrail.plans.labor import SERVICE_CATEGORIES, StaffingFilter, with_hourly_labor
from ticketrail.plans.stations import DAY_TYPE_FILTERS, PERCENT_OF_STANDARD_SQL
from ticketrail.sources.scratch import materialize

# The curves treat a station as unstaffed if it has at most this many labor minutes in an hour.
NEGLIGIBLE_LABOR_MINUTES = 5

# Exclusive upper bound for the all-days curve; data is sparse beyond it.
CURVE_MAX_ITEMS_PER_LABOR = 28

# Rates above this many items per labor hour are implausible for the recorded labor.
OVERLOAD_ITEMS_PER_LABOR = 100

FIRST_SERVICE_HOUR = 10
PEAK_LABOR_COLUMNS = {
    "cook_p90": "cook_hours",
    "prep_p90": "prep_hours",
    "server_p90": "server_hours",
}

ITEM_LABOR_COLUMNS = [
    "line_id",
    *STORE_DAY_KEYS,
    "full_hour",
    "holiday",
    "station_name",
    "items_at_station",
    "total_items",
    "ticket_minutes",
    "cook_minutes",
    "order_minutes",
    "percent_of_standard",
    *SERVICE_CATEGORIES,
    "station_minutes",
    "labor_at_station",
    "items_per_cook",
    "items_per_labor",
]

_TICKET_MEDIAN_ARGS = {
    "response": "ticket_minutes",
    "count_as": "items",
    "median_as": "median_ticket_minutes",
}


def with_duration_minutes(items: DataFrame) -> DataFrame:
    """Add the durations in minutes and the ticket time as a percentage of the dish's standard time."""
    return items.selectExpr(
        "*",
        "ticket_time / 60 AS ticket_minutes",
        "cook_time / 60 AS cook_minutes",
        "order_time / 60 AS order_minutes",
        f"{PERCENT_OF_STANDARD_SQL} AS percent_of_standard",
    )


def with_service_hours(items: DataFrame, service_hours: DataFrame) -> DataFrame:
    """Add the store's labor hours per service category for the item's hour, and kitchen items per cook hour."""
    items_per_cook_sql = (
        "try_divide(total_items, CAST(cook_hours AS DOUBLE)) AS items_per_cook"
    )
    return with_hourly_labor(items, "full_hour", service_hours).selectExpr(
        "*", items_per_cook_sql
    )


def with_station_labor(items: DataFrame, station_labor: DataFrame) -> DataFrame:
    """Add the labor for the item's station and hour, and the station's items per labor hour."""
    primary_labor = station_labor.selectExpr(
        *LABOR_HOUR_KEYS, "station_name", "primary_minutes AS station_minutes"
    )
    station_minutes = F.col("station_minutes")
    return with_hourly_labor(
        items, "full_hour", primary_labor, ["station_name"]
    ).withColumns(
        {
            "labor_at_station": rounded_quotient(station_minutes, F.lit(60), 1),
            "items_per_labor": rounded_quotient(
                F.expr("60 * items_at_station"), station_minutes, 1
            ),
        }
    )


def aggregate_by_cook_labor(
    items: DataFrame, support_threshold: int = 100
) -> DataFrame:
    """Compute each station's median ticket minutes by cook hours and by items per cook hour."""
    items_per_cook = rounded_quotient(
        F.expr("100 * total_items"), F.expr("CAST(100 * cook_hours AS BIGINT)"), 6
    )
    curve_exprs = {
        "cook_hours": "bround(cook_hours, 1)",
        "items_per_cook": "items_per_cook",
    }
    points = unpivot_measures(
        items.withColumn("items_per_cook", items_per_cook),
        "curve",
        "x",
        curve_exprs,
        "DOUBLE",
    )
    keys = ["curve", "station_name", "x"]
    return median_curve(
        points.filter("x IS NOT NULL"),
        keys,
        **_TICKET_MEDIAN_ARGS,
        more_than=support_threshold,
    )


def aggregate_by_station_labor(
    items: DataFrame, support_threshold: int = 200
) -> DataFrame:
    """Compute each station's median order minutes by labor minutes, separately for holidays and non-holidays."""
    keys = ["holiday", "station_name", "station_minutes"]
    return median_curve(
        items,
        keys,
        "order_minutes",
        count_as="items",
        median_as="median_order_minutes",
        more_than=support_threshold,
    )


def aggregate_by_items_per_labor(
    items: DataFrame, support_threshold: int = 100, non_holiday_threshold: int = 80
) -> DataFrame:
    """Compute each station's median ticket minutes by items per labor hour, for all days and per day type."""
    day_type_filters = {
        **DAY_TYPE_FILTERS,
        "all": f"items_per_labor < {CURVE_MAX_ITEMS_PER_LABOR}",
    }
    points = explode_segments(
        items.filter(f"station_minutes > {NEGLIGIBLE_LABOR_MINUTES}"),
        "day_type",
        day_type_filters,
    )
    threshold = F.expr(
        f"if(day_type = 'non_holiday', {non_holiday_threshold}, {support_threshold})"
    )
    return median_curve(
        points,
        ["day_type", "station_name", "items_per_labor"],
        **_TICKET_MEDIAN_ARGS,
        more_than=threshold,
    )


def aggregate_by_store_items_per_labor(
    items: DataFrame, support_threshold: int = 30
) -> DataFrame:
    """Compute each store's items-per-labor curves, using order time on holidays and ticket time otherwise."""
    return median_curve(
        items.filter("station_minutes > 0"),
        [*STORE_KEYS, "holiday", "station_name", "items_per_labor"],
        "if(holiday = 1, order_minutes, ticket_minutes)",
        count_as="items",
        median_as="median_minutes",
        more_than=support_threshold,
    )


def aggregate_at_fixed_staffing(
    items: DataFrame, staffing: StaffingFilter, support_threshold: int = 10
) -> DataFrame:
    """Compute each station's median ticket minutes by load, for hours that match the staffing filter."""
    keys = ["station_name", "items_at_station"]
    return median_curve(
        items.filter(staffing.condition()),
        keys,
        **_TICKET_MEDIAN_ARGS,
        more_than=support_threshold,
    )


def filter_overloaded_items(
    items: DataFrame, threshold: float = OVERLOAD_ITEMS_PER_LABOR
) -> DataFrame:
    """Return items whose station has recorded labor but more than `threshold` items per labor hour."""
    return items.filter(
        f"station_minutes > 0 AND items_per_labor > {threshold}"
    ).select(
        "line_id",
        *STORE_DAY_KEYS,
        "full_hour",
        "station_name",
        "items_at_station",
        "station_minutes",
        "items_per_labor",
        "ticket_minutes",
    )


def aggregate_weekly_demand_and_labor(
    items: DataFrame, first_hour: int = FIRST_SERVICE_HOUR
) -> DataFrame:
    """Compute item-weighted mean durations, load and labor per hour of the week, overall and per station."""
    measures = [
        "order_minutes",
        "ticket_minutes",
        "cook_minutes",
        "total_items",
        "items_at_station",
    ]
    mean_exprs = {
        f"mean_{name}": f"avg(CAST({name} AS DOUBLE))"
        for name in [*measures, "cook_hours", "labor_at_station"]
    }
    keys = ["scope", "day_of_week", "full_hour"]
    scoped_items = items.filter(f"full_hour >= {first_hour}").selectExpr(
        "*",
        "weekday(business_date) AS day_of_week",
        "explode(array('all', concat('station:', station_name))) AS scope",
    )
    time_label = F.format_string(
        "%s %d:00", day_name(F.col("day_of_week")), "full_hour"
    ).alias("time_label")
    return aggregate_by_key(scoped_items, keys, items="count(*)", **mean_exprs).select(
        *keys, time_label, "items", *mean_exprs
    )


def peak_labor(items: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Compute an item-weighted quantile of each store's cook, prep and server hours."""
    return quantile_of_each(items, STORE_KEYS, PEAK_LABOR_COLUMNS, quantile).drop(
        "n_rows"
    )


def cluster_stores_by_labor(
    items: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Cluster stores by `peak_labor` and return those values with the cluster label as `labor_class`."""
    store_peaks = materialize(peak_labor(items), "peak-labor")
    return cluster_rows(
        store_peaks, list(PEAK_LABOR_COLUMNS), num_clusters, seed
    ).withColumnRenamed("cluster", "labor_class")
