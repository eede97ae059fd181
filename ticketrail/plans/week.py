"""Build each store's weekly load profile and cluster similar times of week into classes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.functions.clock import is_on_the_hour
from ticketrail.functions.dates import DAY_NAMES
from ticketrail.functions.numbers import z_score
from ticketrail.keys import SLOT_KEYS, STORE_KEYS, TIME_OF_WEEK_KEYS
from ticketrail.operators.grouping import (
    aggregate_by_key,
    unpivot_measures,
    explode_segments,
    join_preserving_buckets,
    union_by_name,
)
from ticketrail.operators.kmeans import cluster_per_key
from ticketrail.plans.cleaning import with_is_open
from ticketrail.plans.load import LOAD_COLUMNS
from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec

# The "regular" scope covers the last year of trading, which began on this date.
REGULAR_START_DATE = date(2018, 7, 11)
SCOPES = ("all_days", "non_holiday", "regular")

_PROFILE_KEYS = ["scope", *TIME_OF_WEEK_KEYS]


@dataclass(frozen=True)
class ClusteringVariant:
    """Configuration for clustering times of week.

    The features are the load `measures` and each station's `station_mean` as a share of `total`. Classes are ranked by
    the measures, in the order given.
    """

    name: str
    scope: str
    measures: tuple[str, ...]
    station_mean: str
    total: str
    classes: int
    label: str


LOAD_VARIANT = ClusteringVariant(
    name="load",
    scope="regular",
    measures=("total_items", "total_orders", "seated_guests"),
    station_mean="mean_items",
    total="total_items",
    classes=6,
    label="time_class",
)
BOTTLENECK_VARIANT = ClusteringVariant(
    name="bottleneck",
    scope="non_holiday",
    measures=("total_items", "total_orders"),
    station_mean="mean_bottleneck_orders",
    total="total_orders",
    classes=5,
    label="bottleneck_class",
)


def explode_slots_by_scope(
    slot_load: DataFrame,
    opening_hours: DataFrame,
    scopes: Sequence[str] = SCOPES,
    regular_since: date = REGULAR_START_DATE,
) -> DataFrame:
    """Filter slots to opening hours and return one row per slot and matching scope."""
    conditions = {
        "all_days": "true",
        "non_holiday": "holiday = 0",
        "regular": f"holiday = 0 AND business_date >= DATE '{regular_since}'",
    }
    open_slots = with_is_open(slot_load, opening_hours, "quarter_hour").filter(
        "is_open"
    )
    return explode_segments(
        open_slots, "scope", {scope: conditions[scope] for scope in scopes}
    )


def build_load_profile(slots: DataFrame) -> DataFrame:
    """Compute mean load per scope and time of week. Missing slots are excluded rather than counted as 0."""
    return aggregate_by_key(
        slots,
        _PROFILE_KEYS,
        slots="count(*)",
        **{name: f"avg({name})" for name in LOAD_COLUMNS},
    )


def build_station_profile(slots: DataFrame, station_load: DataFrame) -> DataFrame:
    """Expand the load profile to one row per station, with its mean open items and bottleneck orders."""
    station_totals = aggregate_by_key(
        station_load.join(slots, SLOT_KEYS),
        [*_PROFILE_KEYS, "station_name"],
        items="sum(open_items)",
        orders="sum(bottleneck_orders)",
    )
    return (
        build_load_profile(slots)
        .join(station_load.select(*STORE_KEYS, "station_name").distinct(), STORE_KEYS)
        .join(station_totals, [*_PROFILE_KEYS, "station_name"], "left")
        .selectExpr(
            "*",
            "coalesce(items, 0) / slots AS mean_items",
            "coalesce(orders, 0) / slots AS mean_bottleneck_orders",
        )
    )


def cluster_features(
    slots: DataFrame, station_load: DataFrame, variant: ClusteringVariant
) -> DataFrame:
    """Return one row per time of week and feature, with the raw `value` and its per-store z-score in `scaled`."""
    slots = slots.filter(F.col("scope") == variant.scope)
    measures = unpivot_measures(
        build_load_profile(slots),
        "feature",
        "value",
        {name: name for name in variant.measures},
        "DOUBLE",
    )
    station_shares = build_station_profile(slots, station_load).selectExpr(
        *TIME_OF_WEEK_KEYS,
        "concat('station:', station_name) AS feature",
        f"coalesce(try_divide({variant.station_mean}, {variant.total}), 0) AS value",
    )
    # A week has only 672 quarter hours, so per-store partitions are small. A fixed summation order is deterministic.
    week_window = Window.partitionBy(*STORE_KEYS, "feature").orderBy(
        "day_of_week", "quarter_hour"
    )
    week_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_by_name([measures.select(*station_shares.columns), station_shares])
        .repartition(*STORE_KEYS)
        .withColumns(
            {
                "mean": F.avg("value").over(week_window),
                "sd": F.stddev_pop("value").over(week_window),
            }
        )
        .select(
            F.lit(variant.name).alias("variant"),
            *station_shares.columns,
            z_score("value", "mean", "sd").alias("scaled"),
        )
    )


def cluster_times_of_week(
    features: DataFrame, variant: ClusteringVariant, seed: int = 0
) -> DataFrame:
    """Cluster times of week per store, returning each one's class (0 is the busiest) and mean items and orders."""
    priority = F.array_position(
        F.lit(list(reversed(variant.measures))), F.col("feature")
    ).alias("priority")
    feature_vectors = aggregate_by_key(
        features,
        TIME_OF_WEEK_KEYS,
        total_items="max(if(feature = 'total_items', value, NULL))",
        total_orders="max(if(feature = 'total_orders', value, NULL))",
        point=F.sort_array(
            F.collect_list(F.struct(priority, "feature", "scaled")), asc=False
        )["scaled"],
    )
    return cluster_per_key(
        feature_vectors, STORE_KEYS, "point", variant.classes, seed
    ).withColumnRenamed("cluster", variant.label)


def compute_class_centroids(
    features: DataFrame, classes: DataFrame, variant: ClusteringVariant
) -> DataFrame:
    """Compute each class's member count and the mean of every unscaled feature."""
    labeled_features = features.join(
        classes.select(*TIME_OF_WEEK_KEYS, variant.label), TIME_OF_WEEK_KEYS
    )
    return aggregate_by_key(
        labeled_features,
        [*STORE_KEYS, variant.label, "feature"],
        members="count(*)",
        center="avg(value)",
    )


def pivot_by_weekday(
    df: DataFrame, keys: Sequence[str], statistic: str, column: str
) -> DataFrame:
    """Pivot to one row per key with columns `monday` to `sunday`, each aggregating that day's values."""
    weekday_aggs = {
        name.lower(): f"{statistic}(if(day_of_week = {day}, {column}, NULL))"
        for day, name in enumerate(DAY_NAMES)
    }
    return aggregate_by_key(df, keys, **weekday_aggs)


def build_class_calendar(classes: DataFrame) -> DataFrame:
    """Pivot time classes to a row per store and quarter hour and a column per weekday, flagging whole and even hours."""
    quarter_hour = F.col("quarter_hour")
    pivoted = pivot_by_weekday(
        classes, [*STORE_KEYS, "quarter_hour"], "max", "time_class"
    )
    return pivoted.withColumns(
        {
            "whole_hour": is_on_the_hour(quarter_hour),
            "even_hour": is_on_the_hour(quarter_hour, every=2),
        }
    )


def with_time_class(
    df: DataFrame, classes: DataFrame, buckets: BucketSpec = NO_BUCKETS
) -> DataFrame:
    """Add `time_class` by time of week, regardless of date. It is null for times missing from the regular week."""
    return join_preserving_buckets(
        df.drop("time_class"),
        classes.select(*TIME_OF_WEEK_KEYS, "time_class"),
        TIME_OF_WEEK_KEYS,
        buckets,
    )
