"""Tests for profiles, baselines and audits against small, hand-calculated examples."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from ticketrail.plans import order_curves, week
from ticketrail.plans.load import LOAD_COLUMNS


def create_single_store_df(
    spark: SparkSession, columns: str, rows: list[tuple], **constants: object
) -> DataFrame:
    df = spark.createDataFrame(rows, columns).coalesce(1)
    missing_columns = {
        name: value
        for name, value in {"store_key": 1, **constants}.items()
        if name not in df.columns
    }
    return df.withColumns(
        {name: F.lit(value) for name, value in missing_columns.items()}
    )


def test_weekly_profiles_average_open_slots_per_scope(spark: SparkSession) -> None:
    """Use three Sunday noon slots (before the regular period, regular, holiday) and a 09:00 slot before opening."""
    early_date = date(2018, 1, 7)
    regular_date = date(2019, 6, 9)
    holiday_date = date(2019, 6, 16)
    noon_rows = [
        (early_date, 49, 12.0, 0, 10),
        (regular_date, 49, 12.0, 0, 20),
        (holiday_date, 49, 12.0, 1, 60),
    ]
    load_rows = [*noon_rows, (early_date, 37, 9.0, 0, 5)]
    schema = "business_date date, time_key int, quarter_hour double, holiday int, total_items long"
    load_df = create_single_store_df(
        spark, schema, load_rows, day_of_week=6, **dict.fromkeys(LOAD_COLUMNS, 0)
    )
    opening_hours_df = create_single_store_df(
        spark,
        "day_name string, open_clock double, close_clock double",
        [("Sunday", 11.0, 22.0)],
    )
    station_rows = [
        (early_date, 49, "FRY", 6, 3),
        (holiday_date, 49, "FRY", 12, 0),
        (early_date, 37, "WOK", 5, 1),
    ]
    schema = "business_date date, time_key int, station_name string, open_items long, bottleneck_orders long"

    slots_df = week.explode_slots_by_scope(load_df, opening_hours_df)
    assert to_sorted_tuples(
        week.build_load_profile(slots_df),
        "scope",
        "quarter_hour",
        "slots",
        "total_items",
    ) == [
        ("all_days", 12, 3, 30),
        ("non_holiday", 12, 2, 15),
        ("regular", 12, 1, 20),
    ]
    profile_df = week.build_station_profile(
        slots_df, create_single_store_df(spark, schema, station_rows)
    )
    assert to_sorted_tuples(
        profile_df, "station_name", "scope", "mean_items", "mean_bottleneck_orders"
    ) == [
        ("FRY", "all_days", 6, 1),
        ("FRY", "non_holiday", 3, 1.5),
        ("FRY", "regular", 0, 0),
        *[("WOK", scope, 0, 0) for scope in sorted(week.SCOPES)],
    ]


def test_half_hour_mean_is_weighted_by_order_count(spark: SparkSession) -> None:
    rows = [(0, 24.0, 100), (0, 24.0, 200), (0, 24.25, 600), (6, 24.25, 50)]
    orders_df = create_single_store_df(
        spark, "day_of_week int, quarter_hour double, order_seconds long", rows
    )
    assert to_sorted_tuples(
        order_curves.aggregate_by_time_of_day(orders_df),
        "grain",
        "clock",
        "monday",
        "tuesday",
        "sunday",
    ) == [
        ("half_hour", 24, 300, None, 50),
        ("quarter_hour", 24, 150, None, None),
        ("quarter_hour", 24.25, 600, None, 50),
    ]
