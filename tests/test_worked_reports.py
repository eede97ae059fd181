"""Hand-calculated test cases for order curves, station reports, shift matching, store demand and area trends."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import at, to_sorted_tuples
from ticketrail.plans import channel_trends, labor, order_curves, stations

FRIDAY = date(2019, 6, 14)
SATURDAY = date(2019, 6, 15)
FATHERS_DAY = date(2019, 6, 16)
NEW_YEARS_EVE = date(2018, 12, 31)
EARLIER_FATHERS_DAY = date(2018, 6, 17)
ORDER = {
    "store_key": 1,
    "business_date": FRIDAY,
    "holiday": 0,
    "time_class": 0,
    "off_site": 0,
    "party_size": 2,
    "seated_guests": 40,
    "total_orders": 5,
    "total_items": 12,
    "order_seconds": 600,
}
DEFAULT_ITEM = {
    "line_id": 1,
    "store_key": 1,
    "business_date": FRIDAY,
    "full_hour": 18,
    "holiday": 0,
    "check_num": 1,
    "product_key": 1,
    "station_name": "FRY",
    "items_at_station": 3,
    "sent_time": 400,
    "ticket_time": 600,
    "cook_time": 300,
    "order_time": 900,
}
SLOT_SCHEMA = (
    "store_key long, day_name string, slot_time string, full_hour int,"
    " on_site_items double, off_site_items double, off_site_orders double"
)


def create_df_with_overrides(
    spark: SparkSession, defaults: dict, *row_specs: tuple[int, dict]
) -> DataFrame:
    """Create a DataFrame with `count` copies of the default row for each `(count, overrides)` pair, overrides applied."""
    return spark.createDataFrame(
        [defaults | overrides for count, overrides in row_specs for _ in range(count)]
    )


def orders(spark: SparkSession, *row_specs: tuple[int, dict]) -> DataFrame:
    return create_df_with_overrides(spark, ORDER, *row_specs).selectExpr(
        "*", "order_seconds / 60 AS order_minutes"
    )


def test_load_curve_requires_more_than_twenty_timed_orders(spark: SparkSession) -> None:
    slow_order = {"total_items": 13, "order_seconds": 1860}
    orders_df = orders(
        spark,
        (20, {}),
        (1, slow_order),
        (5, {"order_seconds": None}),
        (20, {"store_key": 2}),
    )
    assert to_sorted_tuples(order_curves.aggregate_by_load(orders_df)) == [
        (1, "total_orders", 5, 21, 11)
    ]


def test_median_curve_requires_more_than_five_orders_and_interpolates(
    spark: SparkSession,
) -> None:
    orders_df = orders(
        spark,
        (3, {}),
        (2, {"order_seconds": 660}),
        (1, {"order_seconds": 3000}),
        (5, {"total_items": 13}),
    )
    assert to_sorted_tuples(order_curves.aggregate_median_by_items(orders_df)) == [
        (1, 12, 6, 10.5)
    ]


def test_guest_curves_split_by_service_type_and_include_party_of_two_curve(
    spark: SparkSession,
) -> None:
    orders_df = orders(
        spark,
        (1, {}),
        (1, {"off_site": 1, "order_seconds": 1200}),
        (2, {"party_size": 4}),
    )
    assert to_sorted_tuples(
        order_curves.aggregate_by_guests(orders_df),
        "curve",
        "x",
        "n_orders",
        "mean_minutes",
    ) == [
        ("party_size", 2, 2, 15),
        ("party_size", 4, 2, 10),
        ("party_size_off_site", 2, 1, 20),
        ("party_size_on_site", 2, 1, 10),
        ("party_size_on_site", 4, 2, 10),
        ("seated_guests", 40, 4, 12.5),
        ("total_orders_party_of_2", 5, 2, 15),
    ]


def test_time_class_curves_apply_minimum_order_count_per_measure(
    spark: SparkSession,
) -> None:
    order_counts = {0: 19, 1: 18, 2: 15, 3: 14, None: 30}
    orders_df = orders(
        spark,
        *[
            (count, {"time_class": time_class})
            for time_class, count in order_counts.items()
        ]
    )
    assert to_sorted_tuples(
        order_curves.aggregate_by_time_class(orders_df), "measure", "time_class"
    ) == [
        *[
            (measure, time_class)
            for measure in ("party_size", "seated_guests")
            for time_class in range(4)
        ],
        *[("total_items", time_class) for time_class in range(3)],
        ("total_orders", 0),
    ]


def test_holiday_curves_cover_one_year_and_require_more_than_fifteen_orders_per_segment(
    spark: SparkSession,
) -> None:
    calendar_rows = [
        (FRIDAY, "06/14/2019"),
        (FATHERS_DAY, "Fathers Day - 2019"),
        (NEW_YEARS_EVE, "New Years Eve - 2018"),
        (EARLIER_FATHERS_DAY, "Fathers Day - 2018"),
    ]
    holidays_df = order_curves.holidays(
        spark.createDataFrame(calendar_rows, "business_date date, holiday_desc string")
    )
    order_counts = {FATHERS_DAY: 16, NEW_YEARS_EVE: 15, EARLIER_FATHERS_DAY: 30}
    orders_df = orders(
        spark,
        (17, {}),
        *[
            (count, {"business_date": day, "holiday": 1})
            for day, count in order_counts.items()
        ]
    )

    by_name_df = order_curves.aggregate_by_holiday_name(orders_df, holidays_df)
    assert to_sorted_tuples(by_name_df, "holiday_name", "busy", "n_orders") == [
        ("Fathers Day", True, 16),
        ("New Year", False, 15),
    ]
    by_segment_df = order_curves.aggregate_by_holiday_segment(
        orders_df, holidays_df
    ).filter("measure = 'total_items'")
    assert to_sorted_tuples(by_segment_df, "segment", "n_orders") == [
        ("busy_holiday", 16),
        ("non_holiday", 17),
    ]


def test_items_cooking_counts_unfinished_items_started_strictly_earlier(
    spark: SparkSession,
) -> None:
    item_rows = [
        (1, "FRY", at("18:00"), at("18:10")),
        (2, "FRY", at("18:00"), at("18:05")),
        (3, "GRILL", at("18:01"), at("18:20")),
        (4, "FRY", at("18:05"), at("18:06")),
    ]
    columns = ["line_id", "station_name", "cooking_at", "bumped_at"]
    entrees_df = create_df_with_overrides(
        spark, DEFAULT_ITEM, *[(1, dict(zip(columns, row))) for row in item_rows]
    ).drop("items_at_station")

    assert to_sorted_tuples(
        stations.count_items_cooking(entrees_df),
        "line_id",
        "items_at_station",
        "total_items",
    ) == [(4, 1, 2)]
    station_counts = to_sorted_tuples(
        stations.count_items_cooking_per_station(entrees_df),
        "line_id",
        "busy_station",
        "items_cooking",
    )
    assert station_counts == [(3, "FRY", 2), (4, "FRY", 1), (4, "GRILL", 1)]


def test_station_report_counts_null_ticket_times_but_excludes_them_from_mean(
    spark: SparkSession,
) -> None:
    items_df = create_df_with_overrides(
        spark,
        DEFAULT_ITEM,
        (2, {}),
        (1, {"ticket_time": None}),
        (1, {"holiday": 1, "ticket_time": 900}),
    )
    report = to_sorted_tuples(
        stations.compute_mean_times_by_load(items_df),
        "day_type",
        "items",
        "avg_ticket_time",
    )
    assert report == [("all", 4, 700), ("holiday", 1, 900), ("non_holiday", 3, 600)]


def test_station_medians_require_more_than_thirty_items_and_ignore_zero_standard_times(
    spark: SparkSession,
) -> None:
    items_df = create_df_with_overrides(
        spark,
        DEFAULT_ITEM,
        (11, {}),
        (20, {"sent_time": 0, "ticket_time": 720}),
        (30, {"holiday": 1}),
    )
    assert to_sorted_tuples(stations.compute_median_times_by_load(items_df)) == [
        ("FRY", 3, 0, 31, 15, 5, 12, 150)
    ]


@pytest.fixture
def kitchen(spark: SparkSession) -> DataFrame:
    station_names = ["BROILER", "FRY", "PIZZA / SALAD", "KMEXPO"]
    return labor.store_stations(
        spark.createDataFrame(
            [(1, name) for name in station_names], ["store_key", "station_name"]
        )
    )


def test_location_matching_prefers_simple_stations_and_is_scoped_to_store(
    spark: SparkSession, kitchen: DataFrame
) -> None:
    locations = ["Broil/Fry", "broil/fry", "salad", "salad fry", "kmexpo", None]
    shifts_df = spark.createDataFrame(
        [*[(1, name) for name in locations], (2, "fry")], ["store_key", "location_name"]
    )
    assert to_sorted_tuples(labor.audit_locations(shifts_df, kitchen)) == [
        (1, "", 1, False, None, None),
        (1, "broil/fry", 2, True, "BROILER|FRY", "FRY"),
        (1, "kmexpo", 1, False, None, None),
        (1, "salad", 1, True, "PIZZA / SALAD", "PIZZA / SALAD"),
        (1, "salad fry", 1, True, "FRY", "FRY"),
        (2, "fry", 1, False, None, None),
    ]


def test_station_labor_deduplicates_shifts_per_cook_and_station(
    spark: SparkSession, kitchen: DataFrame
) -> None:
    employee = {"store_key": 1, "business_date": FRIDAY, "employee_key": 1}
    prep_shift = {"employee_key": 2, "labor_category": "Prep", "location_name": "fry"}
    shifts_df = create_df_with_overrides(
        spark,
        employee | {"labor_category": "Cook", "location_name": "broil/fry"},
        (2, {}),
        (1, prep_shift),
    )
    labor_defaults = employee | {"labor_hour": 18, "labor_minutes": 60}
    cook_labor_df = create_df_with_overrides(
        spark,
        labor_defaults,
        (1, {}),
        (1, {"labor_minutes": -15}),
        (1, {"employee_key": 2, "labor_minutes": 30}),
    )

    hours_df = labor.convert_station_labor_to_hours(
        labor.station_labor(
            labor.match_shifts_to_stations(shifts_df, kitchen), cook_labor_df
        )
    )
    expected = [("BROILER", 0.75, 0), ("FRY", 1.25, 45)]
    assert (
        to_sorted_tuples(hours_df, "station_name", "station_hours", "primary_minutes")
        == expected
    )


def test_category_labor_filters_to_valid_stores_and_feed_date_range(
    spark: SparkSession,
) -> None:
    defaults = {
        "store_key": 1,
        "business_date": FRIDAY,
        "labor_category": "Cook",
        "hour_label": "12 AM",
    }
    row_overrides = [
        {},
        {"hour_label": "Unknown"},
        {"hour_label": "12 PM", "business_date": date(2018, 1, 10)},
        {"hour_label": "01 PM", "business_date": date(2019, 7, 11)},
        {"business_date": date(2018, 1, 9)},
        {"business_date": date(2019, 7, 12)},
        {"store_key": -1},
    ]
    labor_df = create_df_with_overrides(
        spark,
        defaults | {"labor_hours": Decimal("1.50")},
        *[(1, overrides) for overrides in row_overrides]
    )
    assert to_sorted_tuples(labor.category_labor(labor_df), "labor_hour") == [
        (None,),
        (0,),
        (12,),
        (13,),
    ]


def test_area_trends_use_store_area_as_of_each_business_date(
    spark: SparkSession,
) -> None:
    defaults = {
        "store_key": 1,
        "business_date": FRIDAY,
        "area_name": "East",
        "channel_name": "Delivery",
    }
    daily_df = create_df_with_overrides(
        spark,
        defaults
        | {"dessert_only_checks": 0, "num_orders": 10, "sales_amt": Decimal("1.00")},
        (1, {}),
        (1, {"store_key": 2, "num_orders": 20}),
        (1, {"store_key": 2, "business_date": SATURDAY, "num_orders": 60}),
        (1, {"business_date": SATURDAY, "area_name": "West", "num_orders": 7}),
        (1, {"store_key": 3, "area_name": None, "num_orders": 500}),
    )
    trend_df = channel_trends.area_means_by_period(channel_trends.area_totals(daily_df))
    assert to_sorted_tuples(
        trend_df, "grain", "area_name", "period_start", "delivery", "digital"
    ) == [
        ("day", "East", FRIDAY, 15, 0),
        ("day", "East", SATURDAY, 60, 0),
        ("day", "West", SATURDAY, 7, 0),
        ("month", "East", date(2019, 6, 1), 30, 0),
        ("month", "West", date(2019, 6, 1), 7, 0),
    ]
