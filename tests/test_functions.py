"""Boundary-value tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tests.support import at
from ticketrail.functions import channels, clock, dates, numbers, stations


def evaluate_expression(
    spark: SparkSession, schema: str, rows: list, expression: Column
) -> list:
    inputs = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        spark.createDataFrame(inputs, schema)
        .coalesce(1)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


CASES = {
    "business clock rolls over through 04:00": (
        "x int",
        lambda: clock.business_clock("x"),
        {1: 24.0, 4: 24.75, 17: 28.0, 18: 4.25, 72: 17.75, 96: 23.75},
    ),
    "slot as HHMM": (
        "x int",
        lambda: clock.slot_hhmm("x"),
        {1: 0, 4: 45, 38: 915, 72: 1745},
    ),
    "HHMM as text": (
        "x int",
        lambda: clock.format_hhmm("x"),
        {0: "00:00", 915: "09:15", 1745: "17:45"},
    ),
    "slot start rolls over until 05:00": (
        "day date, x int",
        lambda: clock.tick_to_timestamp(
            clock.slot_tick("day", "x"), clock.SECONDS_PER_QUARTER_HOUR
        ),
        {(date(2019, 6, 13), 20): at("04:45"), (date(2019, 6, 14), 21): at("05:00")},
    ),
    "half minutes go to the even minute": (
        "x timestamp_ntz",
        lambda: clock.round_to_minute("x"),
        {
            at("10:00:29.999999"): at("10:00"),
            at("10:00:30"): at("10:00"),
            at("10:00:30.000001"): at("10:01"),
            at("10:01:30"): at("10:02"),
            at("02:30:40", "2019-03-10"): at("02:31", "2019-03-10"),
            None: None,
        },
    ),
    "minutes are cut down": (
        "x timestamp_ntz",
        lambda: clock.truncate_to_minute("x"),
        {at("10:00:59.9"): at("10:00")},
    ),
    "second boundaries crossed": (
        "a timestamp_ntz, b timestamp_ntz",
        lambda: clock.second_boundaries_between("a", "b"),
        {
            (at("00:00:00.9"), at("00:00:01.1")): 1,
            (at("00:00:05"), at("00:00:00.9")): -5,
            (at("01:30", "2019-03-10"), at("03:30", "2019-03-10")): 7200,
            (at("00:00"), None): None,
        },
    ),
    "elapsed seconds are cut toward zero": (
        "a timestamp_ntz, b timestamp_ntz",
        lambda: clock.whole_seconds_between("a", "b"),
        {
            (at("00:00:00.9"), at("00:00:01.1")): 0,
            (at("00:00:05"), at("00:00:00.1")): -4,
        },
    ),
    "added seconds are cut down to microseconds": (
        "a timestamp_ntz, b double",
        lambda: clock.add_seconds("a", F.col("b")),
        {
            (at("10:00"), 1 / 128): at("10:00:00.007812"),
            (at("10:00"), -60.0): at("09:59"),
            (at("10:00"), None): None,
        },
    ),
    "hour labels": (
        "x string",
        lambda: clock.parse_hour_label("x"),
        {"12 AM": 0, "1 AM": 1, "12 PM": 12, "01 PM": 13, "11 PM": 23, "6 pm": 6}
        | dict.fromkeys(
            ["13 PM", "0 AM", "1PM", "1\n", "+1", "١ PM", "Unknown", "", None]
        ),
    ),
    "holidays": (
        "x string",
        lambda: dates.holiday_flag("x"),
        {"06/14/2019": 0, "6/7/2019": 0, None: 0, "Easter - 2019": 1, "": 1},
    ),
    "holidays by the strict rule": (
        "x string",
        lambda: dates.strict_holiday_flag("x"),
        {"06/14/2019": 0, "6/7/2019": 1, None: 0, "Easter - 2019": 1},
    ),
    "holiday names": (
        "x string",
        lambda: dates.holiday_name("x"),
        {
            "New Years Eve - 2018": "New Year",
            "Day After Thanksgiving - 2018": "Thanksgiving",
            "christmas - 2018": "christmas",
            "Fiesta": "",
        },
    ),
    "day numbers": (
        "x string",
        lambda: dates.day_number("x"),
        {"Monday": 1, "Sunday": 7, "MONDAY": None, None: None},
    ),
    "Friday is a weekday at lunch only": (
        "day int, hour int",
        lambda: dates.daypart(F.col("day"), F.col("hour")),
        {
            (5, 12): "weekday_lunch",
            (5, 20): "weekend_dinner",
            (4, 19): "weekday_dinner",
            (7, 11): "weekend_lunch",
        }
        | {(4, 20): None, (5, 11): None},
    ),
    "unknown channels hold no table": (
        "x string",
        lambda: channels.off_site_flag("x"),
        {"Patio": 0, "Delivery": 1, "patio": 1, None: 1},
    ),
    "unknown channels sell on the premises": (
        "x string",
        lambda: channels.channel_type("x"),
        {"Digital": "Off-Premise", "Kiosk": "On-Premise"},
    ),
    "believable party sizes": (
        "channel string, guests int",
        lambda: channels.valid_party_size("channel", "guests"),
        {
            ("Bar", 3): 3,
            (None, 3): 3,
            ("Bar", 0): None,
            ("Bar", None): None,
            ("Delivery", 3): None,
        },
    ),
    "exact halves of a quotient go to even": (
        "a long, b long",
        lambda: numbers.rounded_quotient(F.col("a"), F.col("b"), 1),
        {
            (3, 60): 0.0,
            (9, 60): 0.2,
            (15, 60): 0.2,
            (21, 60): 0.4,
            (-9, 60): -0.2,
            (1, 0): None,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark: SparkSession, case: str) -> None:
    schema, build_expression, expected = CASES[case]
    assert evaluate_expression(
        spark, schema, list(expected), build_expression()
    ) == list(expected.values())


def test_location_matches_all_simple_stations_or_falls_back_to_first_combined_station(
    spark: SparkSession,
) -> None:
    station_names = ["APPS / PIZZA", "BROILER", "FRY", "PIZZA / SALAD"]
    station_entries = F.array(
        *[stations.station_entry(F.lit(name)) for name in station_names]
    )
    expected = {
        "broil/fry": ["BROILER", "FRY"],
        "salad 2": ["PIZZA / SALAD"],
        "pizza": ["APPS / PIZZA"],
        "fry salad": ["FRY"],
        "wrapper": ["APPS / PIZZA"],
        "dish": [],
        None: [],
    }
    actual = evaluate_expression(
        spark,
        "x string",
        list(expected),
        stations.matching_stations(F.col("x"), station_entries),
    )
    assert actual == list(expected.values())
