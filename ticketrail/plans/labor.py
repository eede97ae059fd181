"""Labor extracts, matching of shift locations to stations, and labor hours per station."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ticketrail.functions.clock import parse_hour_label
from ticketrail.functions.stations import EXPO_STATION, matching_stations, station_entry
from ticketrail.keys import STORE_DAY_KEYS, LABOR_HOUR_KEYS, STORE_KEYS
from ticketrail.operators.grouping import aggregate_by_key, union_by_name
from ticketrail.operators.intervals import (
    IntervalCount,
    count_open_intervals,
    crowded_keys,
)
from ticketrail.sources.scope import Dates
from ticketrail.sources.scratch import materialize

# Date ranges for which each labor feed is complete.
SCHEDULE_DATES = Dates(date(2018, 1, 10), date(2019, 7, 11))
CATEGORY_LABOR_DATES = Dates(date(2018, 1, 10), date(2019, 7, 11))
EMPLOYEE_LABOR_DATES = Dates(date(2018, 1, 3), date(2019, 7, 11))

# Sentinel keys that the labor feed uses for hours not assigned to any store.
PLACEHOLDER_STORE_KEYS = (-1, -2)

COOK_CATEGORY = "Cook"

# Labor categories involved in preparing and serving a dish, keyed by their hours column.
SERVICE_CATEGORIES = {
    "cook_hours": COOK_CATEGORY,
    "prep_hours": "Prep",
    "server_hours": "Server",
    "runner_hours": "Runner",
    "expo_hours": "Expo",
    "bar_hours": "Bar",
}
STAFFING_MIX_COLUMNS = ["cook_hours", "prep_hours", "server_hours"]

# Labor hours are summed as integer hundredths, which is exact and several times faster than summing decimals.
LABOR_HUNDREDTHS_SQL = "CAST(labor_hours * 100 AS BIGINT) AS hundredths"


@dataclass(frozen=True)
class StaffingFilter:
    """Filter that holds staffing constant, using allowed values (`exactly`) and minimums (`at_least`) per column."""

    exactly: Mapping[str, Sequence[float]] = field(default_factory=dict)
    at_least: Mapping[str, float] = field(default_factory=dict)

    def condition(self) -> Column:
        """Return a predicate for rows that satisfy all staffing constraints."""
        condition = F.lit(True)
        for name, allowed_hours in self.exactly.items():
            condition &= F.col(name).isin(*allowed_hours)
        for name, min_hours in self.at_least.items():
            condition &= F.col(name) >= min_hours
        return condition


def schedule(shifts: DataFrame, date_range: Dates = SCHEDULE_DATES) -> DataFrame:
    """Return shifts in the date range that have a job and labor category, with scheduled start and end hours."""
    return (
        shifts.filter(date_range.condition())
        .filter("job_name IS NOT NULL AND labor_category IS NOT NULL")
        .selectExpr(
            "shift_id",
            "business_date",
            "store_key",
            "employee_key",
            "employee_num",
            "shift_name",
            "job_name",
            "labor_category",
            "location_name",
            "schedule_start",
            "schedule_end",
            "hour(schedule_start) AS start_hour",
            "hour(schedule_end) AS end_hour",
        )
    )


def category_labor(
    labor: DataFrame, date_range: Dates = CATEGORY_LABOR_DATES
) -> DataFrame:
    """Return category labor in the date range with a numeric hour, excluding placeholder stores."""
    return (
        labor.filter(
            date_range.condition() & ~F.col("store_key").isin(*PLACEHOLDER_STORE_KEYS)
        )
        .withColumn("labor_hour", parse_hour_label("hour_label"))
        .select(
            *STORE_DAY_KEYS, "labor_category", "hour_label", "labor_hour", "labor_hours"
        )
    )


def employee_labor(
    labor: DataFrame,
    date_range: Dates = EMPLOYEE_LABOR_DATES,
    category: str = COOK_CATEGORY,
) -> DataFrame:
    """Return employee labor minutes for one category in the date range, excluding rows without a job name."""
    return (
        labor.filter(date_range.condition() & (F.col("labor_category") == category))
        .filter("job_name IS NOT NULL")
        .select(
            *LABOR_HOUR_KEYS,
            "employee_key",
            "job_name",
            "labor_category",
            "labor_minutes",
        )
    )


def build_hours_sum_sql(condition: str) -> str:
    """Build SQL that sums `hundredths` over rows matching `condition` and converts the total to exact hours."""
    return f"CAST(sum(if({condition}, hundredths, 0)) * 0.01 AS DECIMAL(18, 2))"


def service_hours(labor: DataFrame) -> DataFrame:
    """Sum the hours worked in each of the `SERVICE_CATEGORIES` per store and hour."""
    service_labor = labor.filter(
        F.col("labor_category").isin(*SERVICE_CATEGORIES.values())
    )
    sum_exprs = {
        column: build_hours_sum_sql(f"labor_category = '{name}'")
        for column, name in SERVICE_CATEGORIES.items()
    }
    return aggregate_by_key(
        service_labor.selectExpr("*", LABOR_HUNDREDTHS_SQL),
        LABOR_HOUR_KEYS,
        **sum_exprs,
    )


def with_hourly_labor(
    df: DataFrame, hour_col: str, labor: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join labor on store, date and `hour_col`, filling missing numeric values with 0.

    Labor is recorded in wall-clock hours, so business hour 24 joins to hour 0 of the same business date.
    """
    join_keys = [*LABOR_HOUR_KEYS, *extra_keys]
    labor_exprs = [
        (
            f"coalesce({field.name}, 0) AS {field.name}"
            if isinstance(field.dataType, NumericType)
            else field.name
        )
        for field in labor.drop(*join_keys).schema
    ]
    joined = df.withColumn("labor_hour", F.expr(f"{hour_col} % 24")).join(
        labor, join_keys, "left"
    )
    return joined.selectExpr(*df.columns, *labor_exprs)


def store_stations(lines: DataFrame) -> DataFrame:
    """Return one row per store with a small array of its cooking `stations`, sorted by name."""
    distinct_stations = (
        lines.filter(F.col("station_name") != EXPO_STATION)
        .select(*STORE_KEYS, "station_name")
        .distinct()
    )
    return aggregate_by_key(
        distinct_stations,
        STORE_KEYS,
        stations=F.sort_array(F.collect_list(station_entry(F.col("station_name")))),
    )


def match_shifts_to_stations(shifts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per shift and station matching its location, flagging the last match as `is_primary`."""
    matches = matching_stations(F.col("location"), F.col("stations"))
    return (
        shifts.withColumn("location", F.lower("location_name"))
        .join(stations, STORE_KEYS)
        .select(
            *shifts.columns,
            F.posexplode(F.reverse(matches)).alias("from_last", "station_name"),
        )
        .selectExpr(*shifts.columns, "station_name", "from_last = 0 AS is_primary")
    )


def audit_locations(shifts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each store's distinct locations with their shift counts and any matching stations."""
    shift_locations = shifts.selectExpr(
        *STORE_KEYS, "coalesce(lower(location_name), '') AS location"
    )
    return (
        aggregate_by_key(shift_locations, [*STORE_KEYS, "location"], shifts="count(*)")
        .join(stations, STORE_KEYS, "left")
        .withColumn("matches", matching_stations(F.col("location"), F.col("stations")))
        .selectExpr(
            *STORE_KEYS,
            "location",
            "shifts",
            "coalesce(array_size(matches) > 0, false) AS matched",
            "nullif(array_join(matches, '|'), '') AS stations",
            "try_element_at(matches, -1) AS primary_station",
        )
    )


def station_labor(matched_shifts: DataFrame, cook_labor: DataFrame) -> DataFrame:
    """Sum cook labor `minutes` per hour and station, based on where each cook was scheduled that day.

    An employee who covers several stations is counted in full at each. `primary_minutes` includes only employees
    whose cook shift had the station as its primary station.
    """
    employee_day_keys = [*STORE_DAY_KEYS, "employee_key"]
    station_assignments = aggregate_by_key(
        matched_shifts,
        [*employee_day_keys, "station_name"],
        is_primary=f"bool_or(is_primary AND labor_category = '{COOK_CATEGORY}')",
    )
    return aggregate_by_key(
        cook_labor.fillna({"labor_minutes": 0}).join(
            station_assignments, employee_day_keys
        ),
        [*LABOR_HOUR_KEYS, "station_name"],
        minutes="sum(labor_minutes)",
        primary_minutes="sum(if(is_primary, labor_minutes, 0))",
    )


def convert_station_labor_to_hours(station_minutes: DataFrame) -> DataFrame:
    """Convert the total `minutes` from `station_labor` to `station_hours` for reporting."""
    return station_minutes.selectExpr(
        *LABOR_HOUR_KEYS,
        "station_name",
        "minutes / 60 AS station_hours",
        "primary_minutes",
    )


def get_primary_station_punches(
    shifts: DataFrame, stations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each shift's clock-in and clock-out at its primary station. Unknown dates get a null `business_date`."""
    primary_shifts = (
        match_shifts_to_stations(shifts, stations)
        .filter("is_primary")
        .join(calendar, "date_key", "left")
    )
    return primary_shifts.select(
        *STORE_DAY_KEYS, "station_name", "actual_start", "actual_end"
    )


def count_clocked_in_staff(orders: DataFrame, punches: DataFrame) -> DataFrame:
    """Count the employees clocked in at each order's start time, for every staffed station in its store."""
    staffed_stations = materialize(
        punches.select(*STORE_KEYS, "station_name").distinct(), "staffed-stations"
    )
    probes = orders.select("order_id", *STORE_DAY_KEYS, "order_start_at").join(
        staffed_stations, STORE_KEYS
    )
    dated_punches = punches.filter("business_date IS NOT NULL")
    staff_counts = count_open_intervals(
        probes,
        "order_start_at",
        dated_punches,
        ("actual_start", "actual_end"),
        STORE_DAY_KEYS,
        {"staff": IntervalCount(same=("station_name",))},
        include_start=True,
        crowded=crowded_keys(
            union_by_name(
                [probes.select(*STORE_DAY_KEYS), dated_punches.select(*STORE_DAY_KEYS)]
            ),
            STORE_DAY_KEYS,
        ),
    )
    return staff_counts.select("order_id", "station_name", *STORE_DAY_KEYS, "staff")


def with_staff_counts(orders: DataFrame, punches: DataFrame) -> DataFrame:
    """Add a `staff` map with the clocked-in headcount at each of the store's staffed stations, sorted by name."""
    staff_map_sql = (
        "map_from_entries(sort_array(collect_list(struct(station_name, staff))))"
    )
    order_keys = ["order_id", *STORE_DAY_KEYS]
    staff_counts = aggregate_by_key(
        count_clocked_in_staff(orders, punches), order_keys, staff=staff_map_sql
    )
    return orders.join(staff_counts, order_keys, "left").withColumn(
        "staff", F.coalesce("staff", F.create_map())
    )


def count_staffing_mixes(df: DataFrame, basis: str) -> DataFrame:
    """Count rows per store and combination of cook, prep and server hours."""
    return aggregate_by_key(
        df.withColumn("basis", F.lit(basis)),
        ["basis", *STORE_KEYS, *STAFFING_MIX_COLUMNS],
        n_rows="count(*)",
    )
