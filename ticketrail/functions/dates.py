"""Column expressions for weekdays, months, dayparts and holidays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive day range (Monday is 1) and hour range for each daypart.
DAYPARTS = {
    "weekday_lunch": ((1, 5), (12, 13)),
    "weekday_dinner": ((1, 4), (18, 19)),
    "weekend_lunch": ((6, 7), (11, 13)),
    "weekend_dinner": ((5, 7), (18, 20)),
}

# Multi-day holidays: maps the substring their names share to the canonical name used in reports.
HOLIDAY_FAMILIES = {
    "New Years": "New Year",
    "Thanksgiving": "Thanksgiving",
    "Christmas": "Christmas",
}

# Holidays on which the restaurants run at capacity.
BUSY_HOLIDAYS = ("Mothers Day", "Christmas", "Valentines Day", "Fathers Day")

_YEAR_SUFFIX_LENGTH = len(" - 2019")


def day_name(day_of_week: Column) -> Column:
    """Return the English name for a weekday index (Monday is 0)."""
    return F.get(F.lit(list(DAY_NAMES)), day_of_week)


def day_number(day_name_col: str) -> Column:
    """Map a weekday name to a number from 1 (`Monday`) to 7 (`Sunday`), or null if there is no exact match."""
    return F.nullif(
        F.array_position(F.lit(list(DAY_NAMES)), F.col(day_name_col)), F.lit(0)
    ).cast("int")


def daypart(day: Column, hour: Column) -> Column:
    """Return the daypart for a day (Monday is 1) and hour, or null outside peak meal times."""
    return F.coalesce(
        *[
            F.when(day.between(*day_range) & hour.between(*hour_range), name)
            for name, (day_range, hour_range) in DAYPARTS.items()
        ]
    )


def month_name(date_col: str) -> Column:
    """Format a date as its month and year, such as `June, 2019`."""
    return F.date_format(date_col, "MMMM, yyyy")


def holiday_flag(description_col: str) -> Column:
    """Return 1 for holidays, else 0. The calendar describes regular days by date, so a slash means a non-holiday."""
    return F.expr(f"if(NOT contains({description_col}, '/'), 1, 0)")


def strict_holiday_flag(description_col: str) -> Column:
    """Return 1 for holidays, else 0, treating only zero-padded dates as regular days. Used by the station reports."""
    return F.expr(
        f"if({description_col} NOT RLIKE '^[0-9][0-9]/[0-9][0-9]/[0-9]', 1, 0)"
    )


def holiday_name(description_col: str) -> Column:
    """Return the holiday name without its year suffix, normalizing multi-day holidays to one canonical name."""
    name = F.expr(
        f"left({description_col}, length({description_col}) - {_YEAR_SUFFIX_LENGTH})"
    )
    return F.coalesce(
        *[
            F.when(name.contains(substring), canonical_name)
            for substring, canonical_name in HOLIDAY_FAMILIES.items()
        ],
        name,
    )
