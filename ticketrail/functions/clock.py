"""Wall-clock and business-clock arithmetic.

All timestamps are local wall-clock times without a time zone. They are never converted to instants, so results do not
depend on the session time zone or on daylight saving time.

A *tick* is the index of a fixed-length wall-clock interval, such as a minute or quarter hour, since the 1970 epoch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_QUARTER_HOUR = 15 * SECONDS_PER_MINUTE
SLOTS_PER_DAY = 96

# Times from midnight through this hour (inclusive) belong to the previous business date.
ROLLOVER_HOUR = 4


def floor_to_tick(timestamp_col: str, tick_seconds: int) -> Column:
    """Return the last tick that starts at or before the timestamp."""
    return F.expr(f"floor(unix_timestamp({timestamp_col}) / {tick_seconds})")


def ceil_to_tick(timestamp_col: str, tick_seconds: int) -> Column:
    """Return the first tick that starts at or after the timestamp."""
    return F.expr(
        f"floor(unix_timestamp({timestamp_col} - INTERVAL 1 MICROSECOND) / {tick_seconds}) + 1"
    )


def tick_to_timestamp(tick: Column, tick_seconds: int) -> Column:
    """Return the start timestamp of a tick."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr(f"INTERVAL {tick_seconds} SECONDS") * tick
    )


def truncate_to_minute(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its minute."""
    return tick_to_timestamp(
        floor_to_tick(timestamp_col, SECONDS_PER_MINUTE), SECONDS_PER_MINUTE
    )


def round_to_minute(timestamp_col: str) -> Column:
    """Round a timestamp to the nearest minute using half-even rounding."""
    half_up = f"floor((unix_timestamp({timestamp_col}) + 30) / 60)"
    half_down = (
        f"floor((unix_timestamp({timestamp_col} - INTERVAL 1 MICROSECOND) + 30) / 60)"
    )
    return tick_to_timestamp(
        F.expr(f"if({half_up} % 2 = 0, {half_up}, {half_down})"), SECONDS_PER_MINUTE
    )


def second_boundaries_between(start_col: str, end_col: str) -> Column:
    """Return the signed difference after truncating both timestamps to whole seconds: 0.9 to 1.1 gives 1."""
    return F.expr(f"unix_timestamp({end_col}) - unix_timestamp({start_col})")


def whole_seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed elapsed time, truncated toward zero to whole seconds: 0.9 to 1.1 gives 0."""
    return F.expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def add_seconds(timestamp_col: str, seconds: Column) -> Column:
    """The timestamp plus a possibly fractional number of seconds, cut down to microseconds."""
    return F.col(timestamp_col) + F.expr("INTERVAL 1 MICROSECOND") * F.floor(
        seconds * 1_000_000
    )


def business_timestamp(date_col: str, hour_col: str, minute_col: str) -> Column:
    """Build a timestamp from a business date and a wall-clock hour and minute, accounting for day rollover."""
    epoch_day = f"unix_date({date_col}) + if({hour_col} <= {ROLLOVER_HOUR}, 1L, 0L)"
    return tick_to_timestamp(
        F.expr(f"(({epoch_day}) * 24 + {hour_col}) * 60 + {minute_col}"),
        SECONDS_PER_MINUTE,
    )


def slot_tick(date_col: str, time_key_col: str) -> Column:
    """Return the quarter-hour tick for a business date and slot. Time key 1 is 00:00 and 96 is 23:45."""
    epoch_day = f"unix_date({date_col}) + if(({time_key_col} - 1) div 4 <= {ROLLOVER_HOUR}, 1L, 0L)"
    return F.expr(f"({epoch_day}) * {SLOTS_PER_DAY} + {time_key_col} - 1")


def slot_hhmm(time_key_col: str) -> Column:
    """Return a slot's start time as an HHMM integer: key 1 gives 0 and key 72 gives 1745."""
    return F.expr(
        f"CAST(({time_key_col} - 1) div 4 * 100 + ({time_key_col} - 1) % 4 * 15 AS INT)"
    )


def format_hhmm(hhmm_col: str) -> Column:
    """Format an HHMM integer as an `HH:MM` string: 915 gives `09:15`."""
    return F.expr(
        f"concat(lpad({hhmm_col} div 100, 2, '0'), ':', lpad({hhmm_col} % 100, 2, '0'))"
    )


def wall_clock(time_key_col: str) -> Column:
    """Return a slot's start time in decimal hours, from 0 to 23.75."""
    return F.expr(f"({time_key_col} - 1) / 4")


def business_clock(time_key_col: str) -> Column:
    """Return a slot's start in decimal hours that extend past midnight: 00:45 is 24.75, 04:00 is 28, 04:15 is 4.25."""
    hours = f"({time_key_col} - 1) / 4"
    return F.expr(f"{hours} + if({hours} <= {ROLLOVER_HOUR}, 24, 0)")


def floor_to_half_hour(decimal_hours: Column) -> Column:
    """Round decimal hours down to the half hour."""
    return F.floor(decimal_hours * 2) / 2


def floor_to_hour(decimal_hours: Column) -> Column:
    """Round decimal hours down to the whole hour."""
    return F.floor(decimal_hours).cast("int")


def is_on_the_hour(decimal_hours: Column, every: int = 1) -> Column:
    """Return whether decimal hours are a multiple of `every` hours. Used for axis labels in weekly tables."""
    return decimal_hours % every == 0


def parse_hour_label(label_col: str) -> Column:
    """Parse a label such as `12 AM`, `1 PM` or `01 PM` into an hour from 0 to 23, or null if it is invalid."""
    digits = f"replace(left({label_col}, 2), ' ', '')"
    hour = f"try_cast({digits} AS INT) % 12 + if(contains({label_col}, 'PM'), 12, 0)"
    return F.when(F.expr(digits).rlike(r"\A(0?[1-9]|1[0-2])\z"), F.expr(hour))
