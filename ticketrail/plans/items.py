"""Build items from warehouse lines: one product at one station on one check, with check details and time features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions import clock
from ticketrail.functions.channels import off_site_flag
from ticketrail.functions.dates import day_name, holiday_flag
from ticketrail.keys import WAREHOUSE_CHECK_KEYS
from ticketrail.operators.grouping import aggregate_by_key, aggregate_for_join
from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec
from ticketrail.sources.schemas import WAREHOUSE_SCHEMAS

# Deduplicate on the kitchen's source columns. The two excluded columns are only ingestion metadata.
LINE_DEDUP_COLUMNS = [
    name
    for name in WAREHOUSE_SCHEMAS["kitchen_lines"].names
    if name not in ("line_id", "loaded_on")
]

# Menu codes for non-entree items, including the spelling variants found in the menu.
APPETIZER_CODES = ("APPETIZERS", "Appetizers")
MODIFIER_CODE = "MODIFIERS"

_LATEST_POSTING_SQL = "max_by(struct(channel_name, guest_count, table_open_minutes, open_hour, open_minute), txn_id)"


def deduplicate_lines(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate copied or resent lines, keeping the lowest `line_id`."""
    return aggregate_by_key(
        lines, [*LINE_DEDUP_COLUMNS, *extra_keys], line_id="min(line_id)"
    )


def get_latest_postings(checks: DataFrame) -> DataFrame:
    """Return the latest posting for each check. Reopened checks are posted more than once."""
    return aggregate_for_join(
        checks, WAREHOUSE_CHECK_KEYS, posting=_LATEST_POSTING_SQL
    ).select(*WAREHOUSE_CHECK_KEYS, "posting.*")


def extract_items(
    lines: DataFrame,
    checks: DataFrame,
    calendar: DataFrame,
    buckets: BucketSpec = NO_BUCKETS,
) -> DataFrame:
    """Return deduplicated lines that have a start time, slot, date and check, with three durations in seconds.

    If `buckets` co-locates each store-day's rows, one shuffle per table covers both deduplication and the join.
    """
    valid_lines = lines.filter(
        f"order_start_at IS NOT NULL AND time_key BETWEEN 1 AND {clock.SLOTS_PER_DAY}"
    )
    if buckets:
        extra_keys = [
            name
            for name in dict.fromkeys(["business_date", *buckets.keys])
            if name not in WAREHOUSE_CHECK_KEYS
        ]
        date_lookup = calendar.select("date_key", "business_date").distinct()
        join_keys = [*WAREHOUSE_CHECK_KEYS, *extra_keys]
        valid_lines, checks = (
            buckets.deal(df.join(F.broadcast(date_lookup), "date_key"))
            for df in (valid_lines, checks)
        )
        latest_postings = aggregate_by_key(
            checks, join_keys, posting=_LATEST_POSTING_SQL
        ).select(*join_keys, "posting.*")
        lines_with_checks = deduplicate_lines(valid_lines, extra_keys).join(
            latest_postings.hint("merge"), join_keys
        )
        joined = lines_with_checks.join(F.broadcast(calendar), date_lookup.columns)
    else:
        joined = (
            deduplicate_lines(valid_lines)
            .join(calendar, "date_key")
            .join(get_latest_postings(checks), WAREHOUSE_CHECK_KEYS)
        )
    return joined.withColumns(
        {
            "start_time": clock.slot_hhmm("time_key"),
            "ticket_time": clock.second_boundaries_between("normal_at", "bumped_at"),
            "cook_time": clock.second_boundaries_between("cooking_at", "bumped_at"),
            "order_time": clock.second_boundaries_between(
                "order_start_at", "bumped_at"
            ),
        }
    )


def with_menu_codes(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Add the product's menu categories, or null if the product is not in the menu."""
    return items.join(
        menu.select("product_key", "major_code_name", "minor_code_name"),
        "product_key",
        "left",
    )


def is_entree() -> Column:
    """Return a predicate that excludes appetizers and modifiers, which say little about when the meal arrives.

    Unknown codes are treated as entrees.
    """
    is_non_entree = F.col("major_code_name").isin(*APPETIZER_CODES) | (
        F.col("minor_code_name") == MODIFIER_CODE
    )
    return ~is_non_entree.eqNullSafe(True)


def with_time_of_week(df: DataFrame) -> DataFrame:
    """Add business-clock and weekday columns, derived only from `business_date` and `time_key`."""
    quarter_hour = clock.business_clock("time_key")
    return df.withColumns(
        {
            "quarter_hour": quarter_hour,
            "half_hour": clock.floor_to_half_hour(quarter_hour),
            "clock_hour": clock.floor_to_hour(quarter_hour),
            "day_of_week": F.weekday("business_date"),
            "is_weekday": F.expr("if(weekday(business_date) < 5, 1, 0)"),
        }
    )


def with_time_features(items: DataFrame) -> DataFrame:
    """Add the time of week, the minute used to group items into orders, and the holiday and off-site flags."""
    return with_time_of_week(items).withColumns(
        {
            "order_minute": clock.round_to_minute("order_start_at"),
            "holiday": holiday_flag("holiday_desc"),
            "off_site": off_site_flag("channel_name"),
        }
    )


def with_calendar_labels(items: DataFrame) -> DataFrame:
    """Add the slot label, the slot and half-hour start timestamps, the weekday name and the ISO week."""
    tick = clock.slot_tick("business_date", "time_key")
    return items.withColumns(
        {
            "slot_label": clock.format_hhmm("start_time"),
            "slot_start": clock.tick_to_timestamp(tick, clock.SECONDS_PER_QUARTER_HOUR),
            "half_hour_start": clock.tick_to_timestamp(
                F.floor(tick / 2), 2 * clock.SECONDS_PER_QUARTER_HOUR
            ),
            "day_name": day_name(F.weekday("business_date")),
            "iso_week": F.weekofyear("business_date"),
        }
    )
