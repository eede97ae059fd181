"""Filter items for analysis and impute their party sizes, ticket times and table times."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.clock import add_seconds
from ticketrail.functions.dates import day_number
from ticketrail.functions.numbers import nan_to_null
from ticketrail.keys import CHECK_KEYS, STORE_KEYS, STORE_PRODUCT_KEYS
from ticketrail.operators import intervals
from ticketrail.operators.grouping import (
    aggregate_by_key,
    join_for_missing,
    union_by_name,
)
from ticketrail.operators.imputation import (
    FillStep,
    apply_fills,
    plan_fills,
    plan_fills_single_shuffle,
)
from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec


@dataclass(frozen=True)
class ValidityLimits:
    """Data quality thresholds for durations and product sample sizes.

    A ticket bumped within `ticket_seconds_above`, or in under `min_share_of_standard` of the dish's standard time,
    was cleared from the screen before it was cooked. A table outside `table_minutes` was opened or closed by mistake.
    A product with fewer than `min_product_items` in a store has too few observations for within-product comparisons.
    """

    ticket_seconds_above: int = 90
    min_share_of_standard: float = 0.3
    table_minutes: tuple[int, int] = (30, 300)
    min_product_items: int = 100


# Time groupings for imputation, from finest to coarsest. Holidays do not follow the usual day-of-week pattern.
_HOLIDAY_TIME_GROUPINGS = (("half_hour",), ("clock_hour",), ())
_WEEKLY_TIME_GROUPINGS = (
    ("day_of_week", "half_hour"),
    ("day_of_week", "clock_hour"),
    ("is_weekday", "half_hour"),
    ("is_weekday", "clock_hour"),
)

# Applied per store and product. As a final step, remaining nulls fall back to the dish's standard time.
TICKET_FILL_STEPS = (
    *(
        FillStep(keys, 25, 0.5, among={"holiday": 1})
        for keys in _HOLIDAY_TIME_GROUPINGS
    ),
    *(
        FillStep(keys, 25, 0.5, among={"holiday": 0}, within=_WEEKLY_TIME_GROUPINGS[-1])
        for keys in _WEEKLY_TIME_GROUPINGS
    ),
    *(
        FillStep(keys, 25, 0.5, within=_WEEKLY_TIME_GROUPINGS[-1])
        for keys in _WEEKLY_TIME_GROUPINGS
    ),
)
STANDARD_TIME_STEP = len(TICKET_FILL_STEPS) + 1
_TICKET_FILL_STEP_SQL = (
    f"coalesce(fill_step, if(sent_time IS NULL, NULL, {STANDARD_TIME_STEP}))"
)

# Applied per store and party size. Valid table times have low cardinality, so skewed keys need no splitting.
TABLE_FILL_STEPS = (
    *(
        FillStep(keys, 30, 0.7, among={"holiday": 1})
        for keys in _HOLIDAY_TIME_GROUPINGS
    ),
    *(FillStep(keys, 30, 0.7, among={"holiday": 0}) for keys in _WEEKLY_TIME_GROUPINGS),
    *(FillStep(keys, 25, 0.5) for keys in _WEEKLY_TIME_GROUPINGS),
    FillStep((), 20, 0.5),
    FillStep((), 5, 0.5),
)
_STORE_PARTY_KEYS = [*STORE_KEYS, "party_size"]


def with_is_open(df: DataFrame, store_hours: DataFrame, clock_column: str) -> DataFrame:
    """Add `is_open`, true when `clock_column` is within the store's known opening hours for that day of the week."""
    bounds = store_hours.select(
        *STORE_KEYS,
        (day_number("day_name") - 1).alias("day_of_week"),
        nan_to_null("open_clock").alias("open_clock"),
        nan_to_null("close_clock").alias("close_clock"),
    )
    return df.join(bounds, [*STORE_KEYS, "day_of_week"], "left").selectExpr(
        *df.columns,
        f"coalesce(open_clock <= {clock_column} AND {clock_column} < close_clock, false) AS is_open",
    )


def frequent_products(items: DataFrame, limits: ValidityLimits) -> DataFrame:
    """Return each store's products with at least `min_product_items` items, with the count as `product_items`."""
    counts = aggregate_by_key(items, STORE_PRODUCT_KEYS, product_items="count(*)")
    return counts.filter(f"product_items >= {limits.min_product_items}")


def estimate_party_sizes(items: DataFrame) -> DataFrame:
    """Estimate the party size of each check with a null `party_size`, assuming one guest per item."""
    return aggregate_by_key(
        items.filter("party_size IS NULL"),
        CHECK_KEYS,
        estimated_party="CAST(count(*) AS INT)",
    )


def fill_party_sizes(
    items: DataFrame, estimates: DataFrame, buckets: BucketSpec = NO_BUCKETS
) -> DataFrame:
    """Impute null `party_size` values from the output of `estimate_party_sizes`."""
    joined = join_for_missing(items, "party_size", estimates, CHECK_KEYS, buckets)
    return joined.withColumn(
        "party_size", F.coalesce("party_size", "estimated_party")
    ).drop("estimated_party")


def with_valid_durations(items: DataFrame, limits: ValidityLimits) -> DataFrame:
    """Add `ticket_seconds` and `table_minutes`, set to null where the recorded value violates `limits`."""
    is_too_short = (
        F.expr("try_divide(ticket_time, sent_time)") < limits.min_share_of_standard
    )
    ticket_seconds = F.expr(
        f"if(ticket_time > {limits.ticket_seconds_above}, CAST(ticket_time AS DOUBLE), NULL)"
    )
    table_minutes = F.expr("CAST(table_open_minutes AS DOUBLE)")
    return items.withColumns(
        {
            "ticket_seconds": F.when(is_too_short, None).otherwise(ticket_seconds),
            "table_minutes": F.when(
                table_minutes.between(*limits.table_minutes), table_minutes
            ),
        }
    )


def compute_ticket_fill_values(
    items: DataFrame, products: DataFrame, num_partitions: int = 0
) -> DataFrame:
    """Compute the ticket time to impute for each store, product and time of week.

    `products` is the materialized output of `frequent_products`. Only skewed keys, which are too large for a single
    task, are split by hour.
    """
    is_skewed = F.col("product_items") > intervals.SKEW_THRESHOLD_ROWS
    fills = plan_fills_single_shuffle(
        items.filter(~is_skewed),
        "ticket_seconds",
        STORE_PRODUCT_KEYS,
        TICKET_FILL_STEPS,
        num_partitions,
    )
    if products.filter(is_skewed).isEmpty():
        return fills
    return fills.unionByName(
        plan_fills(
            items.filter(is_skewed),
            "ticket_seconds",
            STORE_PRODUCT_KEYS,
            TICKET_FILL_STEPS,
        )
    )


def fill_ticket_times(
    items: DataFrame, fills: DataFrame, buckets: BucketSpec = NO_BUCKETS
) -> DataFrame:
    """Impute `ticket_seconds`, record the `ticket_fill_step`, and recompute the finish time as `repaired_bump_at`."""
    seconds = F.coalesce("ticket_seconds", "sent_time")
    imputed_columns = {
        "ticket_seconds": seconds,
        "ticket_fill_step": F.expr(_TICKET_FILL_STEP_SQL),
        "repaired_bump_at": add_seconds("normal_at", seconds),
    }
    return (
        apply_fills(items, "ticket_seconds", fills, buckets)
        .withColumns(imputed_columns)
        .drop("fill_step")
    )


def compute_table_fill_values(items: DataFrame) -> DataFrame:
    """Compute the table time to impute per store, party size and time of week. Checks are weighted by item count."""
    return plan_fills(
        items.filter("off_site = 0"),
        "table_minutes",
        _STORE_PARTY_KEYS,
        TABLE_FILL_STEPS,
    )


def fill_table_minutes(
    items: DataFrame, fills: DataFrame, buckets: BucketSpec = NO_BUCKETS
) -> DataFrame:
    """Impute `table_minutes` and record the `table_fill_step`. Off-site items use no table and keep their raw value."""
    imputed_columns = {
        "table_minutes": F.expr("if(off_site = 0, table_minutes, table_open_minutes)"),
        "table_fill_step": F.expr("if(off_site = 0, fill_step, 0)"),
    }
    return (
        apply_fills(items, "table_minutes", fills, buckets)
        .withColumns(imputed_columns)
        .drop("fill_step")
    )


def compare_fill_statistics(items: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Return one row per missing ticket or table time, with each statistic's imputed value as `by_<statistic>`."""
    stat_columns = {f"by_{statistic}": statistic for statistic in statistics}

    def impute_null_rows(
        df: DataFrame, column: str, keys: Sequence[str], steps: Sequence[FillStep]
    ) -> DataFrame:
        fills = plan_fills(df, column, keys, steps, "line_id", stat_columns)
        join_keys = fills.drop("fill_step", *stat_columns).columns
        return (
            df.filter(f"{column} IS NULL")
            .join(fills, join_keys, "left")
            .withColumn("column_name", F.lit(column))
        )

    fallbacks = {
        "fill_step": F.expr(_TICKET_FILL_STEP_SQL),
        **{name: F.coalesce(name, "sent_time") for name in stat_columns},
    }
    tickets = impute_null_rows(
        items, "ticket_seconds", STORE_PRODUCT_KEYS, TICKET_FILL_STEPS
    ).withColumns(fallbacks)
    tables = impute_null_rows(
        items.filter("off_site = 0"),
        "table_minutes",
        _STORE_PARTY_KEYS,
        TABLE_FILL_STEPS,
    )
    return union_by_name(
        df.select("column_name", "line_id", *STORE_KEYS, "fill_step", *stat_columns)
        for df in (tickets, tables)
    )
