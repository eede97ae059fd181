"""Group comparable entrees, summarize their ticket time distributions and trim outliers."""

from pyspark.sql import DataFrame

from ticketrail.keys import STORE_KEYS, STORE_PRODUCT_KEYS
from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.operators.quantiles import describe_by_key
from ticketrail.operators.trimming import TrimResult, TrimRules, trim_outliers

MIN_TICKET_SECONDS = 60

# Minimum items in a given weekday or weekend hour for a product to form its own comparison group.
PRODUCT_GROUP_ITEM_THRESHOLD = 200

# Minimum items in a menu category for the lower tail of its distribution to be reliable.
TAIL_ITEM_THRESHOLD = 150

PERCENTILES = {
    "p0_5": 0.005,
    "p2_5": 0.025,
    "p5": 0.05,
    "p95": 0.95,
    "p97_5": 0.975,
    "p99_5": 0.995,
}

TIER_KEYS = [*STORE_KEYS, "tier"]
GROUP_KEYS = ["category", "day_kind", "clock_hour"]

_PRODUCT_HOUR_KEYS = [*STORE_PRODUCT_KEYS, "is_weekday", "clock_hour"]


def best_sellers(entrees: DataFrame) -> DataFrame:
    """Return the product-hour combinations with enough non-holiday items to form their own group."""
    non_holiday_entrees = entrees.filter(
        f"holiday = 0 AND ticket_seconds >= {MIN_TICKET_SECONDS}"
    )
    return aggregate_by_key(
        non_holiday_entrees,
        _PRODUCT_HOUR_KEYS,
        own_group=f"count(*) >= {PRODUCT_GROUP_ITEM_THRESHOLD}",
    ).filter("own_group")


def assign_tiers(entrees: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Assign each item to a group: by product (tier 1), by menu category (2), or by menu category on holidays (3)."""
    return (
        entrees.filter(f"ticket_seconds >= {MIN_TICKET_SECONDS}")
        .join(product_groups, _PRODUCT_HOUR_KEYS, "left")
        .selectExpr(
            *entrees.columns,
            "CASE WHEN holiday = 1 THEN 3 WHEN own_group THEN 1 ELSE 2 END AS tier",
        )
        .selectExpr(
            "*",
            "if(tier = 1, CAST(product_key AS STRING), concat(major_code_name, minor_code_name)) AS category",
            "CASE WHEN tier = 3 THEN 'holiday' WHEN is_weekday = 1 THEN 'weekday' ELSE 'weekend' END AS day_kind",
        )
        .filter("category IS NOT NULL")
    )


def compute_ticket_distribution(tiered_entrees: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and tail percentiles of ticket time per group."""
    return describe_by_key(
        tiered_entrees, [*TIER_KEYS, *GROUP_KEYS], "ticket_seconds", PERCENTILES
    ).selectExpr(
        *TIER_KEYS,
        *GROUP_KEYS,
        "n_rows AS items",
        *[
            f"{statistic} AS {statistic}_seconds"
            for statistic in ("mean", "sd", "min", "max")
        ],
        *PERCENTILES,
    )


def trim_ticket_outliers(
    tiered_entrees: DataFrame, rules: TrimRules = TrimRules()
) -> TrimResult:
    """Trim ticket time outliers in each group, evaluating the stopping condition per store and tier."""
    return trim_outliers(
        tiered_entrees,
        "ticket_seconds",
        TIER_KEYS,
        GROUP_KEYS,
        f"if(tier = 1, 0, {TAIL_ITEM_THRESHOLD})",
        rules,
    )
