"""Order and sales trends by channel, including off-premise shares."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.channels import (
    OFF_PREMISE,
    ON_PREMISE,
    ANCILLARY_CHANNELS,
    channel_type,
    reporting_channel,
)
from ticketrail.functions.dates import month_name
from ticketrail.keys import STORE_DAY_KEYS, STORE_KEYS
from ticketrail.operators.grouping import aggregate_by_key, unpivot_measures, top_n
from ticketrail.sources.scope import Dates

# Maps each trend table column to its reporting channel.
TREND_CHANNELS = {
    "delivery": "Delivery",
    "digital": "Digital",
    "on_premise": ON_PREMISE,
    "to_go": "To Go Sales",
}

DAILY_TREND_DATES = Dates(date(2018, 1, 1))
MONTHLY_TREND_DATES = Dates(date(2017, 1, 1), date(2019, 6, 30))
MONEY_TYPE = "DECIMAL(28, 2)"
MONTH_START = "trunc(business_date, 'month')"


def select_regular_sales(daily_sales: DataFrame) -> DataFrame:
    """Filter out dessert-only and ancillary sales, fill null amounts with 0, and add `channel` and `channel_type`."""
    return (
        daily_sales.filter("coalesce(dessert_only_checks, 0) = 0")
        .filter(~F.col("channel_name").isin(*ANCILLARY_CHANNELS))
        .fillna({"num_orders": 0, "sales_amt": 0})
        .withColumns(
            {
                "channel": reporting_channel("channel_name"),
                "channel_type": channel_type("channel_name"),
            }
        )
    )


def channel_totals(daily_sales: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact order and sales totals per store, day and reporting channel."""
    return aggregate_by_key(
        select_regular_sales(daily_sales),
        [*extra_keys, *STORE_DAY_KEYS, "channel", "channel_type"],
        num_orders="sum(num_orders)",
        sales_amt=f"CAST(sum(sales_amt) AS {MONEY_TYPE})",
    )


def area_totals(daily_sales: DataFrame) -> DataFrame:
    """Compute channel totals, additionally grouped by the management area recorded on each row."""
    return channel_totals(daily_sales.filter("area_name IS NOT NULL"), ["area_name"])


def _conditional_mean_sql(condition: str, amount: str) -> str:
    """Build SQL for the unrounded mean of the matching rows, computed from their exact sum, or 0 if none match."""
    return f"coalesce(try_divide(CAST(sum(if({condition}, {amount}, 0)) AS DOUBLE), count_if({condition})), 0)"


def mean_per_channel(
    totals: DataFrame, keys: Sequence[str], amount: str = "num_orders"
) -> DataFrame:
    """Compute the mean store-day `amount` per key, with one column per trend channel."""
    mean_exprs = {
        column: _conditional_mean_sql(f"channel = '{channel}'", amount)
        for column, channel in TREND_CHANNELS.items()
    }
    return aggregate_by_key(totals, keys, **mean_exprs)


def monthly_means(
    totals: DataFrame, keys: Sequence[str], amount: str = "num_orders"
) -> DataFrame:
    """Compute `mean_per_channel` for each calendar month."""
    monthly = mean_per_channel(
        totals.selectExpr("*", f"{MONTH_START} AS month_start"),
        [*keys, "month_start"],
        amount,
    )
    return monthly.select(
        *keys,
        "month_start",
        month_name("month_start").alias("month_name"),
        *TREND_CHANNELS,
    )


def chain_monthly_means(totals: DataFrame) -> DataFrame:
    """Compute chain-wide mean daily orders and sales per channel and month, plus the to-go share."""
    unpivoted = unpivot_measures(
        totals,
        "measure",
        "amount",
        {"orders": "num_orders", "sales": "sales_amt"},
        MONEY_TYPE,
    )
    share_expr = f"try_divide(to_go, {' + '.join(TREND_CHANNELS)}) AS to_go_share"
    return monthly_means(unpivoted, ["measure"], "amount").selectExpr("*", share_expr)


def area_means_by_period(totals: DataFrame) -> DataFrame:
    """Compute each area's mean orders per channel at daily and monthly grain."""
    periods = unpivot_measures(
        totals,
        "grain",
        "period_start",
        {"day": "business_date", "month": MONTH_START},
        "DATE",
    )
    return mean_per_channel(periods, ["grain", "area_name", "period_start"])


def off_premise_shares(totals: DataFrame) -> DataFrame:
    """Compute each store's off-premise share of orders and sales, from both means and sums.

    `order_share` and `sales_share` use the per-row mean of each channel type. They understate the share because
    off-premise has up to three rows per day and on-premise has one. The `*_share_of_sums` columns avoid this bias.
    """
    is_off_premise = f"channel_type = '{OFF_PREMISE}'"
    is_on_premise = f"channel_type = '{ON_PREMISE}'"
    mean_exprs = {
        "off_orders": _conditional_mean_sql(is_off_premise, "num_orders"),
        "on_orders": _conditional_mean_sql(is_on_premise, "num_orders"),
        "off_sales": _conditional_mean_sql(is_off_premise, "sales_amt"),
        "on_sales": _conditional_mean_sql(is_on_premise, "sales_amt"),
    }
    sum_share_exprs = {
        name: f"try_divide(CAST(sum(if({is_off_premise}, {amount}, 0)) AS DOUBLE), sum({amount}))"
        for name, amount in {
            "order_share_of_sums": "num_orders",
            "sales_share_of_sums": "sales_amt",
        }.items()
    }
    return aggregate_by_key(
        totals, STORE_KEYS, **mean_exprs, **sum_share_exprs
    ).selectExpr(
        *STORE_KEYS,
        *mean_exprs,
        "try_divide(off_orders, off_orders + on_orders) AS order_share",
        "try_divide(off_sales, off_sales + on_sales) AS sales_share",
        *sum_share_exprs,
    )


def top_stores_by_history(totals: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` stores with the most rows in `totals`."""
    counts = aggregate_by_key(totals, STORE_KEYS, n_rows="count(*)")
    return top_n(counts, [F.desc("n_rows"), *STORE_KEYS], limit).select(
        *STORE_KEYS, "place", "n_rows"
    )
