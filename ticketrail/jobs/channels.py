"""Jobs that aggregate orders and sales by channel from the daily order files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.concurrency import run_concurrently
from ticketrail.keys import STORE_DAY_KEYS, STORE_KEYS
from ticketrail.plans import channel_trends as trends
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.scope import Dates
from ticketrail.sources.scratch import materialize
from ticketrail.sources.warehouse import Warehouse


def daily_channel_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum orders and sales per store, day and channel, excluding banquets, the café and dessert-only checks."""
    return trends.channel_totals(_read_daily_orders(spark, data_dir, settings))


def daily_channel_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = trends.DAILY_TREND_DATES,
) -> DataFrame:
    """Compute daily orders per channel, averaged across stores."""
    totals_df = daily_channel_totals(spark, data_dir, settings).filter(
        dates.condition()
    )
    return trends.mean_per_channel(totals_df, ["business_date"])


def monthly_channel_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = trends.MONTHLY_TREND_DATES,
) -> DataFrame:
    """Compute chain-wide mean daily orders and sales per channel by month, including the to-go share."""
    return trends.chain_monthly_means(
        daily_channel_totals(spark, data_dir, settings).filter(dates.condition())
    )


def store_monthly_channel_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each store's mean daily orders per channel by month."""
    return trends.monthly_means(
        daily_channel_totals(spark, data_dir, settings), STORE_KEYS
    )


def area_channel_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare management areas by their mean orders per channel, by day and by month."""
    return trends.area_means_by_period(
        trends.area_totals(_read_daily_orders(spark, data_dir, settings))
    )


def area_store_daily_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily orders per channel by area and store, to show which stores drive an area's trend."""
    return trends.mean_per_channel(
        trends.area_totals(_read_daily_orders(spark, data_dir, settings)),
        ["area_name", *STORE_DAY_KEYS],
    )


def top_reporting_stores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = 100,
) -> DataFrame:
    """Return the stores with the most complete daily channel history."""
    return trends.top_stores_by_history(
        daily_channel_totals(spark, data_dir, settings), limit
    )


def off_premise_share_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    more_files: Sequence[str] = (),
) -> DataFrame:
    """Rank stores by off-premise share, and write the ranking and their monthly channel mix as CSV.

    `more_files` are additional daily order files to union with the warehouse table. They must not duplicate its rows.
    """
    outputs = Outputs(spark, output_dir, data_dir, stores=settings.stores)
    totals_df = trends.channel_totals(
        _read_daily_orders(spark, data_dir, settings, more_files)
    )
    shares_df = materialize(trends.off_premise_shares(totals_df), "off-premise-shares")
    channel_mix_df = trends.monthly_means(totals_df, STORE_KEYS)
    run_concurrently(
        spark,
        lambda: outputs.write_csv(
            "off_premise_share",
            shares_df,
            [F.desc_nulls_last("order_share"), *STORE_KEYS],
        ),
        lambda: outputs.write_csv(
            "store_monthly_channel_mix", channel_mix_df, [*STORE_KEYS, "month_start"]
        ),
    )
    return shares_df


def _read_daily_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    more_files: Sequence[str] = (),
) -> DataFrame:
    return Warehouse(spark, data_dir, settings.stores).table(
        "daily_channel_orders", more_files
    )
