"""Data quality and profiling jobs for the source tables and the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.flows.kitchen import Kitchen
from ticketrail.keys import STORE_KEYS
from ticketrail.operators.grouping import unpivot_measures, union_by_name
from ticketrail.operators.profiling import frequencies, histogram, profile_columns
from ticketrail.plans import audits
from ticketrail.plans.load import LOAD_COUNTS
from ticketrail.settings import DEFAULT_SETTINGS, Settings

DATED_SOURCES = (
    "kitchen_lines",
    "guest_checks",
    "labor_shifts",
    "employee_labor",
    "category_labor",
)


def cleaning_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, per store, the items that each cleaning step retains, leaves null or modifies."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    return audits.cleaning_steps(kitchen.timed_items, kitchen.repaired_items)


def source_coverage_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that each store's guest check and labor sources cover the dates of its kitchen data."""
    warehouse = settings.warehouse(spark, data_dir)
    sources = {name: warehouse.table(name) for name in DATED_SOURCES}
    return audits.source_coverage(
        sources, warehouse.table("calendar_days"), anchor="kitchen_lines"
    )


def filled_item_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each store's cleaned items: remaining nulls, distinct values, and extremes such as peak load."""
    columns = [
        "party_size",
        "quarter_hour",
        "ticket_seconds",
        "table_minutes",
        *LOAD_COUNTS,
    ]
    return profile_columns(
        Kitchen.open(spark, data_dir, settings).items_with_load, STORE_KEYS, columns
    )


def store_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build per-store histograms of ticket times, order times and on-site party sizes, to help choose caps."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    histogram_specs = [
        (kitchen.entrees, "ticket_seconds", 200),
        (kitchen.timed_orders, "order_seconds", 100),
        (kitchen.kept_order_times.filter("off_site = 0"), "party_size", 25),
    ]
    return union_by_name(
        histogram(
            df.withColumn("measure", F.lit(column)),
            [*STORE_KEYS, "measure"],
            column,
            bins,
        )
        for df, column, bins in histogram_specs
    )


def value_frequencies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-store frequency distributions of on-site party sizes, bottleneck stations and items by station."""
    kitchen = Kitchen.open(spark, data_dir, settings)
    order_dimensions = {
        "party_size": "if(off_site = 0, party_size, NULL)",
        "bottleneck_station": "bottleneck_station",
    }
    dimensions = [
        (kitchen.kept_order_times, order_dimensions),
        (kitchen.cleaned_items, {"station_name": "station_name"}),
    ]
    return union_by_name(
        frequencies(
            unpivot_measures(df, "dimension", "text", columns, "STRING"),
            [*STORE_KEYS, "dimension"],
            "text",
        )
        for df, columns in dimensions
    )


def approx_ticket_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute low-cost approximate ticket time percentiles per station and hour over the chain's full history."""
    return audits.sketch_ticket_times(Kitchen.open(spark, data_dir, settings).items)


def approx_product_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the distinct checks and store-days per product, to identify products too rare to analyze."""
    return audits.sketch_product_reach(
        settings.warehouse(spark, data_dir).table("kitchen_lines")
    )
