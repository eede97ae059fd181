"""Flow that extracts entrees from kitchen lines and enriches them with station load and labor."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.base import Flow, built_once, overridable_table
from ticketrail.flows.labor import Labor
from ticketrail.keys import WAREHOUSE_CHECK_KEYS
from ticketrail.operators.intervals import crowded_keys
from ticketrail.plans import efficiency, stations
from ticketrail.sources.buckets import BucketSpec, choose_day_buckets
from ticketrail.sources.schemas import STATION_ITEMS_SCHEMA
from ticketrail.sources.scope import Dates
from ticketrail.sources.scratch import materialize
from ticketrail.sources.warehouse import Warehouse


class Stations(Flow):
    """Builds the station item tables for the selected stores and dates, using raw times without imputation."""

    @property
    def dates(self) -> Dates:
        """Business date range of the station and efficiency reports."""
        return self.settings.station_dates

    @built_once
    def labor(self) -> Labor:
        """Labor flow for the same stores and dates."""
        return Labor(replace(self.warehouse, dates=self.dates), self.settings)

    @built_once
    def buckets(self) -> BucketSpec:
        """Store-day bucket spec for extracting and counting entrees."""
        return choose_day_buckets(self._within_dates.table("kitchen_lines"), "date_key")

    @built_once
    def entrees(self) -> DataFrame:
        """Guest entrees prepared at cooking stations."""
        table_names = (
            "kitchen_lines",
            "guest_checks",
            "employee_meals",
            "calendar_days",
        )
        return stations.extract_guest_entrees(
            *map(self._within_dates.table, table_names), self.buckets
        )

    @built_once
    def ranked_entrees(self) -> DataFrame:
        """Entrees ranked by duration within each order."""
        skewed_checks_df = crowded_keys(
            self._within_dates.table("kitchen_lines"), WAREHOUSE_CHECK_KEYS
        )
        return stations.with_duration_ranks(
            self.entrees, has_huge_checks=skewed_checks_df is not None
        )

    @built_once
    def cooking(self) -> DataFrame:
        """Entrees with only the columns needed to count concurrent items."""
        projected_df = self.entrees.select(
            *stations.ITEM_COLUMNS, *stations.COOKING_INTERVAL_COLUMNS
        )
        return materialize(projected_df, "station-items", buckets=self.buckets)

    @overridable_table("station_items", STATION_ITEMS_SCHEMA)
    def counted(self) -> DataFrame:
        """Entrees that arrived at a busy station, with the number of items cooking concurrently."""
        return stations.count_items_cooking(self.cooking)

    @built_once
    def with_service_hours(self) -> DataFrame:
        """Counted entrees with the store's labor hours per service category."""
        counted_df, hours_df = run_concurrently(
            self.spark, lambda: self.counted, lambda: self.labor.service_hours
        )
        return efficiency.with_service_hours(
            efficiency.with_duration_minutes(counted_df), hours_df
        )

    @built_once
    def with_station_labor(self) -> DataFrame:
        """Counted entrees with the labor at their station."""
        counted_df, station_labor_df = run_concurrently(
            self.spark, lambda: self.counted, lambda: self.labor.station_labor
        )
        return efficiency.with_station_labor(
            efficiency.with_duration_minutes(counted_df), station_labor_df
        )

    @built_once
    def with_all_labor(self) -> DataFrame:
        """Counted entrees with both station labor and service hours."""
        items_df, hours_df = run_concurrently(
            self.spark,
            lambda: self.with_station_labor,
            lambda: self.labor.service_hours,
        )
        return efficiency.with_service_hours(items_df, hours_df)

    @built_once
    def _within_dates(self) -> Warehouse:
        return self.warehouse.between(self.dates)
