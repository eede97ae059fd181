"""Flow that aggregates the three labor feeds into hours per store, hour, category and station."""

from pyspark.sql import DataFrame

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.base import Flow, built_once, overridable_table
from ticketrail.keys import STORE_KEYS
from ticketrail.operators.grouping import union_by_name
from ticketrail.plans import features, labor
from ticketrail.sources import schemas
from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec, choose_day_buckets
from ticketrail.sources.csv_records import read_csv
from ticketrail.sources.scope import ALL_DATES, Dates
from ticketrail.sources.scratch import materialize
from ticketrail.sources.warehouse import Warehouse


class Labor(Flow):
    """Builds the labor tables for the selected stores. Stations and shift locations are not filtered by date."""

    @property
    def dates(self) -> Dates:
        """Date range of the underlying warehouse."""
        return self.warehouse.dates

    @built_once
    def buckets(self) -> BucketSpec:
        """Store-day bucket spec for aggregating the hourly feeds. Disabled when the flow starts from extracts."""
        if self.settings.inputs.category_labor or self.settings.inputs.cook_labor:
            return NO_BUCKETS
        feed_dfs = map(self._within_dates.table, ("category_labor", "employee_labor"))
        return choose_day_buckets(
            union_by_name(df.select(*STORE_KEYS, "date_key") for df in feed_dfs),
            "date_key",
        )

    @overridable_table("schedule", schemas.SCHEDULE_SCHEMA, read_csv)
    def schedule(self) -> DataFrame:
        """Scheduled shifts with their employee and location."""
        return labor.schedule(self._within_dates.dated("labor_shifts"))

    @overridable_table("category_labor", schemas.CATEGORY_LABOR_SCHEMA, read_csv)
    def categories(self) -> DataFrame:
        """Hours per labor category."""
        return labor.category_labor(self._within_dates.dated("category_labor"))

    @overridable_table("cook_labor", schemas.COOK_LABOR_SCHEMA)
    def cooks(self) -> DataFrame:
        """Minutes worked per cook and hour."""
        return labor.employee_labor(self._within_dates.dated("employee_labor"))

    @built_once
    def service_hours(self) -> DataFrame:
        """Labor hours of the service categories, per store and hour."""
        return materialize(labor.service_hours(self.categories), "service-hours")

    @built_once
    def stations(self) -> DataFrame:
        """Kitchen stations per store."""
        return materialize(
            labor.store_stations(self._of_all_dates.table("kitchen_lines")),
            "store-stations",
        )

    @built_once
    def shift_stations(self) -> DataFrame:
        """Stations matched to each shift by its location text."""
        matched_df = labor.match_shifts_to_stations(
            self._of_all_dates.table("labor_shifts"), self.stations
        )
        return matched_df.select(
            "shift_id", "station_name", "store_key", "employee_key", "is_primary"
        )

    @built_once
    def location_audit(self) -> DataFrame:
        """Distinct shift locations with their matched stations."""
        return labor.audit_locations(
            self._of_all_dates.table("labor_shifts"), self.stations
        )

    @built_once
    def punches(self) -> DataFrame:
        """Time clock punches for each shift at its primary station."""
        shifts_df = self._of_all_dates.table("labor_shifts")
        calendar_df = self._of_all_dates.table("calendar_days")
        return materialize(
            labor.get_primary_station_punches(shifts_df, self.stations, calendar_df),
            "punches",
        )

    @built_once
    def station_labor(self) -> DataFrame:
        """Minutes worked by cooks, per hour and station."""
        matched_df, cooks_df = map(
            self.buckets.deal,
            (labor.match_shifts_to_stations(self.schedule, self.stations), self.cooks),
        )
        return materialize(
            labor.station_labor(matched_df, cooks_df),
            "station-labor",
            buckets=self.buckets,
        )

    @built_once
    def store_variables(self) -> DataFrame:
        """Labor variable names per store."""
        entries_df = features.union_labor_entries(self.categories, self.station_labor)
        return materialize(features.store_variables(entries_df), "labor-variables")

    @built_once
    def variables(self) -> list[str]:
        """Sorted names of all labor variables: one for each labor category and station name in the chain."""
        return sorted(
            name
            for (name,) in self.store_variables.selectExpr("explode(variables)")
            .distinct()
            .collect()
        )

    @built_once
    def hourly(self) -> DataFrame:
        """Recorded labor per store and hour."""
        entries_df = features.union_labor_entries(
            self.buckets.deal(self.categories), self.station_labor
        )
        return materialize(features.aggregate_hourly_labor(entries_df), "hourly-labor")

    @built_once
    def model_tables(self) -> list[DataFrame]:
        """The `hourly` and `store_variables` tables, used together to add labor features to model rows."""
        return run_concurrently(
            self.spark, lambda: self.hourly, lambda: self.store_variables
        )

    @built_once
    def _within_dates(self) -> Warehouse:
        return self.warehouse.between(self.dates)

    @property
    def _of_all_dates(self) -> Warehouse:
        return self.warehouse.between(ALL_DATES)
