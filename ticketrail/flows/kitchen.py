"""Flow that builds cleaned items, orders, load metrics and time classes from kitchen lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketrail.concurrency import run_concurrently
from ticketrail.flows.base import Flow, built_once, overridable_table
from ticketrail.functions.channels import valid_party_size
from ticketrail.keys import STORE_DAY_KEYS, ORDER, STORE_PRODUCT_KEYS
from ticketrail.operators.intervals import crowded_keys
from ticketrail.operators.trimming import TrimResult
from ticketrail.plans import cleaning, items, load, orders, outliers, week
from ticketrail.sources import schemas
from ticketrail.sources.buckets import (
    NO_BUCKETS,
    BucketSpec,
    bucket_by_bucket,
    choose_day_buckets,
)
from ticketrail.sources.scratch import materialize
from ticketrail.sources.warehouse import Warehouse

# Item columns to materialize. Time-of-week columns are omitted because they are cheaper to recompute than to store.
_ITEM_FACT_COLUMNS = [
    "line_id",
    *ORDER,
    "time_key",
    "product_key",
    "station_name",
    "holiday",
    "off_site",
    "party_size",
    "open_hour",
    "open_minute",
    "order_start_at",
]
_RAW_TIME_COLUMNS = [
    "sent_time",
    "normal_at",
    "bumped_at",
    "ticket_time",
    "table_open_minutes",
]
_IMPUTED_TIME_COLUMNS = ["ticket_seconds", "repaired_bump_at", "table_minutes"]


class Kitchen(Flow):
    """Builds the item, order and slot tables for the selected stores and dates.

    Set `times_orders` when both order times and slot load are needed, so that they share one order aggregation.
    """

    times_orders = False

    @built_once
    def buckets(self) -> BucketSpec:
        """Store-day bucket spec for the item, order and slot tables. Disabled when the flow starts after cleaning."""
        inputs = self.settings.inputs
        if (
            inputs.filled_items
            or inputs.labeled_items
            or inputs.orders
            or inputs.order_features
        ):
            return NO_BUCKETS
        if inputs.items:
            return choose_day_buckets(self.items)
        return choose_day_buckets(self._within_dates.table("kitchen_lines"), "date_key")

    @overridable_table("items", schemas.ITEMS_SCHEMA)
    def items(self) -> DataFrame:
        """All extracted items, before cleaning."""
        source_dfs = map(
            self._within_dates.table, ("kitchen_lines", "guest_checks", "calendar_days")
        )
        return items.extract_items(*source_dfs, self.buckets)

    @built_once
    def item_extract(self) -> DataFrame:
        """All items with menu codes, in the output schema of the extract."""
        return self._with_menu_codes(self.items).select(*schemas.ITEMS_SCHEMA.names)

    @built_once
    def timed_items(self) -> DataFrame:
        """All items with time features, an `is_open` flag and validated durations."""
        hours_df = self.warehouse.table("operating_hours")
        timed_df = cleaning.with_is_open(
            items.with_time_features(self.items), hours_df, "half_hour"
        )
        with_party_size_df = timed_df.withColumn(
            "party_size", valid_party_size("channel_name", "guest_count")
        )
        projected_df = with_party_size_df.select(
            *_ITEM_FACT_COLUMNS, *_RAW_TIME_COLUMNS, "is_open"
        )
        materialized_df = materialize(
            projected_df,
            "timed-items",
            self.scratch,
            compact=True,
            buckets=self.buckets,
        )
        return cleaning.with_valid_durations(
            items.with_time_of_week(materialized_df), self.settings.limits
        )

    @built_once
    def frequent_products(self) -> DataFrame:
        """Products that meet the minimum order frequency during operating hours, per store."""
        products_df = cleaning.frequent_products(
            self.timed_items.filter("is_open"), self.settings.limits
        )
        return materialize(products_df, "frequent-products", self.scratch)

    @built_once
    def frequent_items(self) -> DataFrame:
        """Items ordered during operating hours, filtered to frequent products."""
        return self.timed_items.filter("is_open").join(
            self.frequent_products, STORE_PRODUCT_KEYS
        )

    @built_once
    def party_estimates(self) -> DataFrame:
        """Estimated party sizes for checks that lack one. Infrequent products also count toward the estimates."""
        estimates_df = cleaning.estimate_party_sizes(self.timed_items.filter("is_open"))
        return materialize(
            estimates_df, "party-estimates", self.scratch, buckets=self.buckets
        )

    @built_once
    def scoped_items(self) -> DataFrame:
        """Frequent items with missing party sizes imputed."""
        frequent_df, estimates_df = run_concurrently(
            self.spark, lambda: self.frequent_items, lambda: self.party_estimates
        )
        return cleaning.fill_party_sizes(frequent_df, estimates_df, self.buckets)

    @built_once
    def ticket_fills(self) -> DataFrame:
        """Imputation values for missing ticket times."""
        fill_values_df = cleaning.compute_ticket_fill_values(
            self.frequent_items, self.frequent_products, self.buckets.count
        )
        return materialize(fill_values_df, "ticket-fills", self.scratch)

    @built_once
    def table_fills(self) -> DataFrame:
        """Imputation values for missing table times."""
        return materialize(
            cleaning.compute_table_fill_values(self.scoped_items),
            "table-fills",
            self.scratch,
        )

    @built_once
    def repaired_items(self) -> DataFrame:
        """Scoped items with imputed ticket and table times alongside the raw values."""
        ticket_fills_df, table_fills_df = run_concurrently(
            self.spark, lambda: self.ticket_fills, lambda: self.table_fills
        )
        with_ticket_times_df = cleaning.fill_ticket_times(
            self.scoped_items, ticket_fills_df, self.buckets
        )
        return cleaning.fill_table_minutes(
            with_ticket_times_df, table_fills_df, self.buckets
        )

    @built_once
    def cleaned_items(self) -> DataFrame:
        """Imputed items without the raw time columns. All downstream steps read this table.

        The intermediate tables are larger than this one, so they are deleted as soon as it is materialized.
        """
        if self.settings.inputs.labeled_items:
            return self.labeled_items
        if self.settings.inputs.filled_items:
            return items.with_time_of_week(self.filled_items)
        buckets = self.buckets
        with self.transient() as temp_flow, bucket_by_bucket(self.spark):
            projected_df = temp_flow.repaired_items.select(
                *_ITEM_FACT_COLUMNS, *_IMPUTED_TIME_COLUMNS
            )
            return items.with_time_of_week(
                materialize(
                    projected_df, "cleaned-items", compact=True, buckets=buckets
                )
            )

    @built_once
    def entrees(self) -> DataFrame:
        """Cleaned items with menu codes, excluding appetizers and modifiers."""
        return self._with_menu_codes(self.cleaned_items).filter(items.is_entree())

    @built_once
    def rolled_orders(self) -> DataFrame:
        """Items aggregated to order level, for steps that do not need menu data."""
        if self.times_orders:
            return self.entree_orders
        return materialize(
            orders.roll_up_orders(self.cleaned_items),
            "orders",
            compact=True,
            buckets=self.buckets,
        )

    @built_once
    def entree_orders(self) -> DataFrame:
        """Items aggregated to order level, including each order's last entree."""
        orders_df = orders.roll_up_orders(
            self._with_menu_codes(self.cleaned_items), items.is_entree()
        )
        return materialize(
            orders_df, "entree-orders", compact=True, buckets=self.buckets
        )

    @built_once
    def crowded_days(self) -> DataFrame | None:
        """Skewed store-day keys, which have too many rows to compute their load in a single task."""
        return crowded_keys(self.cleaned_items, STORE_DAY_KEYS)

    def with_load(self, df: DataFrame, all_orders_df: DataFrame) -> DataFrame:
        """Add the concurrent load from `all_orders_df` to the order-level rows in `df`.

        If `df` already has load counts from stored items, only the totals are added.
        """
        if set(load.LOAD_COUNTS) <= set(df.columns):
            return load.with_load_totals(df)
        interval_dfs = (
            self.cleaned_items,
            orders.select_kitchen_orders(all_orders_df),
            orders.build_table_seatings(all_orders_df),
        )
        return load.with_concurrent_load(df, *interval_dfs, self.crowded_days)

    @built_once
    def order_load(self) -> DataFrame:
        """Concurrent load for each order."""
        return self.with_load(self.rolled_orders.select(*ORDER), self.rolled_orders)

    @overridable_table("filled_items", schemas.STORED_FILLED_ITEMS_SCHEMA)
    def items_with_load(self) -> DataFrame:
        """Cleaned items joined to their order's concurrent load."""
        return self.cleaned_items.join(self.order_load, ORDER, "left")

    @overridable_table("filled_items", schemas.STORED_FILLED_ITEMS_SCHEMA)
    def filled_items(self) -> DataFrame:
        """Items with load and menu codes, in the output schema of the cleaning job."""
        return self._with_menu_codes(self.items_with_load).select(
            *schemas.STORED_FILLED_ITEMS_SCHEMA.names
        )

    @built_once
    def timed_orders(self) -> DataFrame:
        """Orders with durations derived from their entrees, including orders that exceed the caps."""
        return orders.compute_order_times(self.entree_orders, self.settings.caps)

    @built_once
    def order_file(self) -> DataFrame:
        """Timed orders with their concurrent load."""
        timed_df, _ = run_concurrently(
            self.spark, lambda: self.timed_orders, lambda: self.crowded_days
        )
        return self.with_load(timed_df, self.entree_orders)

    @overridable_table("orders", schemas.TIMED_ORDERS_SCHEMA)
    def kept_orders(self) -> DataFrame:
        """Timed orders within the caps, with their concurrent load."""
        return self.order_file.filter("kept").select(*schemas.TIMED_ORDERS_SCHEMA.names)

    @overridable_table("orders", schemas.TIMED_ORDERS_SCHEMA)
    def kept_order_times(self) -> DataFrame:
        """Timed orders within the caps, for steps that do not need load columns."""
        return self.timed_orders.filter("kept")

    @built_once
    def slots(self) -> DataFrame:
        """Quarter-hour slots in which at least one item was ordered."""
        return load.get_observed_slots(self.cleaned_items)

    @built_once
    def station_changes(self) -> DataFrame:
        """Slot-to-slot load deltas per station. Both slot tables are aggregated from these."""
        deltas_df = load.compute_station_slot_deltas(
            self.cleaned_items, orders.select_kitchen_orders(self.rolled_orders)
        )
        return materialize(
            deltas_df, "station-changes", compact=True, buckets=self.buckets
        )

    @overridable_table("slot_load", schemas.SLOT_LOAD_SCHEMA)
    def slot_load(self) -> DataFrame:
        """Load per slot."""
        seatings_df = orders.build_table_seatings(self.rolled_orders)
        slot_load_df = load.compute_slot_load(
            self.slots, self.station_changes, seatings_df
        )
        return materialize(slot_load_df, "slot-load", buckets=self.buckets)

    @overridable_table("slot_station_load", schemas.SLOT_STATION_LOAD_SCHEMA)
    def slot_station_load(self) -> DataFrame:
        """Load per slot and station."""
        station_load_df = load.compute_station_slot_load(
            self.slots, self.station_changes
        )
        return materialize(station_load_df, "slot-station-load", buckets=self.buckets)

    @built_once
    def slot_tables(self) -> list[DataFrame]:
        """The `slot_load` and `slot_station_load` tables, built concurrently."""
        return run_concurrently(
            self.spark, lambda: self.slot_load, lambda: self.slot_station_load
        )

    def weekly_slots(self, scopes: Sequence[str] = week.SCOPES) -> DataFrame:
        """Return the slots within operating hours, with one row per slot and scope."""
        return week.explode_slots_by_scope(
            self.slot_load, self.warehouse.table("operating_hours"), scopes
        )

    def cluster_features(self, variant: week.ClusteringVariant) -> DataFrame:
        """Build the time-of-week clustering features for the given variant."""
        _, station_load_df = self.slot_tables
        return week.cluster_features(
            self.weekly_slots([variant.scope]), station_load_df, variant
        )

    @built_once
    def load_features(self) -> DataFrame:
        """Clustering features for the time classes."""
        with bucket_by_bucket(self.spark):
            return materialize(
                self.cluster_features(week.LOAD_VARIANT), "load-features"
            )

    @overridable_table("time_classes", schemas.TIME_CLASSES_SCHEMA)
    def time_classes(self) -> DataFrame:
        """Load class per store and time of week."""
        return materialize(
            week.cluster_times_of_week(
                self.load_features, week.LOAD_VARIANT, self.settings.seed
            ),
            "time-classes",
        )

    @overridable_table("labeled_items", schemas.LABELED_ITEMS_SCHEMA)
    def labeled_items(self) -> DataFrame:
        """Filled items enriched with all extracted columns, calendar labels and the time class."""
        filled_df, classes_df = run_concurrently(
            self.spark, lambda: self.filled_items, lambda: self.time_classes
        )
        join_keys = [*STORE_DAY_KEYS, "line_id"]
        raw_df = self.items.select(
            *join_keys,
            *[
                name
                for name in schemas.ITEMS_SCHEMA.names
                if name not in filled_df.columns
            ]
        )
        enriched_df = items.with_calendar_labels(
            items.with_time_of_week(filled_df.join(raw_df, join_keys))
        )
        labeled_df = week.with_time_class(enriched_df, classes_df).selectExpr(
            "*", "time_class IS NOT NULL AS has_class"
        )
        return labeled_df.select(*schemas.LABELED_ITEMS_SCHEMA.names)

    @built_once
    def bottleneck_features(self) -> DataFrame:
        """Clustering features for the bottleneck classes."""
        return materialize(
            self.cluster_features(week.BOTTLENECK_VARIANT), "bottleneck-features"
        )

    @built_once
    def bottleneck_classes(self) -> DataFrame:
        """Bottleneck class per store and time of week."""
        classes_df = week.cluster_times_of_week(
            self.bottleneck_features, week.BOTTLENECK_VARIANT, self.settings.seed
        )
        return materialize(classes_df, "bottleneck-classes")

    @built_once
    def tiered_entrees(self) -> DataFrame:
        """Entrees assigned to tiers of comparable items."""
        return outliers.assign_tiers(
            self.entrees,
            materialize(outliers.best_sellers(self.entrees), "best-sellers"),
        )

    @built_once
    def trimming(self) -> TrimResult:
        """Tiered entrees, each labeled with the outlier trimming pass that removed it, if any."""
        return outliers.trim_ticket_outliers(self.tiered_entrees)

    @built_once
    def _within_dates(self) -> Warehouse:
        return self.warehouse.between(self.dates)

    def _with_menu_codes(self, df: DataFrame) -> DataFrame:
        if "major_code_name" in df.columns:
            return df
        return items.with_menu_codes(df, self.warehouse.table("menu_products"))
