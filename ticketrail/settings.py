"""Configuration shared across jobs."""

from dataclasses import astuple, dataclass, replace

from pyspark.sql import SparkSession

from ticketrail.plans.cleaning import ValidityLimits
from ticketrail.plans.features import ModelPeriods
from ticketrail.plans.orders import OrderCaps
from ticketrail.plans.stations import REPORT_QUARTER
from ticketrail.sources.scope import ALL_DATES, ALL_STORES, Dates, Stores
from ticketrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StoredInputs:
    """Paths to upstream job outputs, by output name. Jobs reuse any that are set as is, without recomputing them."""

    items: str | None = None
    filled_items: str | None = None
    labeled_items: str | None = None
    slot_load: str | None = None
    slot_station_load: str | None = None
    time_classes: str | None = None
    orders: str | None = None
    station_items: str | None = None
    schedule: str | None = None
    category_labor: str | None = None
    cook_labor: str | None = None
    order_features: str | None = None
    order_time_model: str | None = None
    quoted_wait_model: str | None = None
    store_models: str | None = None
    model_library: str | None = None

    @property
    def paths(self) -> list[str]:
        """The input paths that are set."""
        return [path for path in astuple(self) if path]


@dataclass(frozen=True)
class Settings:
    """Job scope, stored inputs, thresholds and model training options.

    `item_dates` filters the kitchen analyses, and `station_dates` filters the station and efficiency reports. `seed`
    makes sampling, splits, clustering and training reproducible. Tree ensembles use 1,500 or 2,000 trees, unless
    `max_trees` caps them for a faster, less accurate fit. `catalog` names a database of published tables to read
    instead of the source files.
    """

    stores: Stores = ALL_STORES
    inputs: StoredInputs = StoredInputs()
    item_dates: Dates = ALL_DATES
    station_dates: Dates = REPORT_QUARTER
    limits: ValidityLimits = ValidityLimits()
    caps: OrderCaps = OrderCaps()
    periods: ModelPeriods = ModelPeriods()
    seed: int = 0
    max_trees: int | None = None
    catalog: str | None = None

    def warehouse(self, spark: SparkSession, data_dir: str) -> Warehouse:
        """Return the warehouse filtered to the configured stores."""
        return Warehouse(spark, data_dir, self.stores, catalog=self.catalog)

    def reading(self, **paths: str) -> "Settings":
        """Return a copy of these settings with the given stored input paths set."""
        return replace(self, inputs=replace(self.inputs, **paths))


DEFAULT_SETTINGS = Settings()
