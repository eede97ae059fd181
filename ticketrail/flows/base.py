"""Base class and caching decorators shared by all flows."""

import copy
import functools
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.folders import Folder
from ticketrail.sources.outputs import read_parquet
from ticketrail.sources.scope import Dates
from ticketrail.sources.scratch import workspace
from ticketrail.sources.warehouse import Warehouse

Reader = Callable[[SparkSession, str, StructType], DataFrame]


class Flow:
    """Base class for a set of tables derived from one warehouse with the same settings."""

    def __init__(self, warehouse: Warehouse, settings: Settings) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.settings = settings
        self.scratch: Folder | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Self:
        """Create a flow for the warehouse in `data_dir`, filtered to the stores in `settings`."""
        return cls(settings.warehouse(spark, data_dir), settings)

    @property
    def dates(self) -> Dates:
        """The range of business dates that the flow covers."""
        return self.settings.item_dates

    @contextmanager
    def transient(self) -> Iterator[Self]:
        """Yield a shallow copy that reuses this flow's cached tables and whose `scratch` directory is deleted on exit.

        Tables built by the copy are not cached on this flow, which recomputes them if it needs them later.
        """
        flow_copy = copy.copy(self)
        with workspace(self.spark) as scratch_dir:
            flow_copy.scratch = scratch_dir
            yield flow_copy

    def read_stored(
        self, path: str, schema: StructType, reader: Reader = read_parquet
    ) -> DataFrame:
        """Read a table written by an earlier job, filtered to the configured stores and dates."""
        df = reader(self.spark, path, schema).filter(self.settings.stores.condition())
        return (
            df.filter(self.dates.condition()) if "business_date" in schema.names else df
        )


class _LockedCachedProperty(functools.cached_property):
    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def built_once(build: Callable[[Any], Any]) -> functools.cached_property:
    """Create a thread-safe cached property that is computed once, on first access."""
    return _LockedCachedProperty(build)


def overridable_table(
    name: str, schema: StructType, reader: Reader = read_parquet
) -> Callable:
    """Like `built_once`, but read the table from storage if `Settings.inputs` has a path for `name`."""

    def decorator(build: Callable[[Any], DataFrame]) -> functools.cached_property:
        @functools.wraps(build)
        def read_or_build(flow: Flow) -> DataFrame:
            path = getattr(flow.settings.inputs, name)
            return flow.read_stored(path, schema, reader) if path else build(flow)

        return built_once(read_or_build)

    return decorator
