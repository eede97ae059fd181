"""Read warehouse tables, each stored as a file or directory named `<table>.parquet` or `<table>.csv`."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.sources.catalog import (
    CALENDAR_TABLE,
    FACT_TABLES,
    MONTH_COLUMN,
    Catalog,
    estimate_bucket_count,
    build_month_column,
)
from ticketrail.sources.csv_records import read_csv
from ticketrail.sources.folders import Folder
from ticketrail.sources.outputs import read_parquet
from ticketrail.sources.schemas import (
    WAREHOUSE_SCHEMAS,
    SchemaError,
    find_schema_mismatches,
)
from ticketrail.sources.scope import ALL_DATES, ALL_STORES, Dates, Stores


@dataclass(frozen=True)
class Warehouse:
    """Reads tables with their declared schemas, pushing store and date filters down to the file scans.

    If `catalog` names a database populated by `publish`, the fact and calendar tables are read from that database.
    """

    spark: SparkSession
    root: str
    stores: Stores = ALL_STORES
    dates: Dates = ALL_DATES
    date_keys: tuple[int | None, int | None] | None = None
    catalog: str | None = None

    def publish(
        self, database: str, folder: Folder, buckets: int | None = None
    ) -> "Warehouse":
        """Save the fact and calendar tables to `database` under `folder`, and return a warehouse backed by them."""
        buckets = buckets or estimate_bucket_count(
            self.location("kitchen_lines").size()
        )
        Catalog(self.spark, database).publish(self.table, folder, buckets)
        return replace(self, catalog=database)

    def between(self, dates: Dates) -> "Warehouse":
        """Return a copy of the warehouse with its calendar filtered to the given dates.

        Fact tables have a date key instead of a date. They are filtered to the min/max key range of the selected
        dates, which enables Parquet file skipping; joining them to the calendar then applies the exact filter.
        """
        filtered_warehouse = replace(self, dates=dates, date_keys=None)
        if dates == ALL_DATES:
            return filtered_warehouse
        min_key, max_key = (
            filtered_warehouse.table("calendar_days")
            .agg(F.min("date_key"), F.max("date_key"))
            .first()
        )
        return replace(filtered_warehouse, date_keys=(min_key, max_key))

    def table(self, name: str, extra_paths: Sequence[str] = ()) -> DataFrame:
        """Read a table and union it with any files in `extra_paths`, which must have the same schema."""
        schema = WAREHOUSE_SCHEMAS[name]
        base_df = (
            self._published(name).select(*schema.names)
            if self._is_published(name)
            else self._read(name)
        )
        return self._in_scope(
            reduce(
                DataFrame.unionByName,
                [self._read(name, path) for path in extra_paths],
                base_df,
            )
        )

    def dated(self, name: str) -> DataFrame:
        """Inner join a fact table to the calendar to add `business_date`.

        Published tables are also joined on month, so downstream date filters can prune month partitions.
        """
        calendar_df = self.table(CALENDAR_TABLE).select("date_key", "business_date")
        if not self._is_published(name):
            return self.table(name).join(calendar_df, "date_key")
        fact_df = self._in_scope(self._published(name))
        return fact_df.join(
            calendar_df.select("*", build_month_column()), ["date_key", MONTH_COLUMN]
        ).drop(MONTH_COLUMN)

    def location(self, name: str) -> Folder:
        """Return a table's location. Parquet is preferred because CSV scans cannot skip data."""
        parquet_path, csv_path = (
            Folder(self.spark, self.root) / f"{name}.{extension}"
            for extension in ("parquet", "csv")
        )
        return (
            csv_path
            if not parquet_path.exists() and csv_path.exists()
            else parquet_path
        )

    def check_schemas(self, table_names: Iterable[str]) -> None:
        """Validate the files against their declared schemas, raising a `SchemaError` that lists all mismatches."""
        errors = []
        for name in table_names:
            location = self.location(name)
            if not location.exists():
                errors.append(f"{name} is missing")
                continue
            expected_schema = WAREHOUSE_SCHEMAS[name]
            if _is_csv(location.path):
                header = self.spark.read.csv(location.path, header=True).columns
                actual_schema = StructType(
                    [field for field in expected_schema if field.name in header]
                )
            else:
                actual_schema = self.spark.read.parquet(location.path).schema
            errors += [
                f"{name}.{mismatch}"
                for mismatch in find_schema_mismatches(expected_schema, actual_schema)
            ]
        if errors:
            raise SchemaError(
                f"The tables in {self.root} cannot be used: {'; '.join(errors)}."
            )

    def _is_published(self, name: str) -> bool:
        return self.catalog is not None and name in (*FACT_TABLES, CALENDAR_TABLE)

    def _published(self, name: str) -> DataFrame:
        return Catalog(self.spark, self.catalog).table(name, self.dates)

    def _read(self, name: str, path: str | None = None) -> DataFrame:
        path = path or self.location(name).path
        return (read_csv if _is_csv(path) else read_parquet)(
            self.spark, path, WAREHOUSE_SCHEMAS[name]
        )

    def _in_scope(self, df: DataFrame) -> DataFrame:
        if self.stores != ALL_STORES and "store_key" in df.columns:
            df = df.filter(self.stores.condition())
        if self.dates != ALL_DATES and "business_date" in df.columns:
            df = df.filter(self.dates.condition())
        if self.date_keys is not None and "date_key" in df.columns:
            df = df.filter(F.col("date_key").between(*self.date_keys))
        return df


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")
