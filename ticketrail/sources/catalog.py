"""Register warehouse tables in the session catalog, with a layout optimized for the jobs' read patterns.

Fact tables are partitioned by business month and sorted by store, so date filters prune partitions and store filters
skip row groups. Check-level tables also share the same bucketing, so they join without a shuffle. No external metastore
is needed: a session whose catalog lacks the tables can attach the published folder.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.concurrency import run_concurrently
from ticketrail.keys import WAREHOUSE_CHECK_KEYS
from ticketrail.sources.folders import Folder
from ticketrail.sources.schemas import WAREHOUSE_SCHEMAS
from ticketrail.sources.scope import Dates

CALENDAR_TABLE = "calendar_days"
CHECK_LEVEL_TABLES = ("kitchen_lines", "guest_checks", "employee_meals")
FACT_TABLES = (*CHECK_LEVEL_TABLES, "labor_shifts", "employee_labor", "category_labor")

# Partition column: the first day of the row's business month, or null if its date is missing from the calendar.
MONTH_COLUMN = "business_month"

# With two years of monthly partitions, this bucket size keeps files under 200 MB.
_BYTES_PER_BUCKET = 4 << 30
_MIN_BUCKETS, _MAX_BUCKETS = 4, 100_000


def build_month_column() -> Column:
    """Derive `MONTH_COLUMN` from the calendar's `business_date`."""
    return F.trunc("business_date", "month").alias(MONTH_COLUMN)


def estimate_bucket_count(size_bytes: int) -> int:
    """Estimate the bucket count from the size of the kitchen lines table."""
    return min(
        max(math.ceil(size_bytes / _BYTES_PER_BUCKET), _MIN_BUCKETS), _MAX_BUCKETS
    )


@dataclass(frozen=True)
class Catalog:
    """A single `database` in the session catalog."""

    spark: SparkSession
    database: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.database):
            raise ValueError(
                f"{self.database!r} cannot name a database. Use letters, digits and underscores."
            )

    def publish(
        self, read_table: Callable[[str], DataFrame], folder: Folder, buckets: int
    ) -> None:
        """Write each table in full to the folder and register it, overwriting any previously published version.

        `layout` acts as a commit marker: it is emptied first and written last, so an interrupted publish is not used.
        """
        layout = self.spark.range(1, numPartitions=1).select(
            F.lit(buckets).alias("buckets")
        )
        self._create_database(folder)
        layout.limit(0).write.parquet((folder / "layout").path, mode="overwrite")
        write_table = partial(
            self._store,
            calendar=read_table(CALENDAR_TABLE),
            folder=folder,
            buckets=buckets,
        )
        run_concurrently(
            self.spark,
            *[
                partial(write_table, name, read_table(name))
                for name in (*FACT_TABLES, CALENDAR_TABLE)
            ],
        )
        layout.write.parquet((folder / "layout").path, mode="overwrite")

    def attach(self, folder: Folder) -> None:
        """Register tables published by another session, including their bucketing, without reading or moving rows."""
        layout = self.spark.read.parquet((folder / "layout").path).first()
        if layout is None:
            raise ValueError(f"The publication in {folder.path} is unfinished.")
        self._create_database(folder)
        bucket_columns = ", ".join(WAREHOUSE_CHECK_KEYS)
        for name in (*FACT_TABLES, CALENDAR_TABLE):
            clauses = [
                f"CREATE TABLE {self.database}.{name} ({WAREHOUSE_SCHEMAS[name].toDDL()}) USING parquet",
                f"PARTITIONED BY ({MONTH_COLUMN} DATE)" * (name in FACT_TABLES),
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {layout['buckets']} BUCKETS"
                * (name in CHECK_LEVEL_TABLES),
            ]
            self.spark.sql(
                f"{' '.join(clauses)} LOCATION {{folder}}", folder=(folder / name).uri()
            )
            if name in FACT_TABLES:
                self.spark.catalog.recoverPartitions(f"{self.database}.{name}")

    def table(self, name: str, dates: Dates) -> DataFrame:
        """Read a published table. Fact tables are pruned to the month partitions that overlap `dates`."""
        df = self.spark.table(f"{self.database}.{name}")
        if name in FACT_TABLES and dates.first:
            df = df.filter(F.col(MONTH_COLUMN) >= dates.first.replace(day=1))
        if name in FACT_TABLES and dates.last:
            df = df.filter(F.col(MONTH_COLUMN) <= dates.last)
        return df

    def _create_database(self, folder: Folder) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{folder}}",
            folder=folder.uri(),
        )

    def _store(
        self,
        name: str,
        df: DataFrame,
        calendar: DataFrame,
        folder: Folder,
        buckets: int,
    ) -> None:
        if name == CALENDAR_TABLE:
            writer = df.write
        else:
            month_lookup = calendar.select("date_key", build_month_column())
            with_month = df.join(month_lookup, "date_key", "left").select(
                *df.columns, MONTH_COLUMN
            )
            if name in CHECK_LEVEL_TABLES:
                one_task_per_file = with_month.repartition(
                    MONTH_COLUMN, F.pmod(F.hash(*WAREHOUSE_CHECK_KEYS), F.lit(buckets))
                )
                writer = one_task_per_file.write.bucketBy(
                    buckets, *WAREHOUSE_CHECK_KEYS
                ).sortBy(*WAREHOUSE_CHECK_KEYS)
            else:
                writer = (
                    with_month.hint("rebalance", MONTH_COLUMN)
                    .sortWithinPartitions(MONTH_COLUMN, "store_key", "date_key")
                    .write
                )
            writer = writer.partitionBy(MONTH_COLUMN)
        options = {"path": (folder / name).uri(), "partitionOverwriteMode": "static"}
        writer.saveAsTable(f"{self.database}.{name}", "parquet", "overwrite", **options)
