"""Live tables, updated by Structured Streaming from a directory of incoming Parquet files.

Late data must be counted no matter how late it arrives, so a watermark cannot be used to expire streaming state.
Instead, the stored table holds the state: each micro-batch is merged into only the affected date and store bucket
partitions.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticketrail.functions import clock
from ticketrail.functions.channels import OFF_PREMISE
from ticketrail.keys import STORE_KEYS, WAREHOUSE_CHECK_KEYS
from ticketrail.operators.grouping import aggregate_by_key, last_per_key
from ticketrail.plans.channel_trends import (
    MONEY_TYPE,
    MONTH_START,
    select_regular_sales,
)
from ticketrail.plans.items import LINE_DEDUP_COLUMNS
from ticketrail.plans.orders import build_finish_sort_key, build_long_order_flag
from ticketrail.sources.folders import Folder
from ticketrail.sources.schemas import WAREHOUSE_SCHEMAS
from ticketrail.sources.scratch import materialize, workspace
from ticketrail.streaming.partitions import PartitionedDataset
from ticketrail.streaming.stored_table import StoredTable


class LiveTable(ABC):
    """Base class for a table stored at `path` and updated incrementally from the `source` warehouse table."""

    source: ClassVar[str]
    columns: ClassVar[str]
    partition: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.table = StoredTable(
            self.folder, StructType.fromDDL(self.columns), self.partition
        )

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that ingests new files from `input_dir`.

        `every` is a trigger interval such as `1 minute`. By default, the query processes all available files and
        stops. A restarted query resumes from its checkpoint.
        """
        if self.folder.overlaps(Folder(self.spark, input_dir)):
            raise ValueError(
                f"The table folder {self.folder.path} overlaps the inbox {input_dir}."
            )
        reader = self.spark.readStream.schema(WAREHOUSE_SCHEMAS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(input_dir).writeStream.option(
            "checkpointLocation", (self.folder / "offsets").path
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).foreachBatch(self.apply).start()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table idempotently."""
        updates_df = self.contributions(batch_df)
        self.table.merge(
            str(batch_id),
            updates_df,
            lambda existing_df: self.reduce(existing_df.unionByName(updates_df)),
        )

    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""
        return self.table.read()

    @abstractmethod
    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Map source rows to partial results in the table's schema."""

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Reduce partial results and existing rows to one row per key. Must be associative and commutative."""


class StationSlotLoad(LiveTable):
    """Counts of open and started kitchen lines per station and quarter hour. Re-sent lines are deduplicated."""

    source = "kitchen_lines"
    columns = (
        "store_key bigint, station_name string, slot_start timestamp_ntz, open_lines bigint, started_lines bigint,"
        " slot_date date"
    )
    partition = "slot_date"

    # Lines open for longer than this are treated as never bumped.
    MAX_OPEN_HOURS = 24

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge counts for previously unseen lines, then record them as seen. Recording a line twice is harmless."""
        max_bump_time_sql = f"order_start_at + INTERVAL {self.MAX_OPEN_HOURS} HOURS"
        is_valid_sql = f"station_name IS NOT NULL AND bumped_at > order_start_at AND bumped_at <= {max_bump_time_sql}"
        lines_df = batch_df.filter(is_valid_sql).select(*LINE_DEDUP_COLUMNS).distinct()
        seen_lines = PartitionedDataset(
            self.folder / "seen_lines", lines_df.schema, "date_key"
        )
        with workspace(self.spark) as scratch_dir:
            lines_df = materialize(
                lines_df.subtract(seen_lines.read_touched_by(batch_df)),
                "new-lines",
                scratch_dir,
            )
            super().apply(lines_df, batch_id)
            seen_lines.append(lines_df)

    def read(self) -> DataFrame:
        """Return the counts as of the latest batch."""
        return super().read().drop(self.partition)

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Explode each line into one row per quarter hour in which it is open."""
        first_tick = clock.floor_to_tick(
            "order_start_at", clock.SECONDS_PER_QUARTER_HOUR
        )
        last_tick = clock.ceil_to_tick("bumped_at", clock.SECONDS_PER_QUARTER_HOUR) - 1
        return batch_df.select(
            *STORE_KEYS,
            "station_name",
            F.posexplode(F.sequence(first_tick, last_tick)).alias("age", "tick"),
        ).select(
            *STORE_KEYS,
            "station_name",
            clock.tick_to_timestamp(
                F.col("tick"), clock.SECONDS_PER_QUARTER_HOUR
            ).alias("slot_start"),
            F.expr("1L AS open_lines"),
            F.expr("if(age = 0, 1L, 0L) AS started_lines"),
            F.expr(
                f"date_from_unix_date(CAST(floor(tick / {clock.SLOTS_PER_DAY}) AS INT)) AS slot_date"
            ),
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        """Sum the line counts per store, station and slot."""
        group_keys = [*STORE_KEYS, "station_name", "slot_start", "slot_date"]
        return aggregate_by_key(
            df,
            group_keys,
            open_lines="sum(open_lines)",
            started_lines="sum(started_lines)",
        )


class OrderCompletion(LiveTable):
    """Recorded finish time and bottleneck station per order, with a flag for long orders."""

    source = "kitchen_lines"
    columns = (
        "store_key bigint, date_key bigint, check_num bigint, order_minute timestamp_ntz, last_line_id bigint,"
        " bottleneck_station string, finished_at timestamp_ntz, order_seconds bigint, long_order int"
    )
    partition = "date_key"

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Map each finished line to a candidate completion record for its order."""
        return (
            batch_df.filter("order_start_at IS NOT NULL AND bumped_at IS NOT NULL")
            .select(
                *WAREHOUSE_CHECK_KEYS,
                clock.round_to_minute("order_start_at").alias("order_minute"),
                F.col("line_id").alias("last_line_id"),
                F.col("station_name").alias("bottleneck_station"),
                F.col("bumped_at").alias("finished_at"),
                clock.whole_seconds_between("order_start_at", "bumped_at").alias(
                    "order_seconds"
                ),
            )
            .withColumn("long_order", build_long_order_flag())
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        """Keep the line with the latest finish time for each order."""
        return last_per_key(
            df,
            [*WAREHOUSE_CHECK_KEYS, "order_minute"],
            build_finish_sort_key("finished_at", "last_line_id"),
        )


class OffPremiseShare(LiveTable):
    """Monthly total and off-premise orders and sales per store, with the off-premise share of orders."""

    source = "daily_channel_orders"
    columns = (
        "store_key bigint, month_start date, off_orders bigint, all_orders bigint,"
        f" off_sales {MONEY_TYPE}, all_sales {MONEY_TYPE}"
    )
    partition = "month_start"

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch, with the off-premise `order_share`."""
        return (
            super()
            .read()
            .withColumn("order_share", F.try_divide("off_orders", "all_orders"))
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Map each regular sales row to its month, with total and off-premise amounts."""
        is_off_premise_sql = f"channel_type = '{OFF_PREMISE}'"
        return select_regular_sales(batch_df).selectExpr(
            *STORE_KEYS,
            f"{MONTH_START} AS month_start",
            f"if({is_off_premise_sql}, num_orders, 0) AS off_orders",
            "num_orders AS all_orders",
            f"if({is_off_premise_sql}, sales_amt, 0) AS off_sales",
            "sales_amt AS all_sales",
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        """Sum orders and sales per store and month using exact arithmetic."""
        order_aggs = {name: f"sum({name})" for name in ("off_orders", "all_orders")}
        sales_aggs = {
            name: f"CAST(sum({name}) AS {MONEY_TYPE})"
            for name in ("off_sales", "all_sales")
        }
        return aggregate_by_key(
            df, [*STORE_KEYS, "month_start"], **order_aggs, **sales_aggs
        )
