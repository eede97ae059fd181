"""Incremental refresh of the stored station item counts."""

import math
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.keys import STORE_DAY_KEYS, STORE_KEYS
from ticketrail.plans import stations
from ticketrail.settings import DEFAULT_SETTINGS, Settings
from ticketrail.sources.folders import Folder
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.schemas import STATION_ITEMS_SCHEMA
from ticketrail.sources.scratch import materialize, workspace
from ticketrail.sources.warehouse import Warehouse
from ticketrail.streaming.stored_table import StoredTable

_COLUMNS = [
    "line_id",
    *STORE_DAY_KEYS,
    "station_name",
    "ticket_time",
    "items_at_station",
    "total_items",
]
_SCHEMA = StructType([STATION_ITEMS_SCHEMA[name] for name in _COLUMNS])
_STORE_DAY_KEYS = [*STORE_KEYS, "date_key"]


def station_counts_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    through: date = date.max,
    batches: int = 3,
) -> DataFrame:
    """Update the stored station item counts with the lines loaded since the last refresh, and return the table.

    Load dates up to `through` are processed in ascending order, in at most `batches` batches. Each batch recomputes
    only the store-days affected by its lines. The batch ID combines its last load date and that date's line count, so
    an interrupted refresh resumes where it stopped, and that load date is reprocessed if it has since gained lines.
    """
    warehouse = settings.warehouse(spark, data_dir)
    table_dir = Outputs(spark, output_dir, data_dir).folder / "station_counts"
    table = StoredTable(table_dir, _SCHEMA, "business_date")
    table.recover()

    pending_loads = _get_pending_loads(
        warehouse.table("kitchen_lines"), table.applied_batches(), through
    )
    batch_ends = {
        pending_loads[math.ceil(len(pending_loads) * batch_number / batches) - 1]
        for batch_number in range(1, batches + 1)
        if pending_loads
    }

    warehouse = warehouse.between(settings.station_dates)
    start_date = pending_loads[0][0] if pending_loads else None
    for end_date, n_lines in sorted(batch_ends):
        with workspace(spark) as scratch_dir:
            counts_df = _recount_affected_store_days(
                warehouse, start_date, end_date, scratch_dir
            )
            table.merge(
                f"{end_date}_{n_lines:015d}",
                counts_df,
                partial(_replace_store_days, counts=counts_df),
            )
        start_date = end_date + timedelta(days=1)
    return table.read()


def _get_pending_loads(
    lines_df: DataFrame, applied_batch_ids: list[str], through: date
) -> list[tuple[date, int]]:
    """Return sorted (load date, line count) pairs for the loads that the applied batches have not fully processed."""
    last_load_date, _, n_lines = max(
        applied_batch_ids, default=str(date.min)
    ).partition("_")
    high_water_mark = (date.fromisoformat(last_load_date), int(n_lines or 0))
    loads = (
        _filter_by_load_date(lines_df, high_water_mark[0], through)
        .groupBy("loaded_on")
        .count()
        .collect()
    )
    return sorted(tuple(load) for load in loads if tuple(load) > high_water_mark)


def _filter_by_load_date(
    lines_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    return lines_df.filter(
        f"loaded_on BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )


def _recount_affected_store_days(
    warehouse: Warehouse, start_date: date, end_date: date, scratch_dir: Folder
) -> DataFrame:
    """Recompute counts for store-days with lines loaded in the date range, using all lines loaded up to `end_date`."""
    lines_df = warehouse.table("kitchen_lines")
    affected_days_df = materialize(
        _filter_by_load_date(lines_df, start_date, end_date)
        .select(*_STORE_DAY_KEYS)
        .distinct(),
        "touched-days",
        scratch_dir,
    )
    is_affected_date = F.col("date_key").isin(
        [key for (key,) in affected_days_df.select("date_key").distinct().collect()]
    )
    fact_dfs = [
        _filter_by_load_date(lines_df, date.min, end_date),
        warehouse.table("guest_checks"),
        warehouse.table("employee_meals"),
    ]
    affected_fact_dfs = [
        df.filter(is_affected_date).join(affected_days_df, _STORE_DAY_KEYS, "left_semi")
        for df in fact_dfs
    ]
    entrees_df = stations.extract_guest_entrees(
        *affected_fact_dfs, warehouse.table("calendar_days")
    )
    intervals_df = materialize(
        entrees_df.select(*stations.ITEM_COLUMNS, *stations.COOKING_INTERVAL_COLUMNS),
        "station-items",
        scratch_dir,
    )
    return materialize(
        stations.count_items_cooking(intervals_df).select(*_COLUMNS),
        "counts",
        scratch_dir,
    )


def _replace_store_days(stored: DataFrame, counts: DataFrame) -> DataFrame:
    unchanged_df = stored.join(
        counts.select(*STORE_DAY_KEYS).distinct(), STORE_DAY_KEYS, "left_anti"
    )
    return unchanged_df.unionByName(counts)
