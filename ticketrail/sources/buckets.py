"""Bucket tables by store-day so that rows are shuffled only once across steps.

Checks, orders, slots and labor hours all fall within a single store-day. Tables with the same store-day bucketing can
therefore be aggregated, unioned and joined at any of these grains without a shuffle. The bucket count scales with the
row count, so per-task sort memory is the same for large and small restaurant chains.
"""

import math
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketrail.keys import STORE_DAY_KEYS, STORE_KEYS

ROWS_PER_BUCKET = 200_000

# The minimum row count that justifies a separate task, and Spark's limit on the number of buckets.
_LEAST_ROWS, _MAX_BUCKETS = 20_000, 100_000

# By default, Spark shuffles when join keys are a superset of the bucket keys, and may read many buckets in one task.
_BUCKETING_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}

_session_ref_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}
_lock = threading.Lock()


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on `keys` into `count` buckets. A count of 0 disables it, so each step shuffles as needed."""

    keys: Sequence[str] = ()
    count: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, *self.keys) if self else df


NO_BUCKETS = BucketSpec()


def choose_day_buckets(df: DataFrame, date_column: str = "business_date") -> BucketSpec:
    """Size store-day buckets for the data, or return `NO_BUCKETS` if any store-day exceeds `ROWS_PER_BUCKET`."""
    daily_counts = df.groupBy(*STORE_KEYS, date_column).count()
    total_rows, max_daily_rows = daily_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    if max_daily_rows > ROWS_PER_BUCKET:
        return NO_BUCKETS
    cores = df.sparkSession.sparkContext.defaultParallelism
    required_buckets = math.ceil(total_rows / ROWS_PER_BUCKET)
    core_aligned_buckets = min(
        cores * math.ceil(required_buckets / cores), math.ceil(total_rows / _LEAST_ROWS)
    )
    return BucketSpec(
        STORE_DAY_KEYS, min(max(required_buckets, core_aligned_buckets), _MAX_BUCKETS)
    )


@contextmanager
def bucket_by_bucket(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to use bucketed scans and joins. This does not affect results.

    Usage is reference-counted per session, and the original settings are restored when the last thread exits.
    """
    with _lock:
        if not _session_ref_counts[spark]:
            _saved_settings[spark] = _swap_settings(spark, _BUCKETING_SETTINGS)
        _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _session_ref_counts[spark] -= 1
            if not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                _swap_settings(spark, _saved_settings.pop(spark))


def _swap_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings
