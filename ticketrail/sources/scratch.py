"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec, bucket_by_bucket
from ticketrail.sources.folders import Folder, OwnFolder

_COMPRESSION_OPTIONS = {"compression": "zstd"}
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

_application_folders: dict[str, OwnFolder] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the `spark.checkpoint.dir` directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ticketrail-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Folder]:
    """Yield a shared scratch directory for one step of a long-running job, and delete it on exit."""
    scratch_dir = get_shared_folder(spark).create_child("ticketrail")
    try:
        yield scratch_dir
    finally:
        scratch_dir.discard()


def materialize(
    rows: DataFrame,
    label: str,
    within: Folder | None = None,
    compact: bool = False,
    buckets: BucketSpec = NO_BUCKETS,
) -> DataFrame:
    """Compute the rows once, write them to shared storage as Parquet, and return a DataFrame over the result.

    This truncates the lineage and survives executor loss. Unlike a plain checkpoint, it also supports column pruning
    and gives the planner accurate size statistics: a small lookup table is broadcast before the other side is
    shuffled, and a large one uses a shuffle join. The table is retained until the application exits or, if `within`
    is given, until that directory is deleted.

    `compact` minimizes the size on disk, which can be a hundred times smaller than the size in memory. Use it for
    fact-sized tables, not for lookup tables that Spark might broadcast based on their file size.

    `buckets` allows aggregations and joins on the bucket keys without a shuffle. Spark only reads bucketing metadata
    from its catalog, so the table is registered under a unique name until the returned DataFrame has been created.
    """
    spark = rows.sparkSession
    path = (within or get_application_folder(spark)).unique_child(label).path
    writer = buckets.deal(rows).write.options(
        **(_COMPRESSION_OPTIONS if compact else _NO_DICTIONARY_OPTIONS)
    )
    if not buckets:
        writer.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    table_name = f"ticketrail_{uuid.uuid4().hex}"
    try:
        with bucket_by_bucket(spark):
            writer.bucketBy(buckets.count, *buckets.keys).saveAsTable(
                table_name, "parquet", path=Folder(spark, path).uri()
            )
        # Strip the table qualifier from the columns, or a union cannot detect that its inputs share the same bucketing.
        return spark.table(table_name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def delete_intermediates(spark: SparkSession) -> None:
    """Delete intermediate tables left by earlier jobs in a long-lived session, invalidating their unread results."""
    with _lock:
        if spark.sparkContext.applicationId in _application_folders:
            _application_folders.pop(spark.sparkContext.applicationId).discard()


def get_application_folder(spark: SparkSession) -> OwnFolder:
    """Get or create the shared directory for intermediate tables retained until the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = get_shared_folder(spark).create_child(
                "ticketrail"
            )
            _application_folders[app_id].discard_at_exit()
        return _application_folders[app_id]
