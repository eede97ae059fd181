"""Read and write job outputs: tables, reports and models."""

import json
import logging
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.sources.csv_format import WRITE_OPTIONS
from ticketrail.sources.folders import Folder
from ticketrail.sources.scope import Stores
from ticketrail.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

_STORE_PARTITION_PATTERN = re.compile(r"store_key=(-?\d+)")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, preserving its column order even when it includes partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document, such as model metadata, to a new directory."""
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(document))).write.text(path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON document written by `write_json`."""
    return json.loads(spark.read.text(path).first()[0])


class Outputs:
    """An output directory with one subdirectory per table, report or model.

    Per-store tables are updated by overwriting store partitions. Reports and models are never overwritten: each run
    adds a version named after its start time. If `path` is omitted, a new directory under `spark.checkpoint.dir` is
    used. A path that overlaps an input directory is rejected. `stores` sets the stores in scope for the run; if
    omitted, the scope is the stores present in the written rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        *input_dirs: str,
        stores: Stores | None = None,
    ) -> None:
        self.spark, self._stores = spark, stores
        self.folder = (
            Folder(spark, path)
            if path
            else get_shared_folder(spark).unique_child("ticketrail-output")
        )
        self._version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        for input_dir in input_dirs if path else ():
            if self.folder.overlaps(Folder(spark, input_dir)):
                raise ValueError(
                    f"The output folder {path} overlaps the input folder {input_dir}."
                )
        log.info("Writing outputs to %s", self.folder.path)

    def write_by_store(
        self, name: str, rows: DataFrame, rebalance: bool = True
    ) -> None:
        """Write Parquet partitioned by store, overwriting only the partitions of in-scope stores.

        An in-scope store that no longer has rows is overwritten with an empty partition. Rebalancing writes one file
        per small store and splits large stores across tasks. It can be skipped for rows read from per-store files.
        """
        output_df = rows.hint("rebalance", "store_key") if rebalance else rows
        self._replace_stores(name, output_df, "parquet", compression="zstd")

    def write_lines_by_store(
        self, name: str, lines_df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Like `write_by_store`, but write one CSV file per store from preformatted `line` text (no quotes or tabs)."""
        sorted_df = lines_df.repartition("store_key").sortWithinPartitions(
            "store_key", *order_by
        )
        self._replace_stores(
            name, sorted_df.select("store_key", "line"), "csv", sep="\t"
        )

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> str:
        """Overwrite a table that is not partitioned by store and return its path."""
        options = WRITE_OPTIONS if file_format == "csv" else {}
        rows.write.save((self.folder / name).path, file_format, "overwrite", **options)
        return (self.folder / name).path

    def publish(self, name: str, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Write the rows with `write_by_store` and read them back from storage."""
        self.write_by_store(name, rows, rebalance)
        return self.read(name, rows.schema)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a per-store table, filtered to the in-scope stores."""
        return self._of_own_stores(
            read_parquet(self.spark, (self.folder / name).path, schema)
        )

    def read_lines(self, name: str) -> DataFrame:
        """Read the output of `write_lines_by_store`, filtered to the in-scope stores."""
        reader = self.spark.read.schema("line string, store_key bigint")
        return self._of_own_stores(reader.csv((self.folder / name).path, sep="\t"))

    def write_csv(
        self, name: str, rows: DataFrame, order_by: Sequence[str | Column] = ()
    ) -> None:
        """Write a report as CSV with a header. If `order_by` is given, rows are sorted across the part files."""
        output_df = rows.orderBy(*order_by) if order_by else rows
        output_df.write.options(**WRITE_OPTIONS).csv(self.new_version(name))

    def new_version(self, name: str) -> str:
        """Return the path for this run's version of a report or model."""
        return (self.folder / name / self._version).path

    def latest_version(self, name: str) -> str:
        """Return the path of the latest version of a report or model."""
        return (self.folder / name / max((self.folder / name).children())).path

    def _replace_stores(
        self, name: str, rows: DataFrame, file_format: str, **options: str
    ) -> None:
        table_dir = self.folder / name
        existing_partitions = [
            (partition_dir, partition_dir.children())
            for partition_dir in self._own_folders(table_dir)
        ]
        rows.write.save(
            table_dir.path,
            file_format,
            "overwrite",
            "store_key",
            partitionOverwriteMode="dynamic",
            **options,
        )
        for partition_dir, previous_files in existing_partitions:
            if partition_dir.children() == previous_files:
                rows.drop("store_key").limit(0).write.save(
                    partition_dir.path, file_format, "overwrite", **options
                )

    def _of_own_stores(self, rows: DataFrame) -> DataFrame:
        return rows if self._stores is None else rows.filter(self._stores.condition())

    def _own_folders(self, table_dir: Folder) -> list[Folder]:
        if self._stores is None:
            return []
        matches = filter(
            None, map(_STORE_PARTITION_PATTERN.fullmatch, table_dir.children())
        )
        return [
            table_dir / match[0] for match in matches if int(match[1]) in self._stores
        ]
