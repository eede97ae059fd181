"""A Parquet table partitioned by date and store bucket, so each batch reads and writes only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.sources.folders import Folder

# Buckets are store key ranges, so adding stores adds buckets without increasing the cost of rewriting each one.
STORES_PER_BUCKET = 64

_BUCKET_COLUMN = "store_bucket"
_BUCKET_SQL = f"store_key div {STORES_PER_BUCKET} AS {_BUCKET_COLUMN}"


@dataclass(frozen=True)
class PartitionedDataset:
    """A dataset under `folder`, partitioned by the column named in `date` and then by store bucket."""

    folder: Folder
    schema: StructType
    date: str

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self._read([self.folder])

    def read_touched_by(self, batch_df: DataFrame) -> DataFrame:
        """Read only the partitions affected by the batch, without listing any other directories."""
        affected_partitions = (
            batch_df.selectExpr(f"CAST({self.date} AS STRING)", _BUCKET_SQL)
            .distinct()
            .collect()
        )
        return self._read(
            [
                self.folder / f"{self.date}={day}/{_BUCKET_COLUMN}={bucket}"
                for day, bucket in affected_partitions
            ]
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
        self._writer(rows).option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, mode="overwrite"
        )

    def append(self, rows: DataFrame) -> None:
        """Append the rows to their partitions."""
        self._writer(rows).parquet(self.folder.path, mode="append")

    def _read(self, folders: list[Folder]) -> DataFrame:
        spark = self.folder.spark
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return spark.range(0).select(
                *[
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in self.schema
                ]
            )
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        bucketed_df = rows.selectExpr(*self.schema.names, _BUCKET_SQL)
        return bucketed_df.hint(
            "rebalance", self.date, _BUCKET_COLUMN
        ).write.partitionBy(self.date, _BUCKET_COLUMN)
