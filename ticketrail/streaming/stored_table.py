"""A plain Parquet table, partitioned by date and store bucket, with exactly-once batch merges."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ticketrail.sources.folders import Folder
from ticketrail.streaming.partitions import PartitionedDataset


@dataclass(frozen=True)
class StoredTable:
    """A table with its data in the `rows` directory and one commit marker per merged batch in `applied`.

    A merge rewrites only the affected partitions. Their new contents are fully staged in `pending` before being
    committed. After an interruption, a completely staged batch is committed again and an incomplete one is ignored,
    so no rows are lost or duplicated. Batches must be applied sequentially, and each retried until it succeeds.
    """

    folder: Folder
    schema: StructType
    partition: str

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._rows.read()

    def applied_batches(self) -> list[str]:
        """Return the sorted IDs of the committed batches."""
        return (self.folder / "applied").children()

    def recover(self) -> None:
        """Complete any merge that was interrupted while committing its staged partitions."""
        for attempt_name in (self.folder / "pending").children():
            batch_id = attempt_name.rpartition("-")[0]
            staging_dir = self.folder / "pending" / attempt_name / "rows"
            if not self._is_applied(batch_id) and (staging_dir / "_complete").exists():
                self._publish(staging_dir, batch_id)

    def merge(
        self,
        batch_id: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by `updates_df` with `merge_fn`, unless the batch is already committed."""
        self.recover()
        if self._is_applied(batch_id):
            return
        merged_df = merge_fn(self._rows.read_touched_by(updates_df))
        attempt_dir = (self.folder / "pending").create_child(batch_id)
        merged_df.select(*self.schema.names).write.parquet((attempt_dir / "rows").path)
        (attempt_dir / "rows").mark("_complete")
        self._publish(attempt_dir / "rows", batch_id)
        attempt_dir.discard()

    @property
    def _rows(self) -> PartitionedDataset:
        return PartitionedDataset(self.folder / "rows", self.schema, self.partition)

    def _is_applied(self, batch_id: str) -> bool:
        return (self.folder / "applied" / batch_id).exists()

    def _publish(self, staging_dir: Folder, batch_id: str) -> None:
        self._rows.replace(
            self.folder.spark.read.schema(self.schema).parquet(staging_dir.path)
        )
        (self.folder / "applied").mark(batch_id)
