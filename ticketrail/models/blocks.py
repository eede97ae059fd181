"""Data-parallel fitting: split each key's rows into blocks, summarize each block in a task, and merge the summaries.

Block size is bounded, so a skewed key, such as a store with a third of the data, just gets more blocks. Rows are
assigned to blocks by a hash of the row ID and sorted within each block, and summaries are merged in block order, so
results are deterministic across runs and task retries.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.sources.scratch import materialize

BLOCK_ROWS = 50_000

# Maximum number of summaries merged by one task.
FAN_IN = 32

# Maximum number of tasks per core in one pass.
_MAX_WAVES = 8

MergeFn = Callable[[list[np.ndarray]], np.ndarray]


def pack_array(array: np.ndarray) -> bytes:
    """Serialize a NumPy array for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def unpack_array(value: bytes) -> np.ndarray:
    """Deserialize an array written by `pack_array`."""
    return np.load(io.BytesIO(value))


def columns_to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a matrix."""
    matrix = np.empty((table.num_rows, len(columns)), order="F")
    for i, name in enumerate(columns):
        matrix[:, i] = table[name].to_numpy()
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def serialize(table: pa.Table) -> bytes:
    """Serialize a table as an LZ4-compressed Arrow IPC stream for storage in a binary column."""
    sink = io.BytesIO()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue()


def deserialize(value: pa.Buffer) -> pa.Table:
    """Deserialize a table written by `serialize`."""
    return pa.ipc.open_stream(value).read_all()


def keyed_schema(rows: DataFrame, keys: Sequence[str], columns_ddl: str) -> StructType:
    """Build a nullable schema from the key fields of `rows`, followed by the columns in a DDL string."""
    return StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(columns_ddl)]
    ).toNullable()


def build_result_table(
    table: pa.Table, keys: Sequence[str], **results: Sequence | pa.Array
) -> pa.Table:
    """Build a table from equal-length result columns, repeating the group's key values on every row."""
    n_rows = len(next(iter(results.values())))
    return pa.table(
        {
            **{name: table[name].take(np.zeros(n_rows, dtype=int)) for name in keys},
            **results,
        }
    )


@dataclass(frozen=True)
class Blocks:
    """Rows tagged with a `block` number and hash-partitioned into `tasks` partitions.

    `counts` holds the number of `blocks` per key, and `most` is the largest of those counts.
    """

    rows: DataFrame
    keys: Sequence[str]
    row_id: str
    counts: DataFrame
    most: int
    tasks: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_id: str,
        block_rows: int = BLOCK_ROWS,
    ) -> "Blocks":
        """Count the rows per key and split them into blocks of about `block_rows` rows or fewer."""
        row_counts = materialize(
            aggregate_by_key(rows, keys, n_rows="count(*)"), "block-counts"
        )
        return cls.sized(rows, row_counts, keys, row_id, block_rows)

    @classmethod
    def sized(
        cls,
        rows: DataFrame,
        row_counts: DataFrame,
        keys: Sequence[str],
        row_id: str,
        block_rows: int,
    ) -> "Blocks":
        """Build blocks for the keys in `row_counts`, a materialized table of `n_rows` per key."""
        counts = row_counts.withColumn("blocks", F.expr(f"ceil(n_rows / {block_rows})"))
        n_rows, total_blocks, max_blocks = (
            counts.selectExpr("sum(n_rows)", "sum(blocks)", "max(blocks)")
            .fillna(0)
            .first()
        )
        # Use one partition per `block_rows` rows. With few blocks, add extra partitions to reduce hash collisions.
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(4 * total_blocks, 2 * cores),
            min(n_rows // block_rows, _MAX_WAVES * cores),
            1,
        )
        counts = counts.select(*keys, "blocks")
        blocked = rows.join(counts, list(keys)).withColumn(
            "block", F.expr(f"pmod(xxhash64({row_id}), blocks)")
        )
        return cls(
            blocked.repartition(num_partitions, *keys, "block"),
            keys,
            row_id,
            counts,
            max_blocks,
            num_partitions,
        )

    def beside(self, shared: DataFrame) -> PandasCogroupedOps:
        """Cogroup every block, including empty ones, with a copy of its key's `shared` rows, such as a model."""
        group_cols = [*self.keys, "block"]
        block_ids = self.counts.selectExpr(
            *self.keys, "explode(sequence(0L, blocks - 1)) AS block"
        )
        replicated = shared.join(block_ids, list(self.keys)).repartition(
            self.tasks, *group_cols
        )
        return (
            self.rows.drop("blocks")
            .groupBy(*group_cols)
            .cogroup(replicated.groupBy(*group_cols))
        )

    def summarize(
        self, summarize_block: Callable[[pa.Table], np.ndarray], merge: MergeFn
    ) -> DataFrame:
        """Summarize each block and merge the results into one serialized `summary` per key."""
        summaries = self._map(
            "summary", lambda table: pack_array(summarize_block(table))
        )
        return _tree_merge(summaries, self.keys, self.most, merge)

    @contextmanager
    def cached(self) -> Iterator["CachedBlocks"]:
        """Persist the blocks for repeated passes. A lost block is recomputed from its materialized source."""
        rows = self._map("content", serialize).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield CachedBlocks(rows, self.keys, self.most)
        finally:
            rows.unpersist()

    def _map(self, output_col: str, convert: Callable[[pa.Table], bytes]) -> DataFrame:
        group_cols = [*self.keys, "block"]
        row_id = self.row_id

        def convert_block(table: pa.Table) -> pa.Table:
            return build_result_table(
                table, group_cols, **{output_col: [convert(table.sort_by(row_id))]}
            )

        return self.rows.groupBy(*group_cols).applyInArrow(
            convert_block, _schema_with_binary_column(self.rows, group_cols, output_col)
        )


@dataclass(frozen=True)
class CachedBlocks:
    """Persisted blocks, one per row, stored in Arrow format to avoid converting them on every pass."""

    rows: DataFrame
    keys: Sequence[str]
    most: int

    def total(
        self,
        summarize_block: Callable[..., np.ndarray],
        states: DataFrame | None = None,
    ) -> DataFrame:
        """Sum the block summaries into one serialized `summary` per key.

        If `states` is given, only its keys are included, and each key's serialized `state` is passed to all its `blocks`.
        """
        return _tree_merge(
            self.partial_sums(summarize_block, states), self.keys, self.most, _added
        )

    def partial_sums(
        self,
        summarize_block: Callable[..., np.ndarray],
        states: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the map-side sums that `total` shuffles: one `summary` per task and key, tagged with its first `block`.

        The join with `states` may partition blocks differently on each run, so in that case each block keeps its own row.
        """
        group_cols, rows, sum_keys, arg_cols = (
            [*self.keys, "block"],
            self.rows,
            list(self.keys),
            [],
        )
        if states is not None:
            block_states = states.selectExpr(
                *self.keys, "explode(sequence(0L, blocks - 1)) AS block", "state"
            )
            rows, sum_keys, arg_cols = (
                rows.join(block_states, group_cols),
                group_cols,
                ["state"],
            )

        def summarize(block: pa.RecordBatch) -> np.ndarray:
            table = deserialize(block["content"][0].as_buffer())
            return summarize_block(
                table, *[unpack_array(block[name][0].as_py()) for name in arg_cols]
            )

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            )
            for _, group in groupby(
                blocks, lambda block: block.select(sum_keys).to_pylist()
            ):
                first_block = next(group)
                summary = _added(map(summarize, chain([first_block], group)))
                yield first_block.select(group_cols).append_column(
                    "summary", pa.array([pack_array(summary)])
                )

        return rows.mapInArrow(
            summarize_partition, _schema_with_binary_column(rows, group_cols, "summary")
        )


def _added(summaries: Iterable[np.ndarray]) -> np.ndarray:
    """Sum in double precision, so the result is insensitive to how single-precision summaries are grouped."""
    return reduce(partial(np.add, dtype=float), summaries)


def _schema_with_binary_column(
    rows: DataFrame, columns: Sequence[str], binary_col: str
) -> StructType:
    return StructType([rows.schema[column] for column in columns]).add(
        binary_col, "binary"
    )


def _tree_merge(
    summaries: DataFrame, keys: Sequence[str], max_blocks: int, merge: MergeFn
) -> DataFrame:
    """Tree-reduce each key's summaries, merging at most `FAN_IN` at a time."""
    group_cols = [*keys, "block"]

    def merge_group(table: pa.Table) -> pa.Table:
        parts = [
            unpack_array(part) for part in table.sort_by("part")["summary"].to_pylist()
        ]
        return build_result_table(table, group_cols, summary=[pack_array(merge(parts))])

    blocks_per_summary = 1
    while blocks_per_summary < max_blocks:
        regrouped = summaries.selectExpr(
            *keys, f"block div {FAN_IN} AS block", "block AS part", "summary"
        )
        summaries = regrouped.groupBy(*group_cols).applyInArrow(
            merge_group, _schema_with_binary_column(regrouped, group_cols, "summary")
        )
        blocks_per_summary *= FAN_IN
    return summaries.drop("block")
