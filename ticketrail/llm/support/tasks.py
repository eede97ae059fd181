"""Helpers for running NumPy code on texts inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ticketrail.llm.support.arrays import slices_by_size

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 19
VECTOR_SLICE_SIZE = 1024
_VECTOR_SLICE_SCHEMA = "start long, piece binary"


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield complete texts in chunks of about `chunk_bytes`, each chunk with its slice of the array.

    Null is treated as empty, and invalid UTF-8 bytes decode to the replacement character.
    """
    encoded = texts.cast(pa.large_binary())
    for row_slice in slices_by_size(
        pc.binary_length(encoded).fill_null(0).to_numpy() + 1, chunk_bytes
    ):
        yield row_slice, [
            (text or b"").decode(errors="replace")
            for text in encoded[row_slice].to_pylist()
        ]


def make_text_udf(
    func: Callable[[list[str]], pa.Array],
    result_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which takes a chunk of texts and returns one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)


def sum_over_partitions(
    df: DataFrame,
    summarize: Callable[[Batches], np.ndarray],
    size: int,
    shuffle_dtype: type = np.float64,
) -> np.ndarray:
    """Sum the vectors of length `size` that `summarize` computes for each partition.

    Vectors are shuffled in slices and summed incrementally, so neither a task nor the driver holds more than one
    vector, however many partitions there are. They are serialized as `shuffle_dtype` and summed in double precision.
    """
    return _sum_vectors(df.mapInArrow, summarize, size, shuffle_dtype)


def sum_over_groups(
    groups: GroupedData,
    summarize: Callable[[Batches], np.ndarray],
    size: int,
    shuffle_dtype: type = np.float64,
) -> np.ndarray:
    """Like `sum_over_partitions`, but with one vector per group, regardless of how the groups are partitioned."""
    return _sum_vectors(groups.applyInArrow, summarize, size, shuffle_dtype)


def _sum_vectors(
    apply_fn: Callable[..., DataFrame],
    summarize: Callable[[Batches], np.ndarray],
    size: int,
    shuffle_dtype: type,
) -> np.ndarray:
    def to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        serialized = pa.array(
            [values.tobytes() for values in slices.values()], pa.binary()
        )
        return pa.record_batch(
            {"start": pa.array(list(slices), pa.int64()), "piece": serialized}
        )

    def summarize_and_slice(batches: Batches) -> Batches:
        vector = summarize(batches).astype(shuffle_dtype)
        slices = {
            start: vector[start : start + VECTOR_SLICE_SIZE]
            for start in range(0, size, VECTOR_SLICE_SIZE)
        }
        yield to_record_batch(
            {start: values for start, values in slices.items() if values.any()}
        )

    def sum_slices(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, payload in zip(batch["start"].to_pylist(), batch["piece"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    payload.as_buffer(), shuffle_dtype
                ).astype(np.float64)
        yield to_record_batch(sums)

    total = np.zeros(size)
    for start, payload in (
        apply_fn(summarize_and_slice, _VECTOR_SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(sum_slices, _VECTOR_SLICE_SCHEMA)
        .collect()
    ):
        total[start : start + VECTOR_SLICE_SIZE] = np.frombuffer(payload)
    return total
