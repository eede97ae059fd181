"""Tests for aggregating per-block summaries over cached blocks."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ticketrail.models.blocks import FAN_IN, Blocks, pack_array, unpack_array

NUM_ROWS = 3000


@pytest.fixture
def blocks(spark: SparkSession) -> Blocks:
    """Return skewed blocks: key 0 has one row, and key 1 has the rest, in more blocks than one task merges."""
    df = spark.range(NUM_ROWS).selectExpr("id", "least(id, 1) AS key")
    return Blocks.of(df, ["key"], "id", block_rows=NUM_ROWS // (3 * FAN_IN))


@pytest.mark.parametrize("tasks", [1, 5])
def test_each_task_emits_one_partial_sum_per_key_and_total_is_exact(
    blocks: Blocks, tasks: int
) -> None:
    def count_and_sum(table: pa.Table) -> np.ndarray:
        return np.array(
            [table.num_rows, 101 * table["id"].to_numpy().sum()], np.float32
        )

    repartitioned = replace(
        blocks, rows=blocks.rows.repartition(tasks, "key", "block"), tasks=tasks
    )
    with repartitioned.cached() as cached:
        assert cached.partial_sums(count_and_sum).count() == tasks + 1
        totals = {
            key: unpack_array(summary).tolist()
            for key, summary in cached.total(count_and_sum).collect()
        }
    assert totals == {0: [1, 0], 1: [NUM_ROWS - 1, 101 * sum(range(NUM_ROWS))]}


def test_total_skips_keys_without_state(blocks: Blocks) -> None:
    states_df = blocks.rows.filter("id = 1").select(
        "key", "blocks", F.lit(pack_array(np.array([0.5]))).alias("state")
    )
    with blocks.cached() as cached:
        totals = cached.total(
            lambda table, state: state * table.num_rows, states_df
        ).collect()
    assert [(key, unpack_array(summary).tolist()) for key, summary in totals] == [
        (1, [(NUM_ROWS - 1) / 2])
    ]
