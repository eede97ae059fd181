"""Tests that rendezvous hashing balances shards by weight and minimizes data movement when resharding."""

import math

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import get_final_plan, to_sorted_tuples
from ticketrail.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    plan_resharding,
)

NUM_KEYS = 40_000


@pytest.fixture
def keys(spark: SparkSession) -> DataFrame:
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys: DataFrame) -> None:
    counts = to_sorted_tuples(
        keys.groupBy(rendezvous_shard("doc_id", {3: 1, 5: 2, 9: 5})).count()
    )
    assert counts == [
        (shard, pytest.approx(NUM_KEYS * weight / 8, rel=0.04))
        for shard, weight in [(3, 1), (5, 2), (9, 5)]
    ]


def test_key_is_assigned_to_shard_with_highest_weighted_score(keys: DataFrame) -> None:
    weights = {3: 1, 5: 2, 9: 5}
    hashes_df = keys.limit(2000).selectExpr(
        "*", *[f"xxhash64(0, string(doc_id), {shard})" for shard in weights]
    )
    for _, *hashes, assigned_shard in to_sorted_tuples(
        hashes_df.select("*", rendezvous_shard("doc_id", weights))
    ):
        scores = {
            shard: math.pow(hash_value % 2**64 / 2**64, 1 / weights[shard])
            for shard, hash_value in zip(weights, hashes)
        }
        assert assigned_shard == max(scores, key=scores.get)


def test_adding_or_upweighting_shard_moves_rows_only_to_that_shard(
    keys: DataFrame,
) -> None:
    for new_weights, target_shard, moved_fraction in [
        (uniform_shard_weights(9), 8, 1 / 9),
        ({**uniform_shard_weights(8), 2: 3.0}, 2, 3 / 10 - 1 / 8),
    ]:
        moves_df = plan_resharding(keys, uniform_shard_weights(8), new_weights)
        assert to_sorted_tuples(moves_df.groupBy("to_shard").count()) == [
            (target_shard, pytest.approx(NUM_KEYS * moved_fraction, rel=0.05))
        ]


def test_removing_shard_moves_only_its_rows(keys: DataFrame) -> None:
    moves_df = plan_resharding(keys, uniform_shard_weights(4), {0: 1, 1: 1, 3: 1})
    assert set(to_sorted_tuples(moves_df, "from_shard", "to_shard")) == {
        (2, 0),
        (2, 1),
        (2, 3),
    }


def test_shard_assignment_is_independent_of_key_type(keys: DataFrame) -> None:
    int_key_shard, long_key_shard = (
        rendezvous_shard(keys.doc_id.cast(key_type), uniform_shard_weights(8))
        for key_type in ("int", "long")
    )
    assert keys.filter(int_key_shard != long_key_shard).isEmpty()


def test_assigns_slots_to_edge_case_rows_without_python_udfs(
    spark: SparkSession,
) -> None:
    sharded_df = assign_shards(
        with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        uniform_shard_weights(3),
    )
    rows = to_sorted_tuples(sharded_df, "shard", "slot", "doc_id")
    assert len(rows) == len(EDGE_CASE_ROWS)
    for shard in range(3):
        slots = [slot for row_shard, slot, _ in rows if row_shard == shard]
        assert slots == list(range(len(slots)))
    assert len({(shard, key) for shard, _, key in rows}) == len(
        {key for key, _ in EDGE_CASE_ROWS}
    )
    assert_clashing_columns_preserved(sharded_df)
    assert "Python" not in get_final_plan(sharded_df.select("shard", "slot"))


def test_empty_input_returns_empty_output(keys: DataFrame) -> None:
    assert (
        to_sorted_tuples(assign_shards(keys.limit(0), uniform_shard_weights(2))) == []
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(weights: dict[int, float]) -> None:
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard("doc_id", weights)
