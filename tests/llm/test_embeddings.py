"""Test that embedding deduplication matches a brute-force all-pairs comparison, regardless of tiling."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import with_clashing_columns
from tests.support import to_sorted_tuples
from ticketrail.llm.embeddings.duplicates import (
    VALUES_PER_BLOCK,
    block_pairs,
    find_embedding_duplicates,
)
from ticketrail.llm.embeddings.tiles import PANEL_SIZE, Tile
from ticketrail.llm.jobs import similar_embeddings

Row = tuple[int | None, list[float | None] | None, int | None]


def table(spark: SparkSession, rows: list[Row]) -> DataFrame:
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    ).coalesce(2)


def brute_force_embedding_classes(
    rows: list[Row], threshold: float = 0.93
) -> list[tuple]:
    vectors = {vec_id: np.array(vector or [0], float) for vec_id, vector, _ in rows}
    valid_rows = [
        (vec_id, label)
        for vec_id, _, label in rows
        if label is not None and 0 < np.abs(vectors[vec_id]).sum() < np.inf
    ]
    unit_vectors = {
        vec_id: vectors[vec_id] / np.linalg.norm(vectors[vec_id])
        for vec_id, _ in valid_rows
    }
    neighbors = {vec_id: [] for vec_id in vectors}
    for vec_id, label in valid_rows:
        candidates = [
            other_id
            for other_id, other_label in valid_rows
            if other_label == label and other_id != vec_id
        ]
        neighbors[vec_id] = [
            other_id
            for other_id in candidates
            if unit_vectors[vec_id] @ unit_vectors[other_id] >= threshold
        ]
    component = {}
    for root_id in sorted(vectors):
        stack = [root_id]
        while stack:
            if (vec_id := stack.pop()) not in component:
                component[vec_id] = root_id
                stack += neighbors[vec_id]
    return [
        (vec_id, len(neighbors[vec_id]), component[vec_id], component[vec_id] == vec_id)
        for vec_id in sorted(vectors)
    ]


@pytest.fixture(scope="module")
def rows() -> list[Row]:
    """Generate noise, a cluster with cosine similarities around the threshold, a chain along an arc, and duplicates."""
    rng = np.random.default_rng(5)
    angles = np.arange(0, 3, 0.3)
    arc = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((len(angles), 14))])
    anisotropic_noise = rng.normal(size=(250, 16)) * np.r_[6, np.ones(15)]
    cluster = np.ones(16) + rng.normal(scale=0.3, size=(120, 16))
    vectors = np.vstack(
        [arc, anisotropic_noise, cluster, np.tile(cluster[0], (60, 1)), 7 * cluster[:5]]
    )
    labels = [int(i > len(arc) and i % 7 == 0) for i in range(len(vectors))]
    return list(
        zip((rng.permutation(len(vectors)) - 20).tolist(), vectors.tolist(), labels)
    )


@pytest.mark.parametrize(
    "block_values", [VALUES_PER_BLOCK, 16 * 70], ids=["one block", "many blocks"]
)
def test_neighbor_counts_and_components_match_brute_force(
    spark: SparkSession, rows: list[Row], block_values: int
) -> None:
    expected = brute_force_embedding_classes(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < len(rows) - 100
    assert (
        to_sorted_tuples(
            find_embedding_duplicates(table(spark, rows), block_values=block_values)
        )
        == expected
    )


def test_job_matches_brute_force_on_full_table(
    spark: SparkSession, sample: str
) -> None:
    records = pq.read_table(
        f"{sample}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    ).to_pylist()
    assert to_sorted_tuples(
        similar_embeddings(spark, sample)
    ) == brute_force_embedding_classes([tuple(row.values()) for row in records])


@pytest.mark.parametrize("threshold", [0.3, 0.93, 0.999])
@pytest.mark.parametrize("first_block", [600, 1300])
def test_tile_emits_each_similar_pair_once(threshold: float, first_block: int) -> None:
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(40, 24))
    noise = rng.normal(size=(1300, 24)) * rng.random((1300, 1)) / 3
    tile = Tile.of(centers[rng.integers(40, size=1300)] + noise, threshold)
    actual = sorted(pair for batch in tile.links(first_block) for pair in zip(*batch))
    pairs = zip(*np.nonzero(np.triu(tile.units @ tile.units.T >= threshold, 1)))
    assert (
        actual
        == [(a, b) for a, b in pairs if first_block == 1300 or a < first_block <= b]
        != []
    )


def test_leading_dimensions_prune_nearly_all_unrelated_pairs() -> None:
    tile = Tile.of(np.random.default_rng(2).normal(size=(2 * PANEL_SIZE, 256)), 0.93)
    first_stage = Tile(tile.units, tile.stages[:1], tile.threshold)
    left_indices, _ = first_stage.survivors(
        np.arange(PANEL_SIZE), np.arange(PANEL_SIZE, 2 * PANEL_SIZE)
    )
    assert tile.stages[0].shape[1] < 64 and len(left_indices) < 5


def test_prunes_block_pairs_far_apart_on_first_axis(spark: SparkSession) -> None:
    spans = [(-1.0, -0.6), (-0.5, -0.2), (-0.1, 0.0), (0.1, 0.2), (0.9, 1.0)]
    endpoints = [
        ("a", block, position) for block, span in enumerate(spans) for position in span
    ]
    pairs_df = block_pairs(
        spark.createDataFrame(endpoints, "space string, block long, position double"),
        0.93,
    )
    assert to_sorted_tuples(pairs_df.filter("low < high"), "low", "high") == [
        (0, 1),
        (1, 2),
        (1, 3),
        (2, 3),
    ]
    assert pairs_df.filter("low = high").count() == len(spans)


def test_threshold_comparison_uses_double_precision(spark: SparkSession) -> None:
    above, below = (
        [cosine, float(np.sqrt(1 - cosine**2))]
        for cosine in (0.93 + 1e-12, 0.93 - 1e-12)
    )
    result_df = find_embedding_duplicates(
        table(
            spark,
            [(1, [1.0, 0.0], 0), (2, above, 0), (3, [1.0, 0.0], 1), (4, below, 1)],
        )
    )
    assert to_sorted_tuples(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


@pytest.mark.parametrize("block_values", [VALUES_PER_BLOCK, 1])
def test_invalid_rows_are_unmatched_and_duplicates_match_each_other(
    spark: SparkSession, block_values: int
) -> None:
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    unmatched_rows = [
        *[(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)],
        (30, [1.0, 1.0, 0.0], 0),
    ]
    unmatched_rows += [(31, [1.0, 1.0], None), (32, [1.0, 1.0], None)]
    duplicate_rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-310, 1e-310], 0),
    ]
    vectors_df = table(
        spark, [(None, [1.0, 1.0], 0), *duplicate_rows, *unmatched_rows]
    ).withColumnRenamed("label", "topic")
    result_df = find_embedding_duplicates(
        with_clashing_columns(vectors_df), label="topic", block_values=block_values
    )
    assert to_sorted_tuples(result_df) == [
        (None, 0, None, True),
        *[(vec_id, 3, 1, vec_id == 1) for vec_id, *_ in duplicate_rows],
        *[(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows],
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark: SparkSession) -> None:
    assert to_sorted_tuples(find_embedding_duplicates(table(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        find_embedding_duplicates(table(spark, []), threshold=1.5)
