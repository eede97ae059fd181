"""Tests for the LSH Forest similarity join, checked against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm import samples
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import Configure, to_sorted_tuples
from ticketrail.llm.similarity import links as linking
from ticketrail.llm.similarity.classes import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ticketrail.llm.similarity.forest import BANDS, LshForest, max_common_prefix_lengths
from ticketrail.llm.support import frames

SLIDING_WINDOW_WORDS = generate_text(3, 160).split()
TEXTS = [
    *(
        replace_random_words(generate_text(1, 150), 1 + seed % 3, seed)
        for seed in range(60)
    ),
    *[generate_text(1, 150)] * 40,
    *(" ".join(SLIDING_WINDOW_WORDS[start : start + 100]) for start in range(0, 60, 6)),
    *(" ".join(generate_text(4, 54).split()[:size]) for size in (54, 44, 43)),
    *(generate_text(5, 40) + " " + generate_text(seed, 40) for seed in range(10, 40)),
    *("Two words", "two, WORDS!", "two", "...", "...", "!!!", "", None),
]


def brute_force_similarity_classes(texts: list[str | None]) -> list[tuple]:
    """Compute the expected output of `cluster_near_duplicates` by comparing all pairs of texts."""
    words = list(map(words_of, texts))
    shingles = [
        {
            tuple(w[start : start + 5])
            for start in range(max(len(w) - 4, min(len(w), 1)))
        }
        for w in words
    ]
    contents = [text or "" for text in texts]
    neighbors, cluster_ids = [set() for _ in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if contents[a] == contents[b] or 5 * len(shingles[a] & shingles[b]) >= 4 * max(
            len(shingles[a] | shingles[b]), 1
        ):
            neighbors[a].add(b)
            neighbors[b].add(a)
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (
            doc_id,
            cluster_id,
            cluster_ids.count(cluster_id),
            len(neighbors[doc_id]),
            len({contents[b] for b in neighbors[doc_id]} - {contents[doc_id]}),
        )
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_clusters_and_link_counts_match_brute_force(spark: SparkSession) -> None:
    assert to_sorted_tuples(
        cluster_near_duplicates(documents(spark, TEXTS))
    ) == brute_force_similarity_classes(TEXTS)


def test_small_blocks_and_shuffle_joins_do_not_change_results(
    spark: SparkSession, configure: Configure, monkeypatch: pytest.MonkeyPatch
) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    assert to_sorted_tuples(
        cluster_near_duplicates(documents(spark, TEXTS), LshForest(block_texts=7))
    ) == brute_force_similarity_classes(TEXTS)


def test_skipping_connected_texts_preserves_brute_force_clusters(
    spark: SparkSession,
) -> None:
    base_words = generate_text(6, 200).split()
    overlapping_group_texts = [
        f"{' '.join(words)} end{seed}"
        for words in (base_words[:170], base_words[25:])
        for seed in range(40)
    ]
    borderline_texts = [
        replace_random_words(" ".join(base_words[:170]), 3 + seed % 4, seed)
        for seed in range(40)
    ]
    texts = [*TEXTS, *borderline_texts, *overlapping_group_texts]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), LshForest(block_texts=5)
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id") == sorted(
        {(class_id,) for _, class_id, *_ in brute_force_similarity_classes(texts)}
    )


def test_deduplicates_large_cluster_at_linear_cost(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    original_verify, row_counts = linking._verify, []

    def verify_spy(tiles: DataFrame, depths: range, forest: LshForest) -> DataFrame:
        row_counts.append(tiles.count())
        return original_verify(tiles, depths, forest)

    monkeypatch.setattr(linking, "_verify", verify_spy)
    texts = [f"{generate_text(7, 100)} end{seed}" for seed in range(1000)]
    assert to_sorted_tuples(
        drop_near_duplicates(documents(spark, texts), LshForest(block_texts=20)),
        "doc_id",
    ) == [(0,)]
    assert sum(row_counts) <= 5 * len(texts)


def test_large_cluster_does_not_mask_low_recall_at_threshold(
    spark: SparkSession,
) -> None:
    threshold_texts = [
        " ".join(generate_text(100 + seed, 54).split()[:size])
        for seed in range(100)
        for size in (54, 44)
    ]
    large_cluster_texts = [f"{generate_text(8, 400)} end{seed}" for seed in range(200)]
    clusters_df = cluster_near_duplicates(
        documents(spark, threshold_texts + large_cluster_texts),
        LshForest(trees=8, target_recall=0.99),
    )
    assert clusters_df.filter("class_size = 2").count() >= 0.95 * len(threshold_texts)


def test_match_depth_is_longest_common_prefix_across_trees() -> None:
    left = np.array([[0x0102030405060708, -1]])
    right = np.array(
        [
            [0x0102030405060708, 0],
            [0x0102030405060709, 0],
            [0x0102FF0405060708, -(2**24)],
            [0, 0],
        ]
    )
    assert max_common_prefix_lengths(left, right).tolist() == [[8, 7, 5, 0]]


def test_prefix_depth_decreases_only_as_far_as_observed_links_require() -> None:
    forest, bands = LshForest(), np.eye(BANDS) * 10**6
    depths = [
        forest.sufficient_depth(link_counts, 8)
        for link_counts in (bands[-1], bands.sum(axis=0), bands[0], 0 * bands[0])
    ]
    assert depths == [8, 6, forest.safe_depth, forest.safe_depth]
    with pytest.raises(ValueError, match="enough trees"):
        LshForest(trees=2)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark: SparkSession) -> None:
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, replace_random_words(LONG_TEXT, 500, 0)),
            (None, generate_text(1002, 40) + " more"),
        ],
    )
    input_df = samples.with_clashing_columns(docs_df).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [key for (key,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        3,
        4,
        4,
        5,
        6,
        7,
    ]
    samples.assert_clashing_columns_preserved(deduplicated_df)


def test_assigns_clusters_to_all_edge_case_rows(spark: SparkSession) -> None:
    clusters_df = cluster_near_duplicates(
        samples.with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS[:-2]))
    )
    assert to_sorted_tuples(clusters_df, "doc_id", "class_id", "n_links") == [
        *[(None, None, 0), (None, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)],
        *[(4, 4, 0), (4, 4, 1), (4, 4, 1), (5, 5, 0), (6, 6, 0)],
    ]


def test_empty_input_returns_empty_output(spark: SparkSession) -> None:
    assert to_sorted_tuples(cluster_near_duplicates(documents(spark, []))) == []
