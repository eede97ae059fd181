"""Tests for SpotSigs signatures and pruned matching, checked against a naive reference implementation."""

import random
from itertools import combinations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import get_final_plan, to_sorted_tuples
from ticketrail.llm.spot_signatures import SpotSigs, jaccard

TEXTS = [
    *(
        replace_random_words(generate_text(base_seed, 90), num_edits, seed=num_edits)
        for base_seed in range(4)
        for num_edits in (0, 1, 2, 4, 9)
    ),
    *(" ".join(generate_text(0, 90).split()[:size]) for size in range(55, 90, 4)),
    generate_text(1, 90).upper().replace(" ", ",\n"),
    *("no anchors here", "the", "the of", "word the", "the word", "", None),
]


def reference_spot_signatures(text: str | None, spots: SpotSigs) -> frozenset:
    words, signatures = ["", *words_of(text)], set()
    for position, word in enumerate(words):
        content_words = [
            next_word
            for next_word in words[position + 1 :]
            if next_word not in spots.anchors
        ]
        if content_words and (position == 0 or word in spots.anchors):
            signatures.add(
                (
                    word,
                    *content_words[spots.distance - 1 :: spots.distance][
                        : spots.chain_length
                    ],
                )
            )
    if len(signatures) == 1:
        content_words = [word for word in words[1:] if word not in spots.anchors]
        for position, word in enumerate(content_words):
            signatures.add(
                (
                    word,
                    *content_words[position + spots.distance :: spots.distance][
                        : spots.chain_length
                    ],
                )
            )
    return frozenset(signatures or [text or ""])


def similarity(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("spots", [SpotSigs(), SpotSigs(chain_length=3, distance=2)])
def test_signatures_are_word_chains_following_anchors(
    spark: SparkSession, spots: SpotSigs
) -> None:
    signatures_df = documents(spark, TEXTS).select(
        "doc_id", spots.signatures(F.col("text"))
    )
    actual = [frozenset(row[1]) for row in to_sorted_tuples(signatures_df)]
    expected = [reference_spot_signatures(text, spots) for text in TEXTS]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]
    assert "Python" not in get_final_plan(signatures_df)


@pytest.mark.parametrize("ending", ["", " the"])
def test_texts_without_anchored_chains_fall_back_to_all_words(
    spark: SparkSession, ending: str
) -> None:
    # Synthetic lists that share a prefix.
    fruit, tools = (
        " ".join(f"{name}{i}" for i in range(60)) for name in ("fruit", "tool")
    )
    texts = [
        f"stock list {entries}{ending}"
        for entries in (fruit, tools, replace_random_words(fruit, 1, seed=0))
    ]
    signatures_df = documents(spark, texts).select(
        "doc_id", SpotSigs().signatures(F.col("text"))
    )
    original, unrelated, near_duplicate = (
        frozenset(row[1]) for row in to_sorted_tuples(signatures_df)
    )
    assert (
        similarity(original, unrelated) < 0.05
        and 0.8 < similarity(original, near_duplicate) < 1
    )


def test_length_pruning_preserves_matches(spark: SparkSession) -> None:
    spots = SpotSigs()
    set_pairs = [
        (list(range(a)), list(range(b))) for a in range(1, 30) for b in range(1, 30)
    ]
    pairs_df = spark.createDataFrame(set_pairs, "a array<long>, b array<long>")
    is_match = spots.matches(pairs_df.a, pairs_df.b)
    assert pairs_df.filter(
        is_match != (jaccard(pairs_df.a, pairs_df.b) >= 0.8)
    ).isEmpty()
    partition_distance = F.abs(
        spots.length_partition(pairs_df.a) - spots.length_partition(pairs_df.b)
    )
    assert pairs_df.filter(is_match & (partition_distance > 1)).isEmpty()


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_clusters_match_brute_force(spark: SparkSession, threshold: float) -> None:
    """Texts sampled from a small phrase pool share signatures with many non-matching texts, including group leaders."""
    rng = random.Random(0)
    spots = SpotSigs(threshold=threshold)
    phrases = [f"the first{i} second{i}" for i in range(16)]
    texts = [
        *TEXTS,
        *(
            "opening words " + " ".join(rng.sample(phrases, rng.randint(3, 14)))
            for _ in range(80)
        ),
    ]
    signature_sets, cluster_ids = [
        reference_spot_signatures(text, spots) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if similarity(signature_sets[a], signature_sets[b]) >= threshold:
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert 10 < len(set(cluster_ids)) < len(set(signature_sets)) - 10
    assert to_sorted_tuples(spots.classes(documents(spark, texts))) == expected


def test_assigns_clusters_to_all_edge_case_rows(spark: SparkSession) -> None:
    clusters_df = SpotSigs().classes(
        with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS[:-1]))
    )
    assert to_sorted_tuples(clusters_df) == [
        *[(None, None, 1), (None, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 1)],
        *[(4, 4, 1), (4, 4, 2), (4, 4, 2), (5, 5, 1), (6, 6, 1), (7, 7, 1)],
    ]


def test_empty_input_returns_empty_output(spark: SparkSession) -> None:
    assert to_sorted_tuples(SpotSigs().classes(documents(spark, []))) == []


def test_shared_boilerplate_produces_no_candidate_pairs(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    def make_phrases(label: str, count: int) -> str:
        return " ".join(f"the {label}a{i} {label}b{i}" for i in range(count))

    def unconnected_pairs_spy(spots: SpotSigs, index_df: DataFrame) -> DataFrame:
        pairs_df = original_unconnected_pairs(spots, index_df)
        row_counts.extend([index_df.count(), pairs_df.count()])
        return pairs_df

    row_counts = []
    original_unconnected_pairs = SpotSigs._unconnected_pairs
    monkeypatch.setattr(SpotSigs, "_unconnected_pairs", unconnected_pairs_spy)
    docs_df = documents(
        spark,
        [
            f"{make_phrases('form', 85)} {make_phrases(f'own{i}', 15)}"
            for i in range(200)
        ],
    )
    assert set(to_sorted_tuples(SpotSigs().classes(docs_df), "class_size")) == {(1,)}
    assert row_counts[0] >= 200 and row_counts[1] == 0
