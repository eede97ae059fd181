"""Test SimHash fingerprints and Hamming search against brute force, and leak detection on synthetic benchmark items."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm import samples
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import to_sorted_tuples
from ticketrail.llm.decontamination.leaks import (
    BenchmarkIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from ticketrail.llm.decontamination.simhash import HammingIndex, RollingSimHash

BENCHMARK_ITEMS = [generate_text(2000 + size, size) for size in (*range(5, 70), 300)]


def benchmark(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def best_similarity(text: str, item: str) -> float:
    def compute_shingle_weights(words: list[str]) -> Counter:
        shingles = Counter(zip(*(words[shift:] for shift in range(5))))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in shingles.items()
            }
        )

    words = words_of(text)
    item_length = len(words_of(item))
    item_weights = compute_shingle_weights(words_of(item))
    passage_weights = [
        compute_shingle_weights(words[start : start + item_length])
        for start in range(max(len(words) - item_length, 0) + 1)
    ]
    return max(
        2 * (item_weights & weights).total() / (item_weights.total() + weights.total())
        for weights in passage_weights
    )


@pytest.mark.parametrize("size", [1, 6, 255, 256, 700])
def test_rolling_simhash_matches_bitwise_majority_per_window(size: int) -> None:
    hashes = np.random.default_rng(0).integers(2**64, size=600, dtype=np.uint64)
    hashes[100:400] = 2**64 - 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    majorities = [
        2 * bits[start : start + size].sum(axis=0) > size for start in range(601 - size)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority))
        for majority in majorities
    ]
    assert RollingSimHash(hashes, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_radius_search_matches_brute_force(radius: int) -> None:
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 12, replace=False))
        for i in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_detects_edited_items_with_exact_similarity() -> None:
    items = [generate_text(3000 + seed, 45 + seed % 25) for seed in range(100)] + [
        "to be or not " * 12
    ]
    texts = [
        f"{generate_text(n, 20)} {samples.replace_random_words(item, 1, n)} {generate_text(n + 500, 20)}"
        for n, item in enumerate(items)
    ]
    leaks = (
        BenchmarkIndex(pa.array(range(len(items))), items, LeakSearchConfig())
        .leaks(texts)
        .to_pylist()
    )
    assert sum(map(bool, leaks)) >= 0.95 * len(items)
    for i, (leak,) in (
        (i, doc_leaks) for i, doc_leaks in enumerate(leaks) if doc_leaks
    ):
        assert leak["item_id"] == i
        assert 0.8 <= leak["similarity"] <= best_similarity(texts[i], items[i]) + 1e-12
        passage = " ".join(words_of(texts[i])[leak["first_word"] :][: leak["n_words"]])
        assert leak["similarity"] == pytest.approx(best_similarity(passage, items[i]))


def assert_leaks_match_brute_force(texts: list[str], items: list[str]) -> None:
    leaks = (
        BenchmarkIndex(pa.array(range(len(items))), items, LeakSearchConfig())
        .leaks(texts)
        .to_pylist()
    )
    actual = {
        (i, leak["item_id"]): leak["similarity"]
        for i, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }
    expected = {
        (i, i): similarity
        for i, similarity in enumerate(map(best_similarity, texts, items))
        if similarity >= 0.8
    }
    assert expected and actual == pytest.approx(expected)


@pytest.mark.parametrize(("share", "edits"), [(0.85, 0), (0.9, 0), (1, 1), (1, 2)])
def test_detects_all_truncated_or_edited_items_meeting_threshold(
    share: float, edits: int
) -> None:
    items = [generate_text(4000 + seed, 15 + seed % 45) for seed in range(450)]
    excerpts = [
        " ".join(item.split()[: round(share * len(item.split()))]) for item in items
    ]
    excerpts = [
        samples.replace_random_words(excerpt, edits, seed)
        for seed, excerpt in enumerate(excerpts)
    ]
    texts = [
        f"{generate_text(n, n % 13)} {excerpt} {generate_text(n + 500, 12 - n % 13)}"
        for n, excerpt in enumerate(excerpts)
    ]
    assert_leaks_match_brute_force(texts, items)


@pytest.mark.parametrize("share", [0.99, 0.85, 0.72])
def test_document_shorter_than_item_is_compared_in_full(share: float) -> None:
    texts = [
        " ".join(item.split()[: int(share * len(item.split()))])
        for item in BENCHMARK_ITEMS
    ]
    assert_leaks_match_brute_force(texts, BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(size_step=1, block_bytes=6000)],
    ids=["ladder", "blocks"],
)
def test_finds_complete_items_at_correct_offsets_without_false_positives(
    spark: SparkSession, search: LeakSearchConfig
) -> None:
    contaminated_texts = [
        f"{generate_text(n, n % 7)} «{item.upper().replace(' ', ', ')}» {generate_text(n, n % 3)}"
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    item_halves = [
        " ".join(part) for part in np.array_split(BENCHMARK_ITEMS[55].split(), 2)
    ]
    clean_texts = [
        *item_halves,
        " ".join(reversed(BENCHMARK_ITEMS[50].split())),
        *(generate_text(seed, 300) for seed in range(50)),
    ]
    docs = documents(
        spark,
        [
            *contaminated_texts,
            f"{BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[9]}",
            *clean_texts,
        ],
    )
    leaks_df = find_leaks(
        docs, benchmark(spark, list(enumerate(BENCHMARK_ITEMS))), search
    ).select("doc_id", F.inline("leaks"))
    expected = [
        (i, i, i % 7, len(item.split()), 1.0) for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    assert to_sorted_tuples(leaks_df) == [
        *expected,
        (len(BENCHMARK_ITEMS), 3, 14, 8, 1.0),
        (len(BENCHMARK_ITEMS), 9, 0, 14, 1.0),
    ]


def test_finds_no_leaks_without_hamming_search_candidates(
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    index = BenchmarkIndex(
        pa.array(range(len(BENCHMARK_ITEMS))), BENCHMARK_ITEMS, LeakSearchConfig()
    )
    assert all(index.leaks(BENCHMARK_ITEMS).to_pylist())
    monkeypatch.setattr(HammingIndex, "search", lambda *_: iter(()))
    assert not any(index.leaks(BENCHMARK_ITEMS).to_pylist())


def test_items_shorter_than_shingle_require_full_match() -> None:
    items = [
        "it is so now",
        "quadrilaterals tessellate hyperbolically",
        "今天晚上的月亮为什么这么圆",
    ]
    expected_ids_by_text = {
        "It is so, now!": [0],
        f"{generate_text(1, 9)} {items[0]} {generate_text(2, 9)}": [],
        f"{generate_text(3, 9)} {items[1]} {generate_text(4, 9)}。{items[2]}？": [1, 2],
        "hyperbolically tessellate quadrilaterals": [],
        items[2][:-1]: [],
    }
    leaks = (
        BenchmarkIndex(pa.array(range(3)), items, LeakSearchConfig())
        .leaks(list(expected_ids_by_text))
        .to_pylist()
    )
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == list(
        expected_ids_by_text.values()
    )


def test_handles_edge_case_rows_in_both_tables(spark: SparkSession) -> None:
    long_text_suffix = " ".join(LONG_TEXT.split()[-30:])
    benchmark_df = benchmark(
        spark,
        [
            (None, long_text_suffix),
            (1, None),
            (2, ""),
            (3, "ka"),
            *[(4, generate_text(1002, 40))] * 2,
        ],
    )
    docs = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS)).withColumn(
        "leaks", F.lit("mine")
    )
    contaminated_df = find_leaks(docs, benchmark_df).filter(F.size("leaks") > 0)
    assert to_sorted_tuples(contaminated_df, "doc_id", "leaks.item_id") == [
        (4, [4]),
        (4, [4]),
        (5, [3]),
        (7, [None]),
    ]

    clean_df = drop_contaminated(docs, benchmark_df)
    assert to_sorted_tuples(clean_df, "leaks") == [("mine",)] * (
        len(EDGE_CASE_ROWS) - 4
    )
    samples.assert_clashing_columns_preserved(clean_df)


def test_empty_tables(spark: SparkSession) -> None:
    assert (
        to_sorted_tuples(
            find_leaks(
                documents(spark, []), benchmark(spark, [(0, BENCHMARK_ITEMS[0])])
            )
        )
        == []
    )
    assert to_sorted_tuples(
        find_leaks(documents(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, [])), "leaks"
    ) == [([],)]
    assert to_sorted_tuples(
        find_leaks(
            documents(spark, [None]), benchmark(spark, [(0, BENCHMARK_ITEMS[0])])
        ),
        "leaks",
    ) == [([],)]
