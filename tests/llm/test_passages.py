"""Test that chunking texts into passages preserves operator results and keeps memory bounded as texts grow."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import replace_random_words, generate_text, words_of
from ticketrail.llm.decontamination.leaks import BenchmarkIndex, LeakSearchConfig
from ticketrail.llm.language import Landmarks
from ticketrail.llm.likelihood.model import NUM_PIECES, NUM_SYMBOLS, MaskedModel
from ticketrail.llm.likelihood.network import WindowNetwork
from ticketrail.llm.similarity.forest import LshForest
from ticketrail.llm.support import passages
from ticketrail.llm.support.presence import feature_keys
from ticketrail.llm.support.words import Words
from ticketrail.llm.toxicity.model import (
    ToxicityModel,
    Vocabulary,
    Windows,
    extract_word_features,
)
from ticketrail.llm.toxicity.network import AttentiveGru

Operator = Callable[[list[str]], object]

BENCHMARK_ITEMS = [
    *(generate_text(100 + i, 20 + 3 * i, "bb") for i in range(12)),
    "kako",
]
CONTAMINATED_TEXT = ", ".join(
    f"{generate_text(seed, 37 * seed)} {replace_random_words(item, seed % 2, seed)}"
    for seed, item in enumerate(BENCHMARK_ITEMS)
)
TEXTS = [
    "",
    CONTAMINATED_TEXT,
    "kako",
    replace_random_words(CONTAMINATED_TEXT, 30, 1).upper(),
    " " * 900,
    "kako" + " " * 900,
    "ka" * 900,
    generate_text(5, 9),
]


def kernel() -> Operator:
    return Landmarks([generate_text(seed, 80) for seed in range(5)], 4).kernel


def toxicity() -> Operator:
    rng = np.random.default_rng(0)
    features = np.unique(
        feature_keys(extract_word_features(Words.of([CONTAMINATED_TEXT]))[1])
    )
    embeddings = rng.normal(size=(3, len(features))).astype(np.float32, "F")
    return ToxicityModel(
        Vocabulary(features), embeddings, AttentiveGru(7, 4, rng), 32, 24
    ).scores


def likelihood() -> Operator:
    rng = np.random.default_rng(0)
    vocabulary = np.unique(Words.of([generate_text(0, 300)]).hashes().view(np.int64))
    shapes = [(len(vocabulary) + 1, 4), (NUM_SYMBOLS, 6)]
    num_inputs = len(vocabulary) + 1 + NUM_SYMBOLS + NUM_PIECES
    networks = [
        WindowNetwork(np.ones(num_targets), num_inputs, num_neighbors, 3, 4, 8, 0)
        for num_targets, num_neighbors in shapes
    ]
    for network in networks:
        network.weights["classes"] += rng.normal(size=network.weights["classes"].shape)
    model = MaskedModel(vocabulary, 2, *networks)
    return lambda texts: np.array(
        [
            column.to_numpy(zero_copy_only=False)
            for column in model._score(texts).flatten()
        ]
    )


def leaks() -> Operator:
    return BenchmarkIndex(
        pa.array(range(len(BENCHMARK_ITEMS))), BENCHMARK_ITEMS, LeakSearchConfig()
    ).leaks


def signatures() -> Operator:
    return LshForest()._sign


def similarities() -> Operator:
    return lambda texts: LshForest().similarities(
        texts, np.array([1, 2]), np.array([3, 5, 6])
    )


@settings(max_examples=300, deadline=None)
@given(
    st.text("aÉ7́漢 ,_\0", max_size=80),
    st.integers(1, 12),
    st.integers(0, 4),
    st.integers(1, 3),
)
def test_passages_cover_all_words_with_requested_overlap(
    text: str, chars: int, overlap: int, stride: int
) -> None:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(passages, "PASSAGE_CHARS", chars)
        chunks = list(passages.iter_passages([text], overlap, stride))
    words, end = words_of(text), overlap
    for chunk in chunks:
        chunk_words = words_of(*chunk.texts)
        assert chunk.first_word == end - overlap and chunk.first_word % stride == 0
        assert chunk.is_last == (chunk is chunks[-1]) and (
            len(chunk_words) > overlap or len(chunks) == 1
        )
        end = chunk.first_word + len(chunk_words)
        assert chunk_words == words[chunk.first_word : end]
    assert end == len(words)


@pytest.mark.parametrize("chars", [40, 700])
@pytest.mark.parametrize(
    "make", [kernel, toxicity, likelihood, leaks, signatures, similarities]
)
def test_chunking_does_not_change_results(
    make: Callable[[], Operator], chars: int, monkeypatch: pytest.MonkeyPatch
) -> None:
    operator = make()
    expected = operator(TEXTS)
    monkeypatch.setattr(passages, "PASSAGE_CHARS", chars)
    if isinstance(expected, pa.Array):
        assert operator(TEXTS).to_pylist() == expected.to_pylist()
    else:
        np.testing.assert_allclose(operator(TEXTS), expected, rtol=1e-6)


def test_passage_windows_match_full_text_windows(
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    def get_window_texts(windows: Windows) -> list[str]:
        return list(map(windows.words.spell, windows.start, windows.stop))

    monkeypatch.setattr(passages, "PASSAGE_CHARS", 100)
    batches = [
        get_window_texts(windows)
        for _, windows in Windows.in_portions([CONTAMINATED_TEXT], 8, 5)
    ]
    assert len(batches) > 100 and sum(batches, []) == get_window_texts(
        Windows.of([CONTAMINATED_TEXT], 8, 5)
    )


@pytest.mark.parametrize("make", [kernel, toxicity, likelihood, leaks, signatures])
def test_peak_memory_less_than_doubles_for_10x_longer_text(
    make: Callable[[], Operator],
) -> None:
    def measure_peak_memory(text: str) -> int:
        tracemalloc.start()
        try:
            operator([text])
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    operator = make()
    text = generate_text(3, 50_000) + " "
    assert measure_peak_memory(text * 10) < 2 * measure_peak_memory(text)
