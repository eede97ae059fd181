"""Test the string kernel and kernel ridge regression against reference implementations, and check held-out accuracy."""

import math
import random
import string

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import to_sorted_tuples
from ticketrail.llm.language import (
    KernelTrainingConfig,
    Landmarks,
    LanguageClassifier,
    fit_language_classifier,
    identify_languages,
)


def kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        padded = [f" {word} " for word in words_of(text)]
        return {
            w[start : start + n]
            for w in padded
            for n in range(1, 5)
            for start in range(len(w) - n + 1)
        } - {" "}

    left = list(map(extract_ngrams, left_texts))
    right = list(map(extract_ngrams, right_texts))
    return np.array(
        [[len(a & b) / math.sqrt(max(len(a) * len(b), 1)) for b in right] for a in left]
    )


def create_labeled_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def classifier(spark: SparkSession) -> LanguageClassifier:
    rows = [
        (generate_text(seed, 5 + seed, language), language)
        for language in SYLLABLES
        for seed in range(100)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "zz"),
        (generate_text(0, 9), None),
        *[rows[0]] * 200,
    ]
    return fit_language_classifier(
        create_labeled_df(spark, rows + edge_cases),
        KernelTrainingConfig(examples_per_language=60, landmarks=30),
    )


def test_kernel_counts_shared_ngrams() -> None:
    landmarks = [
        generate_text(seed, 30, language) for language in SYLLABLES for seed in range(4)
    ]
    texts = [
        "",
        "?",
        "A",
        "Éé, éé!",
        *(generate_text(seed, 8, "bb") for seed in range(150)),
    ]
    np.testing.assert_allclose(
        Landmarks(landmarks, 4).kernel(texts), kernel(texts, landmarks)
    )


def test_fit_matches_exact_ridge_regression_when_all_examples_are_landmarks(
    spark: SparkSession,
) -> None:
    rows = [
        (generate_text(seed, 12, language), language)
        for language in SYLLABLES
        for seed in range(6)
    ]
    model = fit_language_classifier(
        create_labeled_df(spark, rows), KernelTrainingConfig(ridge=0.3)
    )
    train_texts = [text for text, _ in rows]
    test_texts = [generate_text(50, 9, language) for language in SYLLABLES]
    coefficients = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.3 * np.eye(18),
        np.repeat(np.eye(3), 6, axis=0),
    )
    np.testing.assert_allclose(
        model.outputs(test_texts),
        kernel(test_texts, train_texts) @ coefficients,
        atol=1e-6,
    )


def test_predicts_language_of_held_out_texts(
    spark: SparkSession, classifier: LanguageClassifier
) -> None:
    rows = [
        (generate_text(seed, 6 + seed % 50, language), language)
        for language in SYLLABLES
        for seed in range(500, 600)
    ]
    predictions_df = identify_languages(create_labeled_df(spark, rows), classifier)
    assert classifier.languages == list(SYLLABLES)
    assert predictions_df.filter(
        "lang_pred = lang AND score BETWEEN 0.5 AND 1"
    ).count() >= 0.99 * len(rows)


def test_prediction_uses_full_text(
    spark: SparkSession, classifier: LanguageClassifier
) -> None:
    docs = documents(
        spark, ["kako " * 50_000 + generate_text(7, 200, "cc"), "12 34", "漢字"]
    )
    predictions = to_sorted_tuples(
        identify_languages(docs, classifier), "doc_id", "lang_pred", F.ceil("score")
    )
    assert predictions == [(0, "cc", 1), (1, "und", 0), (2, "aa", 0)]


def test_unseen_scripts_and_random_letters_score_low(
    spark: SparkSession, classifier: LanguageClassifier
) -> None:
    def generate_noise(alphabet: str, seed: int) -> str:
        return "".join(random.Random(seed).choices(alphabet + " " * 5, k=600))

    cyrillic_texts = [
        f"{generate_noise('абвгдежзиклмнопрстуфхцчшыэюя', seed)} {generate_text(seed, 3)}"
        for seed in range(50)
    ]
    ascii_texts = [generate_noise(string.ascii_lowercase, seed) for seed in range(50)]
    assert (
        identify_languages(documents(spark, cyrillic_texts + ascii_texts), classifier)
        .filter("score >= 0.4")
        .count()
        == 0
    )


def test_single_word_in_known_language_scores_high(
    spark: SparkSession, classifier: LanguageClassifier
) -> None:
    words = sorted(
        {
            word
            for language in SYLLABLES
            for word in generate_text(9, 60, language).split()
        }
        - set(samples.COMMON_WORDS)
    )
    assert identify_languages(documents(spark, words), classifier).filter(
        "score >= 0.4"
    ).count() == len(words)


def test_returns_prediction_for_every_edge_case_row(
    spark: SparkSession, classifier: LanguageClassifier
) -> None:
    docs = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS)).withColumn(
        "score", F.lit("old")
    )
    predictions_df = identify_languages(docs, classifier)
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert to_sorted_tuples(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(None, 0), (1, 0), (2, 0), (3, 0)]
    samples.assert_clashing_columns_preserved(predictions_df)


def test_empty_tables(spark: SparkSession, classifier: LanguageClassifier) -> None:
    assert to_sorted_tuples(identify_languages(documents(spark, []), classifier)) == []
    empty_classifier = fit_language_classifier(create_labeled_df(spark, []))
    assert to_sorted_tuples(
        identify_languages(documents(spark, ["kako"]), empty_classifier),
        "lang_pred",
        "score",
    ) == [("und", 0)]
