"""Tests for the toxicity model's GRU gradients, sliding windows and held-out accuracy. The toxic words are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.llm import samples
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples
from ticketrail.llm.toxicity.model import (
    ORDINARY_WINDOWS,
    ToxicityModel,
    Windows,
    score_toxicity,
)
from ticketrail.llm.toxicity.network import AttentiveGru
from ticketrail.llm.toxicity.training import ToxicityTrainingConfig, fit_toxicity_model

TOXIC_WORDS = ["grobzog", "grobzogish", "vlurk", "vlurker", "snibwax"]
LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed: int) -> str:
    """Generate a sample text, inserting toxic words when the seed is a multiple of 4."""
    rng = random.Random(seed)
    words = generate_text(seed, 4 + seed * 37 % 150).split()
    for _ in range(0 if seed % 4 else rng.randint(1, 3)):
        words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark: SparkSession) -> ToxicityModel:
    docs = [
        *((seed, example(seed)) for seed in range(600)),
        (600, None),
        (601, ""),
        (None, "vlurk"),
        (0, example(0)),
    ]
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(603)),
        (None, 0),
        (1, None),
        (4, 0),
    ]
    training_dfs = create_documents_df(spark, docs), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )
    return fit_toxicity_model(
        *map(with_clashing_columns, training_dfs),
        ToxicityTrainingConfig(300, searches=2, steps=80)
    )


def test_logit_matches_reference_bidirectional_gru() -> None:
    rng = np.random.default_rng(1)
    network = AttentiveGru(4, 6, rng)
    sequence = np.column_stack([rng.normal(size=(7, 3)), np.ones(7)])
    weights = network.weights

    def compute_hidden_states(direction: int, steps: np.ndarray) -> list[np.ndarray]:
        states = [np.zeros(6)]
        for step in steps:
            input_proj = (weights["input"][direction] @ step).reshape(3, 6)
            recurrent_proj = (weights["recurrent"][direction] @ states[-1]).reshape(
                3, 6
            )
            update_gate, reset_gate = 1 / (
                1 + np.exp(-2 * (input_proj[:2] + recurrent_proj[:2]))
            )
            states.append(
                (1 - update_gate) * states[-1]
                + update_gate * np.tanh(input_proj[2] + reset_gate * recurrent_proj[2])
            )
        return states[1:]

    bidirectional_states = np.hstack(
        [
            compute_hidden_states(0, sequence),
            compute_hidden_states(1, sequence[::-1])[::-1],
        ]
    )
    attention = [
        np.exp(weights["query"] @ np.tanh(weights["attention"] @ state))
        for state in bidirectional_states
    ]
    expected = (
        weights["output"] @ np.average(bidirectional_states, axis=0, weights=attention)
        + weights["bias"]
    )
    assert network.logits(sequence[:, None]) == pytest.approx(expected)


def test_gradients_match_finite_differences_and_padding_is_ignored() -> None:
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    network = AttentiveGru(4, 4, rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    inputs = np.concatenate([rng.normal(size=(5, 3, 3)), np.ones((5, 3, 1))], axis=2)
    inputs[3:, 0] = 0
    assert network.logits(inputs)[0] == pytest.approx(network.logits(inputs[:3, :1])[0])

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(inputs)).mean()

    gradients, d_inputs = network.gradients(inputs, labels)
    weights_and_gradients = [
        (values, gradients[name]) for name, values in network.weights.items()
    ]
    for values, gradient in [*weights_and_gradients, (inputs[:3], d_inputs[:3])]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_all_words_within_text_boundaries() -> None:
    windows = Windows.of(["a b c", "", "a " * 8, "a " * 9, "a " * 20], size=8, stride=6)
    spans = list(
        zip(
            windows.text,
            windows.start - windows.words.offsets[windows.text],
            windows.stop - windows.start,
        )
    )
    assert spans == [
        (0, 0, 3),
        (2, 0, 8),
        (3, 0, 8),
        (3, 6, 3),
        (4, 0, 8),
        (4, 6, 8),
        (4, 12, 8),
    ]


def test_classifies_held_out_texts_accurately(
    spark: SparkSession, model: ToxicityModel
) -> None:
    docs_df = create_documents_df(
        spark, [(seed, example(seed)) for seed in range(1000, 1400)]
    )
    assert (
        score_toxicity(docs_df, model)
        .filter("predicted <> int(doc_id % 4 = 0)")
        .count()
        <= 2
    )


def test_detects_single_toxic_word_in_long_text_or_with_unseen_spelling(
    model: ToxicityModel,
) -> None:
    texts = [
        LONG_TEXT,
        LONG_TEXT + " VLURK!",
        generate_text(5, 60) + " grobzogs " + generate_text(6, 60),
    ]
    assert (model.scores(texts) >= 0.5).tolist() == [False, True, True]
    np.testing.assert_allclose(
        model.scores(texts[2:]), model.scores(texts)[2:], rtol=1e-5
    )


def test_length_penalty_applies_only_above_window_count_threshold(
    model: ToxicityModel,
) -> None:
    lengths = [
        model.window + model.stride * (num_windows - 1)
        for num_windows in (1, ORDINARY_WINDOWS, 4 * ORDINARY_WINDOWS)
    ]
    scores = model.scores(["kako " * length for length in lengths])
    odds = scores / (1 - scores)
    assert odds / odds[0] == pytest.approx([1, 1, 1 / 4], rel=1e-4)


def test_scores_all_edge_case_rows(spark: SparkSession, model: ToxicityModel) -> None:
    docs_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("score", F.lit("old"))
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.filter("score >= 0 AND predicted = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(scored_df.filter("score = 0"), "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    assert model.scores(["", "?"]).tolist() == [0, 0]
    samples.assert_clashing_columns_preserved(scored_df)


@pytest.mark.parametrize("labels", [[], [(0, 1)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(
    spark: SparkSession, labels: list[tuple]
) -> None:
    docs_df = documents(spark, ["vlurk", "kako"])
    fallback_model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert to_sorted_tuples(score_toxicity(docs_df, fallback_model), "predicted") == [
        (0,),
        (0,),
    ]


def test_empty_input_returns_empty_output(
    spark: SparkSession, model: ToxicityModel
) -> None:
    assert to_sorted_tuples(score_toxicity(documents(spark, []), model)) == []
