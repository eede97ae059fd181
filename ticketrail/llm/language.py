"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum size, that two texts share, and is
normalized to 1 for identical texts. The Nystrom method approximates each language's one-vs-rest function using a few
hundred landmark texts, so fitting takes one distributed sum and scoring takes a few matrix products per batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.llm.support.arrays import run_indices
from ticketrail.llm.support.frames import sample_per_label, with_struct_fields
from ticketrail.llm.support.presence import Presence
from ticketrail.llm.support.tasks import (
    Batches,
    sum_over_partitions,
    iter_text_chunks,
    make_text_udf,
)
from ticketrail.llm.support.words import Words
from ticketrail.sources.scratch import materialize, workspace

UNDETERMINED_LANGUAGE = "und"
TEXTS_PER_BATCH = 128
CHUNK_BYTES = 1 << 17

# Outputs sum to about 1 for text in a trained language. Any shortfall below this minimum counts as a vote for "unknown".
MIN_VOTES = 0.75
# Short texts have weak outputs in any language, so MIN_VOTES is scaled down proportionally below this n-gram count.
MIN_INFORMATIVE_NGRAMS = 100


@dataclass(frozen=True)
class KernelTrainingConfig:
    """Hyperparameters for the language classifier.

    Training uses at most `examples_per_language` full texts per language. Of these, `landmarks` texts, balanced across
    languages, form the model's basis. Texts of up to `landmark_chars` characters are preferred as landmarks to keep
    the model small.
    """

    max_gram: int = 4
    examples_per_language: int = 2000
    landmarks: int = 512
    landmark_chars: int = 4000
    ridge: float = 0.1
    seed: int = 0


def compute_ngram_spectrum(texts: Sequence[str], max_gram: int) -> Presence:
    """Return the presence matrix of texts by character n-grams of length 1 to `max_gram`."""

    def extract_ngrams(words: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_indices, hashes = map(
            np.concatenate, zip(*words.character_grams(range(1, max_gram + 1)))
        )
        return rows.repeat(words.counts).take(word_indices), hashes

    return Presence.of(texts, extract_ngrams)


class Landmarks:
    """N-gram spectra of the landmark texts, stored as a bit-packed n-gram by landmark matrix."""

    def __init__(self, texts: Sequence[str], max_gram: int) -> None:
        presence = compute_ngram_spectrum(texts, max_gram)
        self.max_gram = max_gram
        self.grams = presence.features
        self.count = len(texts)
        self._norms = np.sqrt(np.maximum(presence.row_sizes, 1))
        self._bits = np.zeros((len(self.grams), (self.count + 7) // 8), np.uint8)
        byte_indices = (run_indices(presence.frequencies), presence.rows // 8)
        np.bitwise_or.at(
            self._bits, byte_indices, (128 >> presence.rows % 8).astype(np.uint8)
        )

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return self.project(texts, self._incidence, self.count) / self._norms

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return n-gram weights that let `project` compute `kernel(texts) @ coefficients` without building the kernel."""
        blocks = np.array_split(np.arange(len(self.grams)), 1 + len(self.grams) // 4096)
        return np.concatenate(
            [
                self._incidence(block) @ (coefficients / self._norms[:, None])
                for block in blocks
            ]
        )

    def project(
        self,
        texts: Sequence[str],
        get_rows: Callable[[np.ndarray], np.ndarray],
        width: int,
    ) -> np.ndarray:
        """Multiply the texts' normalized spectra by a matrix with one row per landmark n-gram, fetched by `get_rows`."""
        product = np.zeros((len(texts), width))
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = slice(start, start + TEXTS_PER_BATCH)
            presence = compute_ngram_spectrum(texts[batch], self.max_gram)
            ngram_indices = np.searchsorted(self.grams, presence.features)
            known_features = np.flatnonzero(
                np.searchsorted(self.grams, presence.features, side="right")
                > ngram_indices
            )
            for columns, block in presence.dense_blocks(known_features):
                product[batch] += block @ get_rows(
                    ngram_indices[known_features[columns]]
                )
            product[batch] /= np.sqrt(np.maximum(presence.row_sizes, 1))[:, None]
        return product

    def _incidence(self, ngram_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self._bits[ngram_indices], axis=1, count=self.count
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted language classifier. `gram_weights` has one row per landmark n-gram and one column per language."""

    languages: list[str]
    landmarks: Landmarks
    gram_weights: np.ndarray

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return the regression output per text and language: near 1 for the text's language and near 0 otherwise."""
        return self.landmarks.project(
            texts, self.gram_weights.__getitem__, len(self.languages)
        )

    def predict(self, text: Column | str) -> Column:
        """Classify the full text into a struct of `lang_pred` and `score`, the top language's share of positive outputs.

        Null text and text without letters get `und` with score 0, as does all text if the model had no training data.
        Weak outputs, e.g. from random letters or an unseen script, give a low score regardless of their distribution,
        and text that shares no n-gram with any landmark scores 0. Ties are broken alphabetically by language.
        """
        return make_text_udf(
            self._predict, "struct<lang_pred: string, score: double>", CHUNK_BYTES
        )(text)

    def _predict(self, texts: list[str]) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if self.languages:
            valid_texts = [texts[row] for row in valid_rows]
            outputs = self.outputs(valid_texts).round(10)
            votes = np.maximum(outputs, 0)
            labels[valid_rows] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[valid_rows] = votes.max(axis=1) / self._all_votes(
                valid_texts, votes.sum(axis=1)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _all_votes(self, texts: list[str], language_votes: np.ndarray) -> np.ndarray:
        """Return each text's score denominator: its total votes, including those for an unknown language."""
        weak_rows = np.flatnonzero(language_votes < MIN_VOTES)
        min_totals = np.zeros(len(texts))
        ngram_counts = compute_ngram_spectrum(
            [texts[row] for row in weak_rows], self.landmarks.max_gram
        ).row_sizes
        min_totals[weak_rows] = (
            MIN_VOTES
            * ngram_counts.clip(1, MIN_INFORMATIVE_NGRAMS)
            / MIN_INFORMATIVE_NGRAMS
        )
        return np.maximum(language_votes, min_totals)


def fit_language_classifier(
    examples: DataFrame,
    config: KernelTrainingConfig = KernelTrainingConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageClassifier:
    """Fit a classifier on rows with a label and at least one letter. Duplicates count once; empty input is allowed."""
    labeled = examples.select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text")
    )
    valid_df = labeled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    with workspace(examples.sparkSession) as scratch_dir:
        sample = materialize(
            sample_per_label(valid_df, config.examples_per_language, config.seed),
            "sample",
            scratch_dir,
        )
        distinct_labels = (
            sample.filter(F.col("draw") == 1)
            .select("label")
            .limit(config.landmarks + 1)
        )
        languages = sorted(row.label for row in distinct_labels.collect())
        if len(languages) > config.landmarks:
            raise ValueError(
                f"There are more languages than the {config.landmarks} landmarks can represent."
            )

        landmark_window = Window.partitionBy("label").orderBy(
            F.length("text") > config.landmark_chars, "draw"
        )
        round_robin = sample.withColumn(
            "turn", F.row_number().over(landmark_window)
        ).orderBy("turn", "label")
        landmark_texts = [
            row.text for row in round_robin.limit(config.landmarks).collect()
        ]
        landmarks = Landmarks(landmark_texts, config.max_gram)
        gram_matrix, rhs = _compute_normal_equations(sample, landmarks, languages)

    penalty = config.ridge * landmarks.kernel(landmark_texts) + 1e-9 * np.eye(
        landmarks.count
    )
    return LanguageClassifier(
        languages,
        landmarks,
        landmarks.fold(np.linalg.solve(gram_matrix + penalty, rhs)),
    )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, text_col: str = "text"
) -> DataFrame:
    """Add the `lang_pred` and `score` columns from `LanguageClassifier.predict`, without a shuffle.

    Duplicate rows are preserved, and empty input gives empty output. Existing columns with those names are replaced;
    all others pass through.
    """
    return with_struct_fields(docs, classifier.predict(text_col))


def _compute_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str]
) -> list[np.ndarray]:
    """Return `K'K` and `K'Y`, where `K` is the example-by-landmark kernel and `Y` holds the one-vs-rest targets."""
    shape = (landmarks.count, landmarks.count + len(languages))

    def compute_partial_sum(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            targets = np.array(batch["label"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            for rows, texts in iter_text_chunks(batch["text"]):
                kernel = landmarks.kernel(texts)
                total += kernel.T @ np.hstack([kernel, targets[rows]])
        return total.ravel()

    total = sum_over_partitions(
        sample.select("label", "text"), compute_partial_sum, shape[0] * shape[1]
    )
    return np.hsplit(total.reshape(shape), [landmarks.count])
