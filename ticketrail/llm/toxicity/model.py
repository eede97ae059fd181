"""Toxicity inference: word and character n-gram features, sliding windows, and scoring with the network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.support.arrays import (
    factorize,
    run_offsets,
    run_indices,
    concat_ranges,
    splitmix64,
)
from ticketrail.llm.support.passages import iter_passages
from ticketrail.llm.support.presence import feature_keys
from ticketrail.llm.support.tasks import make_text_udf
from ticketrail.llm.support.words import Words
from ticketrail.llm.toxicity.network import AttentiveGru, sigmoid

TOXICITY_THRESHOLD = 0.5
NGRAM_SIZES = range(4, 8)
BATCH_WINDOWS = 384
CHUNK_BYTES = 1 << 20

# Each window risks a false positive, so the odds are divided by n for a text with n times this many windows (n > 1).
ORDINARY_WINDOWS = 1000

WORD_INPUT, CHARACTER_INPUT = 0, 1


def extract_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every feature: whole words first, then all character n-grams."""
    word_indices, hashes = zip(
        (np.arange(len(words)), words.hashes()), *words.character_grams(NGRAM_SIZES)
    )
    return np.concatenate(word_indices), np.concatenate(hashes)


class Vocabulary:
    """Sorted feature hashes, bucketed by their leading bits so that a lookup needs only a few probes."""

    def __init__(self, features: np.ndarray) -> None:
        keys = splitmix64(features.view(np.uint64))
        order = np.argsort(keys)
        bits = 1 + len(features).bit_length()
        self._rows = np.append(order, -1).astype(np.int32)
        self._shift = 64 - bits
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._firsts = run_offsets(
            np.bincount((keys >> self._shift).view(np.int64), minlength=2**bits)
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self._rows) - 1

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's index in the array the vocabulary was built from, or -1 if it is out of vocabulary."""
        keys = splitmix64(features.view(np.uint64))
        positions = self._firsts.take((keys >> self._shift).view(np.int64)).astype(
            np.intp
        )
        probed_keys = self._keys.take(positions)
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            positions[pending] += 1
            probed_keys[pending] = self._keys.take(positions[pending])
            pending = pending[probed_keys[pending] < keys[pending]]
        return self._rows.take(np.where(probed_keys == keys, positions, -1))


@dataclass(frozen=True)
class Lexicon:
    """The in-vocabulary features of `size` words. Each adds embedding `row`, weighted by `share`, to an input `slot`.

    Every word has two slots: `2 * word_index + WORD_INPUT` and `2 * word_index + CHARACTER_INPUT`.
    """

    size: int
    slot: np.ndarray
    row: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: Vocabulary) -> "Lexicon":
        """Look up the words' features, dropping those that are out of vocabulary."""
        word_indices, hashes = extract_word_features(words)
        slots = 2 * word_indices + (np.arange(len(word_indices)) >= len(words))
        rows = vocabulary.rows_of(feature_keys(hashes)).astype(np.intp)
        known = np.flatnonzero(rows >= 0)
        return cls(
            len(words),
            slots[known],
            rows[known],
            1 / np.sqrt(np.bincount(slots)[slots[known]]),
        )

    def pool(self, values: np.ndarray) -> np.ndarray:
        """Pool one value per embedding row into a weighted sum per word and input slot."""
        return self._added(values.take(self.row))

    def inputs(self, embeddings: np.ndarray) -> np.ndarray:
        """Build the network input vector for each word, plus a final all-zero row for padding."""
        inputs = np.zeros((self.size + 1, 2 * len(embeddings) + 1), np.float32)
        for dimension, values in enumerate(embeddings.T.take(self.row, axis=0).T):
            inputs[:-1, 2 * dimension : 2 * dimension + 2] = self._added(values)
        inputs[:-1, -1] = 1
        return inputs

    def _added(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.slot, values * self.share, 2 * self.size).reshape(
            self.size, 2
        )


@dataclass(frozen=True)
class Windows:
    """Overlapping windows covering every word in a batch of texts. Window `w` spans words `[start[w], stop[w])`."""

    words: Words
    distinct: Words
    word_ids: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: Sequence[str], size: int, stride: int) -> "Windows":
        """Start a window every `stride` words, until one reaches the end of the text."""
        words = Words.of(texts)
        hashes, word_ids = factorize(words.hashes())
        distinct_indices = np.zeros(len(hashes), np.intp)
        distinct_indices[word_ids] = np.arange(len(words))
        window_counts = np.maximum(
            (words.counts - size + stride - 1) // stride + 1, 1
        ) * (words.counts > 0)
        text_indices = run_indices(window_counts)
        start = words.offsets[text_indices] + stride * concat_ranges(0, window_counts)
        stop = np.minimum(start + size, words.offsets[text_indices + 1])
        return cls(
            words,
            words.take(distinct_indices),
            word_ids,
            text_indices,
            start,
            stop,
            size,
        )

    @classmethod
    def in_portions(
        cls, texts: Sequence[str], size: int, stride: int
    ) -> Iterator[tuple[np.ndarray, "Windows"]]:
        """Yield the same windows as `of` in bounded chunks, along with each window's index into `texts`."""
        for chunk in iter_passages(texts, size - stride, stride):
            windows = cls.of(chunk.texts, size, stride)
            yield chunk.rows[windows.text], windows

    def ids(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows' word indices into `distinct`, shaped (step, window) and padded with -1."""
        positions = self.start[window_indices] + np.arange(self.size)[:, None]
        return np.where(
            positions < self.stop[window_indices],
            self.word_ids.take(positions, mode="clip"),
            -1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sliding-window toxicity classifier. `embeddings` is column-major, with one column per `vocabulary` feature."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    network: AttentiveGru
    window: int
    stride: int

    def window_logits(self, windows: Windows) -> np.ndarray:
        """Return the logit of every window. Inputs are computed once per distinct word."""
        inputs = Lexicon.of(windows.distinct, self.vocabulary).inputs(self.embeddings)
        logits = np.zeros(len(windows.text))
        for start in range(0, len(logits), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            logits[batch] = self.network.logits(inputs.take(windows.ids(batch), axis=0))
        return logits

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's maximum window probability, discounted beyond `ORDINARY_WINDOWS`; 0 if it has no words."""
        max_logits = np.full(len(texts), -np.inf)
        window_counts = np.zeros(len(texts))
        for text_indices, windows in Windows.in_portions(
            texts, self.window, self.stride
        ):
            np.maximum.at(max_logits, text_indices, self.window_logits(windows))
            window_counts += np.bincount(text_indices, minlength=len(texts))
        return sigmoid(
            max_logits - np.log(np.maximum(window_counts / ORDINARY_WINDOWS, 1))
        )

    def score(self, text_col: Column | str) -> Column:
        """Apply `scores` to a text column as a UDF. Null is treated as an empty string."""
        return make_text_udf(
            lambda texts: pa.array(self.scores(texts)), "double", CHUNK_BYTES
        )(text_col)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= TOXICITY_THRESHOLD`) to every row, without a shuffle.

    The score is the maximum over a text's windows, so surrounding clean text does not dilute a toxic passage; a length
    penalty applies only beyond `ORDINARY_WINDOWS` windows. Null and empty texts score 0. Duplicate rows are preserved,
    and empty input yields empty output. Existing `score` and `predicted` columns are overwritten; others pass through.
    """
    scored_df = docs_df.withColumn("score", model.score(text_col))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
