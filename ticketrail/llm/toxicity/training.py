"""Multiple-instance training of the window classifier from document-level labels.

A toxic document has at least one toxic window and a clean one has none. Training therefore alternates between selecting
each labeled document's highest-scoring window in Spark and fitting on those few windows in NumPy. The first round has
no trained network, so it ranks windows by the toxic-versus-clean log-odds of their words and n-grams.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.support.adam import Adam
from ticketrail.llm.support.arrays import run_offsets
from ticketrail.llm.support.frames import materialize_lookup_table, sample_per_label
from ticketrail.llm.support.presence import Presence
from ticketrail.llm.support.tasks import Batches, iter_text_chunks, make_text_udf
from ticketrail.llm.support.words import Words
from ticketrail.llm.toxicity.model import (
    Lexicon,
    ToxicityModel,
    Vocabulary,
    Windows,
    extract_word_features,
)
from ticketrail.llm.toxicity.network import AttentiveGru
from ticketrail.sources.scratch import materialize, workspace

# Smoothing prior: each feature starts with this many pseudo-documents at the base toxicity rate.
PRIOR_DOCUMENTS = 4
# With so many features, a few reach this log-likelihood ratio by chance, so features at or below it get zero weight.
CHANCE_LEVEL = 7.0
CLEAN_PER_TOXIC = 3
UNTRAINED_LOGIT = -30.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. At most `examples_per_class` whole documents are sampled per class (toxic and clean).

    The vocabulary is every word and n-gram found in at least `min_documents` of them. Windows of `window` words start
    every `stride` words. Training runs `searches` rounds of window selection, each followed by `steps` gradient steps.
    """

    examples_per_class: int = 3000
    min_documents: int = 3
    window: int = 32
    stride: int = 24
    embedding: int = 6
    hidden: int = 12
    searches: int = 3
    steps: int = 120
    batch: int = 48
    rate: float = 0.01
    embedding_rate: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be positive and at most the window, or words would be skipped."
            )


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the labeled documents. A document with conflicting labels is treated as toxic.

    Null keys, null labels and texts without words are ignored. Texts are deduplicated, and only the lexicographically
    greatest text per key is kept, which bounds the sample size. If either class has no examples, the model scores
    every text as clean.
    """
    rng = np.random.default_rng(config.seed)
    texts_df = docs_df.select(
        F.col(key_col).alias("key"), F.col(text_col).alias("text")
    )
    key_labels_df = labels_df.groupBy(F.col(key_col).alias("key")).agg(
        F.max(F.col(label_col).cast("boolean")).alias("label")
    )
    sampled_keys_df = sample_per_label(
        key_labels_df.join(texts_df, "key", "left_semi"),
        config.examples_per_class,
        config.seed,
    )
    by_key = texts_df.join(
        materialize_lookup_table(sampled_keys_df, "labeled-keys"), "key"
    ).groupBy("key", "label")
    labeled_df = (
        by_key.agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )

    with workspace(docs_df.sparkSession) as scratch_dir:
        sample_df = materialize(labeled_df, "sample", scratch_dir)
        vocabulary, log_odds = _compute_feature_log_odds(sample_df, config)
        embeddings = (
            0.02 * rng.standard_normal((config.embedding, len(vocabulary)))
        ).astype(np.float32, "F")
        embeddings[0] = log_odds
        network = AttentiveGru(2 * config.embedding + 1, config.hidden, rng)
        model = ToxicityModel(
            vocabulary, embeddings, network, config.window, config.stride
        )

        def score_by_log_odds(windows: Windows) -> np.ndarray:
            word_scores = (
                Lexicon.of(windows.distinct, vocabulary).pool(log_odds).sum(axis=1)
            )
            return np.append(word_scores, -np.inf)[windows.ids(slice(None))].max(axis=0)

        examples: dict[bool, set[str]] = {False: set(), True: set()}
        for round_index in range(config.searches):
            examples[True] = set()
            for label, window in _select_training_windows(
                sample_df,
                model.window_logits if round_index else score_by_log_odds,
                config,
            ):
                examples[label].add(window)
            if not all(examples.values()):
                network.weights["bias"][:] = UNTRAINED_LOGIT
                break
            _train(model, sorted(examples[False]), sorted(examples[True]), config, rng)
    return model


def _compute_feature_log_odds(
    sample_df: DataFrame, config: ToxicityTrainingConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and each feature's smoothed toxicity log-odds ratio, or 0 unless significantly positive."""

    def extract_features(
        words: Words, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_indices, hashes = extract_word_features(words)
        return rows.repeat(words.counts)[word_indices], hashes

    def count_features(batches: Batches) -> Batches:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for rows, texts in iter_text_chunks(batch["text"]):
                presence = Presence.of(texts, extract_features)
                toxic_counts = np.diff(
                    run_offsets(labels[rows][presence.rows])[presence.offsets]
                )
                yield pa.record_batch(
                    {
                        "feature": presence.features,
                        "toxic": toxic_counts,
                        "total": presence.frequencies,
                    }
                )

    class_counts = dict(sample_df.groupBy("label").count().collect())
    base_rate = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
    by_feature = sample_df.mapInArrow(
        count_features, "feature long, toxic long, total long"
    ).groupBy("feature")
    counts_df = by_feature.agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic_count = F.col("toxic")
    total_count = F.col("total")
    llr = sum(
        F.when(
            observed > 0, observed * F.log(observed / (total_count * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in (
            (toxic_count, base_rate),
            (total_count - toxic_count, 1 - base_rate),
        )
    )
    smoothed_rate = (toxic_count + PRIOR_DOCUMENTS * base_rate) / (
        total_count + PRIOR_DOCUMENTS
    )
    log_odds = F.log(smoothed_rate / (1 - smoothed_rate) * (1 - base_rate) / base_rate)
    shrunk_log_odds = F.when(
        (log_odds > 0) & (llr > CHANCE_LEVEL), log_odds * (1 - CHANCE_LEVEL / llr)
    ).otherwise(0)
    frequent_df = counts_df.filter(total_count >= config.min_documents)
    table = frequent_df.select(
        "feature", shrunk_log_odds.alias("evidence"), llr.alias("surprise")
    ).toArrow()
    table = table.sort_by([("surprise", "descending"), ("feature", "ascending")])
    return Vocabulary(table["feature"].to_numpy()), table["evidence"].to_numpy()


def _select_training_windows(
    sample_df: DataFrame,
    score_fn: Callable[[Windows], np.ndarray],
    config: ToxicityTrainingConfig,
) -> list[tuple[bool, str]]:
    """Return the label and text of each document's highest-scoring window."""

    def find_top_windows(texts: list[str]) -> pa.Array:
        top_windows = [None] * len(texts)
        max_scores = np.full(len(texts), -np.inf)
        for text_indices, windows in Windows.in_portions(
            texts, config.window, config.stride
        ):
            scores = score_fn(windows)
            for window in np.lexsort((-scores, text_indices))[
                np.flatnonzero(np.diff(text_indices, prepend=-1))
            ]:
                if scores[window] > max_scores[text_indices[window]]:
                    max_scores[text_indices[window]] = scores[window]
                    top_windows[text_indices[window]] = windows.words.spell(
                        windows.start[window], windows.stop[window]
                    )
        return pa.array(top_windows, pa.string())

    rows = sample_df.select(
        "label", make_text_udf(find_top_windows, "string")("text")
    ).collect()
    return [(label, window) for label, window in rows if window]


def _train(
    model: ToxicityModel,
    clean_texts: list[str],
    toxic_texts: list[str],
    config: ToxicityTrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Update the network with Adam and the embeddings with plain SGD, which keeps updates to rare features small."""
    windows = Windows.of(clean_texts + toxic_texts, model.window, model.stride)
    optimizer = Adam(model.network.weights)
    labels = (np.arange(config.batch) % (1 + CLEAN_PER_TOXIC) == 0).astype(int)
    for step in range(config.steps):
        lr_scale = min(1.0, 2 * (1 - step / config.steps))
        ids = windows.ids(
            rng.integers(
                labels * len(clean_texts), len(clean_texts) + labels * len(toxic_texts)
            )
        )
        is_word = ids >= 0
        unique_ids, ids[is_word] = np.unique(ids[is_word], return_inverse=True)
        lexicon = Lexicon.of(windows.distinct.take(unique_ids), model.vocabulary)
        gradients, d_inputs = model.network.gradients(
            lexicon.inputs(model.embeddings)[ids], labels
        )
        optimizer.step(gradients, lr_scale * config.rate)

        d_words = np.stack(
            [np.bincount(ids[is_word], column) for column in d_inputs[is_word].T],
            axis=1,
        )
        for dimension, values in enumerate(model.embeddings):
            d_slots = d_words[:, 2 * dimension : 2 * dimension + 2].ravel()
            updates = (
                lr_scale * config.embedding_rate * d_slots[lexicon.slot] * lexicon.share
            )
            np.subtract.at(values, lexicon.row, updates.astype(values.dtype))
