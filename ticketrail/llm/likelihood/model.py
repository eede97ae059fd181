"""Train the window network on a full corpus and score documents by pseudo-log-likelihood.

Each sufficiently frequent word gets its own token, so the vocabulary grows with the corpus. An out-of-vocabulary word
is predicted as the "rare" token and then byte by byte by a spelling network that sees the same context window. When
used as context, it is represented by the sum of its subword embeddings. Every word is therefore predicted from its
context, and gibberish gets a low probability.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ticketrail.llm.likelihood.network import Bags, WindowNetwork
from ticketrail.llm.support.adam import Adam
from ticketrail.llm.support.arrays import (
    SortedLookup,
    factorize,
    run_offsets,
    run_indices,
    concat_ranges,
)
from ticketrail.llm.support.frames import with_struct_fields
from ticketrail.llm.support.passages import iter_passages
from ticketrail.llm.support.tasks import (
    CHUNK_BYTES,
    Batches,
    sum_over_groups,
    iter_text_chunks,
    make_text_udf,
)
from ticketrail.llm.support.words import Words
from ticketrail.sources.scratch import materialize, workspace

# Token 0 means "rare" (out of vocabulary) as a target, and text boundary padding as context.
RARE = EDGE = 0
# Rare words are encoded as null-terminated UTF-8 bytes.
NUM_SYMBOLS = 256
# Number of hash buckets (a prime) for the subword pieces of rare words, which are their byte trigrams.
NUM_PIECES = 16381
TOKENS_PER_BATCH = 4096
# Blocks are hash-partitioned, so use several partitions per block to keep most blocks in separate tasks.
_EXTRA_TASKS = 4


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """Hyperparameters for the masked model.

    The context window is `reach` words on each side, and each epoch trains on every word of the corpus once.

    A word enters the vocabulary if its count is at least both `min_count` and `count_growth * sqrt(total words)`. The
    vocabulary therefore grows with the corpus, but is bounded by `sqrt(total words) / count_growth`.

    Each epoch runs at least `merges` rounds, which double in size. A round's documents are hash-partitioned into blocks
    of about `block_bytes`, or the model's size if that is larger. Each block trains its own model replica, and the
    replicas are averaged. The first rounds use a single block, because replicas only agree well enough to average once
    the model has had some training. Results do not depend on the input partitioning.
    """

    reach: int = 2
    embedding: int = 8
    hidden: int = 24
    classes: int = 24
    epochs: int = 1
    merges: int = 3
    batch: int = TOKENS_PER_BATCH
    rate: float = 0.02
    seed: int = 0
    min_count: int = 5
    count_growth: float = 0.01
    block_bytes: int = 4 << 20


@dataclass(frozen=True)
class MaskedTokens:
    """Tokenized texts in which every word is a prediction target.

    `inputs` holds the words' context ids at the positions in `places`, with `EDGE` padding between texts. `symbols`
    holds the bytes of the rare words, `spelled` maps each byte to its word, and `stems` holds two input ids per byte
    that encode the preceding bytes of that word. Input ids index into `bags`, which lists tokens, symbols and subword
    pieces first, followed by the rare words.
    """

    targets: np.ndarray
    inputs: np.ndarray
    places: np.ndarray
    reach: int
    symbols: np.ndarray
    spelled: np.ndarray
    stems: np.ndarray
    bags: Bags

    @classmethod
    def of(cls, words: Words, vocabulary: SortedLookup, reach: int) -> "MaskedTokens":
        """Look up words by hash in the vocabulary, and split out-of-vocabulary words into bytes and subword pieces."""
        targets = vocabulary.positions(words.hashes().view(np.int64)) + 1
        rare_indices = np.flatnonzero(targets == RARE)
        vocab_size = len(vocabulary) + 1
        encoded = (
            words.take(rare_indices).letters.tobytes().decode("utf-32-le").encode()
        )
        padded = np.frombuffer(b"\0" + encoded, np.uint8).astype(np.intp)
        symbols, previous = padded[2:], padded[1:-1]
        lengths = np.diff(np.flatnonzero(padded[1:] == 0))
        pieces = (
            (padded[:-2] * (previous != 0) * NUM_SYMBOLS + previous) * NUM_SYMBOLS
            + symbols
        ) % NUM_PIECES
        prefix_ids = vocab_size + np.column_stack(
            [previous, NUM_SYMBOLS + np.roll(pieces, 1) * (previous != 0)]
        )

        base_ids = np.arange(vocab_size + NUM_SYMBOLS + NUM_PIECES)
        bags = Bags(
            np.append(base_ids, vocab_size + NUM_SYMBOLS + pieces),
            np.append(base_ids, len(base_ids) + run_offsets(lengths)),
        )
        positions = np.arange(len(words)) + reach * (run_indices(words.counts) + 1)
        inputs = np.full(len(words) + reach * len(words.offsets), EDGE)
        inputs[positions] = targets
        inputs[positions[rare_indices]] = len(base_ids) + np.arange(len(rare_indices))
        return cls(
            targets,
            inputs,
            positions,
            reach,
            symbols,
            np.repeat(rare_indices, lengths),
            prefix_ids,
            bags,
        )

    def batch(
        self, word_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, Bags]:
        """Return the context ids, targets and bags for the given words. The context excludes the target position."""
        offsets = np.r_[-self.reach : 0, 1 : self.reach + 1]
        return (
            self.inputs.take(self.places[word_indices] + offsets[:, None]).T,
            self.targets[word_indices],
            self.bags,
        )

    def spelling_batch(
        self, symbol_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, Bags]:
        """Return the inputs (word context plus `stems`), targets and bags for the given symbols."""
        context, _, bags = self.batch(self.spelled[symbol_indices])
        return (
            np.hstack([context, self.stems[symbol_indices]]),
            self.symbols[symbol_indices],
            bags,
        )

    def symbols_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the given words' symbol indices, grouped by word so that a batch embeds few distinct context words."""
        lengths = np.bincount(self.spelled, minlength=len(self.targets))
        return concat_ranges(run_offsets(lengths)[word_indices], lengths[word_indices])


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model in which `network` predicts tokens and `spelling` predicts each byte of a rare word."""

    vocabulary: np.ndarray
    reach: int
    network: WindowNetwork
    spelling: WindowNetwork

    @cached_property
    def lookup(self) -> SortedLookup:
        """Lookup from word hash to vocabulary index."""
        return SortedLookup(self.vocabulary)

    def word_log_probabilities(self, words: Words) -> np.ndarray:
        """Return the natural log probability of each word, given its context within the same text."""
        tokens = MaskedTokens.of(words, self.lookup, self.reach)
        log_probs = np.zeros(len(words))
        for batch in _iter_slices(len(words), TOKENS_PER_BATCH):
            log_probs[batch] = self.network.log_probabilities(*tokens.batch(batch))
        for batch in _iter_slices(len(tokens.symbols), TOKENS_PER_BATCH):
            np.add.at(
                log_probs,
                tokens.spelled[batch],
                self.spelling.log_probabilities(*tokens.spelling_batch(batch)),
            )
        return log_probs

    def score(self, text: Column | str) -> Column:
        """Return a struct of `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` for the full text."""
        schema = "struct<n_tokens: long, pseudo_log_likelihood: double, pseudo_perplexity: double>"
        return make_text_udf(self._score, schema)(text)

    def _score(self, texts: list[str]) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        log_likelihoods = np.zeros(len(texts))
        for passage in iter_passages(texts, 2 * self.reach):
            words = Words.of(passage.texts)
            # Passages overlap, so count a word near a boundary only in the passage that has its full context.
            scored_span = slice(
                self.reach if passage.first_word else 0,
                None if passage.is_last else len(words) - self.reach,
            )
            rows = passage.rows.repeat(words.counts)[scored_span]
            counts += np.bincount(rows, minlength=len(texts))
            log_likelihoods += np.bincount(
                rows, self.word_log_probabilities(words)[scored_span], len(texts)
            )
        mean_nll = np.minimum(
            -log_likelihoods / np.maximum(counts, 1), np.log(np.finfo(float).max) - 1
        )
        columns = [
            pa.array(counts),
            pa.array(log_likelihoods),
            pa.array(np.exp(mean_nll), mask=counts == 0),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"]
        )


def fit_masked_model(
    docs: DataFrame,
    config: MaskedTrainingConfig = MaskedTrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> MaskedModel:
    """Build the vocabulary and train on all words of all documents.

    Only the model, which grows with the vocabulary, is collected to the driver. Duplicate documents count once per
    occurrence, and their keys distribute them across blocks. A corpus with no words gives a model that treats every
    word as rare.
    """
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    vocabulary, counts = _build_vocabulary(texts, config)
    n_inputs = len(counts) + NUM_SYMBOLS + NUM_PIECES
    context_size = 2 * config.reach
    network_args = (config.embedding, config.hidden, config.classes, config.seed)
    network = WindowNetwork(counts, n_inputs, context_size, *network_args)
    spelling = WindowNetwork(
        np.ones(NUM_SYMBOLS), n_inputs, context_size + 2, *network_args
    )
    model = MaskedModel(vocabulary, config.reach, network, spelling)
    block_bytes = max(
        config.block_bytes, sum(weights.nbytes for weights in _get_weight_views(model))
    )
    total_blocks = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    ) / block_bytes
    n_rounds = max(config.merges, 1 + math.ceil(math.log2(total_blocks)))
    for epoch in range(config.epochs):
        hashed = texts.select(
            "text",
            F.xxhash64(F.lit(config.seed + epoch), "key", "text").alias("ticket"),
        )
        rounds_from_end = F.expr(
            f"least({n_rounds - 1}, int(-log2((shiftrightunsigned(ticket, 24) + 1) / pow(2, 40))))"
        )
        with workspace(docs.sparkSession) as scratch_dir:
            partitioned = hashed.withColumn("part", n_rounds - 1 - rounds_from_end)
            partitioned.write.parquet(
                scratch_dir.path, mode="append", partitionBy="part", compression="zstd"
            )
            partitioned = docs.sparkSession.read.schema(partitioned.schema).parquet(
                scratch_dir.path
            )
            for round_idx in range(n_rounds):
                n_blocks = math.ceil(total_blocks / 2 ** (n_rounds - max(round_idx, 1)))
                lr = config.rate * (1 - (epoch + round_idx / n_rounds) / config.epochs)
                _train_and_merge(
                    _group_into_blocks(
                        partitioned.filter(F.col("part") == round_idx), n_blocks
                    ),
                    model,
                    config,
                    lr,
                )
    return model


def score_likelihood(
    docs: DataFrame, model: MaskedModel, text_col: str = "text"
) -> DataFrame:
    """Add the `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` columns, without a shuffle.

    The pseudo-log-likelihood is the sum of all words' conditional log probabilities. Lower perplexity means the text is
    more similar to the training corpus. Null text and text without words get 0 tokens, log-likelihood 0 and a null
    perplexity. Duplicate rows are preserved, and empty input gives empty output. Existing columns with those three
    names are replaced; all others pass through.
    """
    return with_struct_fields(docs, model.score(text_col))


def _group_into_blocks(texts: DataFrame, n_blocks: int) -> GroupedData:
    """Hash-partition the texts into `n_blocks` groups, each sorted by the `ticket` hash."""
    bucketed = texts.withColumn("block", F.pmod(F.hash("ticket"), F.lit(n_blocks)))
    ordered = bucketed.repartition(
        _EXTRA_TASKS * n_blocks, "block"
    ).sortWithinPartitions("block", "ticket")
    return ordered.select("block", "text").groupBy("block")


def _iter_slices(total: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, total, size))


def _iter_word_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Words]:
    """Yield every word exactly once, in bounded chunks. Passages of a very long text are treated as separate texts."""
    for batch in batches:
        for _, chunk in iter_text_chunks(batch["text"], chunk_bytes):
            yield from (Words.of(passage.texts) for passage in iter_passages(chunk))


def _build_vocabulary(
    texts: DataFrame, config: MaskedTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's word hashes by descending frequency, and the token counts with the "rare" token first."""

    def count_words(batches: Batches) -> Batches:
        for words in _iter_word_chunks(batches, 1 << 20):
            hashes, ids = factorize(words.hashes().view(np.int64))
            yield pa.record_batch({"word": hashes, "count": np.bincount(ids)})

    with workspace(texts.sparkSession) as scratch_dir:
        word_counts = (
            texts.mapInArrow(count_words, "word long, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        word_counts = materialize(word_counts, "word-counts", scratch_dir)
        total_words = word_counts.agg(F.sum("count")).first()[0] or 0
        min_count = max(config.min_count, config.count_growth * math.sqrt(total_words))
        frequent_words = word_counts.filter(F.col("count") >= min_count).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = frequent_words["count"].to_numpy()
    return frequent_words["word"].to_numpy(), np.append(
        total_words - counts.sum() + 1, counts
    )


def _get_weight_views(model: MaskedModel) -> list[np.ndarray]:
    """Return 2-D views of both networks' weights, with one row per input, output or unit."""
    layers = [*model.network.weights.values(), *model.spelling.weights.values()]
    return [
        weights.reshape(len(weights), math.prod(weights.shape[1:]))
        for weights in layers
    ]


def _train_and_merge(
    blocks: GroupedData, model: MaskedModel, config: MaskedTrainingConfig, lr: float
) -> None:
    """Train a model replica on each block, then update each weight row in place by the mean of its deltas.

    The mean is weighted by word count and covers only the replicas that changed the row, so updates for infrequent
    words are not diluted.
    """

    def train_replica(batches: Batches) -> np.ndarray:
        replica = copy.deepcopy(model)
        rng = np.random.default_rng(config.seed)
        networks = [replica.network, replica.spelling]
        optimizers = [Adam(network.weights) for network in networks]
        n_words = 0
        for words in _iter_word_chunks(batches):
            tokens = MaskedTokens.of(words, model.lookup, model.reach)
            shuffled = rng.permutation(len(tokens.targets))
            batch_sources = [
                (tokens.batch, shuffled),
                (tokens.spelling_batch, tokens.symbols_of(shuffled)),
            ]
            for network, optimizer, (get_batch, indices) in zip(
                networks, optimizers, batch_sources
            ):
                for batch_slice in _iter_slices(len(indices), config.batch):
                    optimizer.step(
                        network.gradients(*get_batch(indices[batch_slice])), lr
                    )
            n_words += len(tokens.targets)
        deltas = [
            new - old
            for new, old in zip(_get_weight_views(replica), _get_weight_views(model))
        ]
        return n_words * np.concatenate(
            [np.column_stack([delta, delta.any(axis=1)]).ravel() for delta in deltas]
        )

    layers = _get_weight_views(model)
    end_offsets = np.cumsum([weights.size + len(weights) for weights in layers])
    totals = sum_over_groups(blocks, train_replica, int(end_offsets[-1]), np.float32)
    for weights, total in zip(layers, np.split(totals, end_offsets[:-1])):
        weighted_deltas, word_counts = np.hsplit(
            total.reshape(len(weights), weights.shape[1] + 1), [-1]
        )
        weights += weighted_deltas / np.maximum(word_counts, 1)
