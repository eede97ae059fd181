"""Length-bucketed sequence batching, with bucket boundaries chosen to minimize padding."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.support.arrays import run_offsets
from ticketrail.llm.support.ordering import with_row_number
from ticketrail.llm.support.tokens import token_count, token_ids
from ticketrail.sources.scratch import materialize, workspace

PAD_TOKEN_ID = -1


@dataclass(frozen=True)
class Packing:
    """Packing limits: `max_length` tokens per sequence, `buckets` length buckets and `token_budget` tokens per batch.

    `vocabulary` is the path to a tiktoken rank file, and `seed` controls how sequences are shuffled into batches.
    """

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536
    vocabulary: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "Packing needs a bucket, and a token budget that holds a sequence of the greatest length."
            )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return up to `buckets` padded lengths that minimize total padding, given a length histogram in ascending order.

    Uses dynamic programming: `cost[b, j]` is the minimum token count, including padding, for `b` buckets covering the
    `j` shortest lengths. The last bucket pads to the `j`-th length, so only its start index has to be chosen. Ties are
    broken by the earliest start.
    """
    buckets = min(buckets, len(lengths))
    cum_counts = run_offsets(counts)
    cost = np.full((buckets + 1, len(lengths) + 1), np.inf)
    cost[0, 0] = 0
    best_start = np.zeros(cost.shape, np.intp)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = (
            cost[:-1, :end] + (cum_counts[end] - cum_counts[:end]) * length
        )
        cost[1:, end], best_start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    boundaries = np.zeros(buckets, np.int64)
    end = len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries[bucket - 1], end = lengths[end - 1], best_start[bucket, end]
    return boundaries


def pack_documents(
    docs: DataFrame,
    config: Packing = Packing(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into sequences and assign each sequence to a batch. Returns one row per sequence.

    Each document ends with an end-of-text token, so a null or empty text becomes a one-token sequence. Long documents
    are split, never truncated: `part` is the sequence index, and `token_start` and `n_tokens` give its token range.
    `bucket` and `padded_length` identify its length bucket. `batch_id` is contiguous from 0, and `slot` is the row
    index within the batch. Only the last batch in each bucket can be partially filled.

    Duplicate rows and null keys are packed like any other row, and `text_hash` distinguishes texts that share a key.
    Other columns are dropped. Empty input produces empty output. Only the length histogram, at most `max_length` rows,
    is collected to the driver.
    """
    with workspace(docs.sparkSession) as folder:
        size = token_count(text_col, config.vocabulary) + 1
        doc_sizes = docs.select(
            F.col(key_col).alias("key"),
            F.xxhash64(text_col).alias("text_hash"),
            size.alias("size"),
        )
        sequences = _split_into_sequences(
            materialize(doc_sizes, "token-counts", folder), config.max_length
        )
        histogram = sorted(sequences.groupBy("n_tokens").count().collect())
        lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        boundaries = find_optimal_boundaries(lengths, counts, config.buckets)
        bucket = F.size(
            F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
        )
        shuffle_order = [
            F.xxhash64(F.lit(config.seed), "key", "part"),
            "key",
            "text_hash",
            "part",
        ]
        ranked = with_row_number(
            sequences.withColumn("bucket", bucket), "bucket", shuffle_order, "rank"
        )

    batch_sizes = config.token_budget // boundaries
    bucket_counts = np.diff(
        run_offsets(counts)[np.searchsorted(lengths, boundaries, side="right")],
        prepend=0,
    )
    batch_offsets = run_offsets((bucket_counts + batch_sizes - 1) // batch_sizes)
    padded_length, batch_size, batch_offset = (
        F.get(F.lit(by_bucket), "bucket")
        for by_bucket in (boundaries, batch_sizes, batch_offsets)
    )
    return ranked.select(
        F.col("key").alias(key_col),
        "part",
        "token_start",
        "n_tokens",
        "bucket",
        padded_length.cast("int").alias("padded_length"),
        (batch_offset + F.call_function("div", F.col("rank"), batch_size)).alias(
            "batch_id"
        ),
        (F.col("rank") % batch_size).cast("int").alias("slot"),
        "text_hash",
    )


def build_token_batches(
    docs: DataFrame,
    sequences: DataFrame,
    config: Packing = Packing(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build the batches assigned by `pack_documents`: `batch_id`, the unpadded `lengths` and the `tokens` matrix.

    Rows are ordered by slot and right-padded to their bucket's length with `PAD_TOKEN_ID`. A null or empty text
    yields only the end-of-text token, and duplicate rows each fill their own slot. Empty `sequences` yields no batches.
    """
    doc_key = F.struct(
        F.col(key_col).alias("key"), F.xxhash64(text_col).alias("text_hash")
    ).alias("document")
    distinct_docs = docs.select(doc_key, F.col(text_col).alias("text")).dropDuplicates(
        ["document"]
    )
    tokenized = distinct_docs.select(
        "document", token_ids("text", config.vocabulary).alias("ids")
    )
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(config.max_length))
    chunks = F.transform(starts, lambda start: F.slice("ids", start, config.max_length))
    parts = tokenized.select(
        "document", F.posexplode_outer(chunks).alias("part", "ids")
    )

    assignments = sequences.withColumn(
        "document", F.struct(F.col(key_col).alias("key"), "text_hash")
    )
    padded = F.concat(
        "ids",
        F.array_repeat(F.lit(PAD_TOKEN_ID), F.col("padded_length") - F.col("n_tokens")),
    )
    rows = F.sort_array(
        F.collect_list(F.struct("slot", "n_tokens", padded.alias("tokens")))
    )
    batches = (
        assignments.join(parts, ["document", "part"])
        .groupBy("batch_id")
        .agg(rows.alias("rows"))
    )
    return batches.select(
        "batch_id", F.col("rows.n_tokens").alias("lengths"), "rows.tokens"
    )


def _split_into_sequences(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(max_length))
    parts = doc_sizes.select("*", F.posexplode(starts).alias("part", "token_start"))
    n_tokens = F.least(F.col("size") - F.col("token_start"), F.lit(max_length)).cast(
        "int"
    )
    return parts.select(
        "key", "text_hash", "part", "token_start", n_tokens.alias("n_tokens")
    )
