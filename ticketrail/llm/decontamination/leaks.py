"""Detect leaked benchmark items with a sliding-window scan of every document.

Window sizes grow geometrically, and each item is indexed by its first and last window of the largest size that fits.
An exact copy therefore always has a window at Hamming distance 0, and a few edited words change only a few bits. The
cost is logarithmic in the item length rather than linear in the number of distinct lengths.

Truncation changes more bits, so each item is also indexed by windows of the minimum length a quote needs to reach the
threshold. All candidates come from the Hamming search, and the passages around them are verified exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ticketrail.llm.decontamination.simhash import (
    MAX_CANDIDATES_PER_BATCH,
    HammingIndex,
    RollingSimHash,
)
from ticketrail.llm.support.arrays import (
    run_offsets,
    run_indices,
    slices_by_size,
    concat_ranges,
    sorted_unique,
)
from ticketrail.llm.support.passages import PassageBatch, iter_passages
from ticketrail.llm.support.tasks import make_text_udf
from ticketrail.llm.support.words import Words, shingle_hashes
from ticketrail.operators.grouping import union_by_name
from ticketrail.sources.scratch import materialize

_BUCKET_BITS = 20


@dataclass(frozen=True)
class LeakSearchConfig:
    """Parameters for candidate generation and leak verification.

    A passage is a candidate if its SimHash is within `radius` bits of an item's full window, or within `quote_radius`
    bits of one of the item's shorter windows.

    A candidate is a leak if its similarity to the item is at least `threshold`. Similarity is the Dice coefficient over
    shingles of `shingle_words` words, each weighted by its length. An item with fewer words is a single shingle and
    must match exactly. If it is also under `telling_bytes` UTF-8 bytes, it could be ordinary prose and must match the
    entire document. A sentence in a script without spaces has few words but typically meets this byte minimum.

    Each window size is at most `size_step` times the previous one; 1 gives every item length its own size. The
    benchmark is indexed in blocks of about `block_bytes`, with one pass over the documents per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    quote_radius: int = 1
    telling_bytes: int = 24
    size_step: float = 1.25
    block_bytes: int = 2 << 20

    def least_quotes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum quote length that can reach the threshold per item length, allowing for longer words."""
        min_fraction = 0.85 * self.threshold / (2 - self.threshold)
        return lengths - np.floor(
            (1 - min_fraction) * np.maximum(lengths - self.shingle_words + 1, 0)
        ).astype(int)

    def window_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the largest window size that fits each item length, or 0 if none fits."""
        sizes = [0]
        while sizes[-1] < lengths.max(initial=0):
            sizes.append(max(sizes[-1] + 1, int(sizes[-1] * self.size_step)))
        return np.array(sizes)[np.searchsorted(sizes, lengths, side="right") - 1]


class BenchmarkIndex:
    """Index of the SimHash fingerprints and weighted shingles for one block of benchmark items."""

    def __init__(
        self, ids: pa.Array, texts: list[str], config: LeakSearchConfig
    ) -> None:
        self._ids, self._search = ids, config
        fields = {
            "item_id": ids.type,
            "first_word": pa.int64(),
            "n_words": pa.int64(),
            "similarity": pa.float64(),
        }
        self.leak_type = pa.struct(fields)
        words = Words.of(texts)
        hashes = words.hashes()
        self._lengths = words.counts

        full_sizes, quote_sizes = map(
            config.window_sizes, (self._lengths, config.least_quotes(self._lengths))
        )
        self._max_size, self._slack = int(
            full_sizes.max(initial=0)
        ), self._lengths - config.least_quotes(self._lengths)
        is_short = self._lengths < config.shingle_words
        simhash = RollingSimHash(hashes, self._max_size)
        self._windows: dict[int, list[tuple[HammingIndex, np.ndarray, np.ndarray]]] = {}
        size_tiers = (
            full_sizes * is_short,
            full_sizes * ~is_short,
            quote_sizes * (quote_sizes < full_sizes),
        )
        for tier_sizes, radius in zip(
            size_tiers, (0, config.radius, config.quote_radius)
        ):
            for size in sorted_unique(tier_sizes[tier_sizes > 0]).tolist():
                items = np.flatnonzero(tier_sizes == size)
                counts = self._lengths[items] - size + 1
                items = np.repeat(items, counts)
                shifts = concat_ranges(0, counts)
                is_indexed = (
                    (size < full_sizes[items])
                    | (shifts == 0)
                    | (shifts + size == self._lengths[items])
                )
                index = HammingIndex(
                    simhash.fingerprints(size)[
                        (words.offsets[items] + shifts)[is_indexed]
                    ],
                    radius,
                )
                self._windows.setdefault(size, []).append(
                    (index, items[is_indexed], shifts[is_indexed])
                )
        self._short_items = {
            item: words.spell(*words.offsets[item : item + 2])
            for item in np.flatnonzero(is_short)
        }

        shingles, weights = self._weighted_shingles(words, hashes)
        counts = np.maximum(self._lengths - config.shingle_words + 1, 0)
        items = run_indices(counts)
        positions = concat_ranges(words.offsets[:-1], counts)
        keys = shingles[positions] + items.view(np.uint64)
        self._shingles, entries = np.unique(keys, return_inverse=True)
        self._shingle_weights = np.bincount(entries, weights[positions])
        self._item_weights = np.bincount(items, weights[positions], len(texts))
        self._is_item_bucket = np.zeros(1 << _BUCKET_BITS, bool)
        self._is_item_bucket[_get_bucket_ids(shingles[positions])] = True

    def leaks(self, texts: list[str]) -> pa.Array:
        """Return the items found in each text, each with its most similar passage. Ties go to the earliest passage."""
        overlap = int((self._lengths + 2 * self._slack).max(initial=0))
        matches = map(self._matches, iter_passages(texts, overlap))
        text_idx, first_word, length, item, similarity = map(
            np.concatenate, zip(*matches)
        )
        order = np.lexsort((first_word, -similarity, item, text_idx))
        best = order[
            np.flatnonzero(
                np.diff(text_idx[order] * len(self._ids) + item[order], prepend=-1)
            )
        ]
        columns = [
            self._ids.take(item[best]),
            first_word[best],
            length[best],
            similarity[best],
        ]
        leak_structs = pa.StructArray.from_arrays(columns, fields=list(self.leak_type))
        return pa.ListArray.from_arrays(
            run_offsets(np.bincount(text_idx[best], minlength=len(texts))), leak_structs
        )

    def _matches(self, batch: PassageBatch) -> list[np.ndarray]:
        """Return the text index, first word, length, item and similarity of each passage that reaches the threshold."""
        words = Words.of(batch.texts)
        hashes = words.hashes()
        shingles, weights = self._weighted_shingles(words, hashes)
        cumulative_hits = run_offsets(
            self._is_item_bucket.take(_get_bucket_ids(shingles))
        )

        def score_candidates(candidates: np.ndarray) -> tuple[np.ndarray, ...]:
            start, item = np.divmod(sorted_unique(candidates), len(self._ids))
            # Windows of common words have similar fingerprints. Skip candidates that share no shingle with any item.
            may_match = cumulative_hits.take(
                start + self._lengths[item], mode="clip"
            ) > cumulative_hits.take(start, mode="clip")
            may_match |= self._lengths[item] < self._search.shingle_words
            start, item = start[may_match], item[may_match]
            text_idx = np.searchsorted(words.offsets, start, side="right") - 1
            length = np.minimum(self._lengths[item], words.counts[text_idx])
            is_long = length >= self._search.shingle_words
            similarity = np.zeros(len(start))
            similarity[is_long] = self._similarities(
                shingles, weights, start[is_long], length[is_long], item[is_long]
            )
            similarity[~is_long] = [
                self._is_whole(words, *hit)
                for hit in zip(text_idx[~is_long], start[~is_long], item[~is_long])
            ]
            return text_idx, start, length, item, similarity

        aligned = score_candidates(
            np.concatenate([np.zeros(0, np.int64), *self._near_passages(words, hashes)])
        )
        text_idx, start, length, item, _ = (array[aligned[-1] > 0] for array in aligned)
        # If the item is truncated at either end, the best passage may be offset by a few words.
        min_start = np.maximum(start - self._slack[item], words.offsets[text_idx])
        num_shifts = (
            np.minimum(start + self._slack[item], words.offsets[text_idx + 1] - length)
            - min_start
            + 1
        )
        text_idx, start, length, item, similarity = score_candidates(
            concat_ranges(min_start, num_shifts) * len(self._ids)
            + item.repeat(num_shifts)
        )
        columns = (
            batch.rows[text_idx],
            batch.first_word + start - words.offsets[text_idx],
            length,
            item,
            similarity,
        )
        return [column[similarity >= self._search.threshold] for column in columns]

    def _near_passages(self, words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate passages aligned with an item's window, each encoded as `start * num_items + item`."""
        simhash = RollingSimHash(hashes, self._max_size)
        for size, indexes in self._windows.items():
            fingerprints = simhash.fingerprints(size)
            for index, items, shifts in indexes:
                for position, entry in index.search(fingerprints):
                    text_idx = (
                        np.searchsorted(words.offsets, position, side="right") - 1
                    )
                    text_start = words.offsets[text_idx]
                    text_end = words.offsets[text_idx + 1]
                    item = items[entry]
                    start = np.maximum(
                        text_start,
                        np.minimum(
                            position - shifts[entry], text_end - self._lengths[item]
                        ),
                    )
                    yield sorted_unique(
                        (start * len(self._ids) + item)[position + size <= text_end]
                    )

    def _is_whole(self, words: Words, text_idx: int, start: int, item: int) -> bool:
        """Return whether an item shorter than a shingle matches at `start` and is distinctive or the entire text."""
        item_text = self._short_items[item]
        length = self._lengths[item]
        is_entire_text = words.offsets[text_idx + 1] - words.offsets[text_idx] == length
        is_distinctive = len(item_text.encode()) >= self._search.telling_bytes
        return (is_entire_text or is_distinctive) and words.spell(
            start, start + length
        ) == item_text

    def _similarities(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
        item: np.ndarray,
    ) -> np.ndarray:
        counts = length - self._search.shingle_words + 1
        similarity = np.zeros(len(start))
        for chunk in slices_by_size(counts, MAX_CANDIDATES_PER_BATCH):
            passage = run_indices(counts[chunk])
            positions = concat_ranges(start[chunk], counts[chunk])
            keys = shingles[positions] + item[chunk][passage].view(np.uint64)
            entry = np.searchsorted(self._shingles, keys)
            in_item = self._shingles.take(entry, mode="clip") == keys
            pairs, pair_idx = np.unique(
                (passage * len(self._shingles) + entry)[in_item], return_inverse=True
            )
            pair_passage, pair_entry = np.divmod(pairs, len(self._shingles))
            shared_weight = np.minimum(
                np.bincount(pair_idx, weights[positions][in_item]),
                self._shingle_weights[pair_entry],
            )
            total_weight = (
                np.bincount(passage, weights[positions])
                + self._item_weights[item[chunk]]
            )
            similarity[chunk] = (
                2
                * np.bincount(pair_passage, shared_weight, len(total_weight))
                / total_weight
            )
        return similarity

    def _weighted_shingles(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and letter count of the shingle at each word. Long words are rarer, so they weigh more."""
        size = self._search.shingle_words
        return (
            shingle_hashes(hashes, size),
            words.gaps[size:] - words.gaps[:-size] - size,
        )


def _get_bucket_ids(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _BUCKET_BITS)).view(np.int64)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add a `leaks` column: a sorted array of `item_id`, `first_word`, `n_words` and `similarity` structs.

    `benchmark` must have `item_id` and `text` columns. A complete item is always found, regardless of case and
    punctuation. A truncated or edited item is found if one of its windows stays within the Hamming radius. A document
    shorter than the item is compared in full. A single-block benchmark needs no shuffle. With multiple blocks, only
    each block's matches are materialized, and they are joined back to the documents once.

    Null and empty texts, items without words, and an empty benchmark produce no matches. Duplicate items count once,
    duplicate documents are preserved, and empty input returns an empty result. Other columns pass through, except that
    an existing `leaks` column is replaced.
    """
    packed_df = docs.select(F.struct("*").alias("row"))
    doc_text = F.col("row")[text_col]
    digest = F.sha2(doc_text, 256).alias("digest")
    match_dfs = []
    for index, is_last in _iter_block_indexes(benchmark, config):
        leaks_col = make_text_udf(
            index.leaks, from_arrow_type(pa.list_(index.leak_type))
        )(doc_text).alias("leaks")
        if not is_last:
            block_matches = packed_df.select(
                digest, F.explode_outer(leaks_col).alias("leak")
            ).where("leak IS NOT NULL")
            match_dfs.append(materialize(block_matches.distinct(), "leaks"))
    scanned_df = packed_df.select("row", leaks_col)
    if match_dfs:
        prior_matches = materialize(
            union_by_name(match_dfs)
            .groupBy("digest")
            .agg(F.collect_list("leak").alias("earlier")),
            "leaks",
        )
        scanned_df = scanned_df.select("*", digest).join(
            prior_matches, "digest", "left"
        )
        scanned_df = scanned_df.withColumn(
            "leaks", F.concat("leaks", F.coalesce("earlier", F.array()))
        )
    return scanned_df.select(
        F.col("row").withField("leaks", F.sort_array("leaks")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows for which `find_leaks` finds no match, with all columns unchanged."""
    scanned_df = find_leaks(
        docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")),
        benchmark,
        config,
    )
    return scanned_df.where(F.size("leaks") == 0).select("row.*")


def _iter_block_indexes(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[tuple[BenchmarkIndex, bool]]:
    """Yield `(index, is_last)` per block, at least once. Only one block at a time is collected to the driver."""
    items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text")).dropna(
        subset="text"
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1)
        / config.block_bytes
    )
    for block in range(num_blocks):
        table = (
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            )
            .distinct()
            .toArrow()
        )
        yield BenchmarkIndex(
            table["item_id"].combine_chunks(), table["text"].to_pylist(), config
        ), block == num_blocks - 1
