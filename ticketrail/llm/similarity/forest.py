"""LSH forest (Bawa, Condie and Ganesan, 2005): MinHash labels, recall estimates by depth, and exact verification.

Each text gets one label per tree: eight one-byte MinHash digits packed into a 64-bit integer. Sorted labels form a
prefix trie, in which the texts under a node are adjacent and right-shifting a label moves toward the root.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ticketrail.llm.support.arrays import run_offsets, splitmix64
from ticketrail.llm.support.passages import iter_passages
from ticketrail.llm.support.presence import Presence
from ticketrail.llm.support.tasks import make_text_udf
from ticketrail.llm.support.words import Words

MAX_DEPTH = 8
DIGIT_BITS = 8
# Number of equal-width similarity bands (histogram bins) between the threshold and 1, used to count links.
BANDS = 20


def prefix_shift_bits(depth: int) -> int:
    """Return the number of bits to right-shift a label by to get its `depth`-digit prefix."""
    return DIGIT_BITS * (MAX_DEPTH - depth)


@dataclass(frozen=True)
class LshForest:
    """LSH forest that links texts whose `shingle_words`-word shingles have a Jaccard similarity >= `threshold`.

    Prefixes are shortened until the expected recall reaches `target_recall`. Candidates are verified two blocks at a
    time, with each block limited to roughly `block_texts` texts and `block_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    target_recall: float = 0.99999
    block_texts: int = 400
    block_shingles: int = 200_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self._chance(1)[0] < self.target_recall:
            raise ValueError(
                "The threshold must lie in (0, 1], with enough trees to reach the target recall there."
            )

    @property
    def safe_depth(self) -> int:
        """The maximum prefix depth that meets the target recall even if every link is exactly at the threshold."""
        return max(
            depth
            for depth in range(1, MAX_DEPTH + 1)
            if self._chance(depth)[0] >= self.target_recall
        )

    def sufficient_depth(self, link_counts: np.ndarray, depth: int) -> int:
        """Estimate the maximum prefix depth that meets the target recall, from the per-band `link_counts` at `depth`.

        Observed links are weighted by their inverse detection probability. A pseudocount of one is added at the
        threshold, so finding no links is not taken as evidence that the target has been met.
        """
        estimated = link_counts / self._chance(depth)
        estimated[0] += 1
        while (
            depth > self.safe_depth
            and estimated @ self._chance(depth) < self.target_recall * estimated.sum()
        ):
            depth -= 1
        return depth

    def signature(self, text: Column | str) -> Column:
        """Return a struct of the shingle count (`size`) and per-tree `labels`. A text with no words has no labels."""
        return make_text_udf(self._sign, "struct<size: long, labels: array<long>>")(
            text
        )

    def similarities(
        self, texts: list[str], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute exact Jaccard similarities between the texts at `left` and `right` via incidence matrix products."""
        incidence = Presence.of(texts, self._shingles, self.shingle_words)
        intersection = np.zeros((len(left), len(right)))
        for _, block in incidence.dense_blocks(
            np.flatnonzero(incidence.frequencies > 1)
        ):
            intersection += block[left] @ block[right].T
        sizes = incidence.row_sizes
        return intersection / (sizes[left, None] + sizes[right] - intersection)

    def band(self, similarity: np.ndarray) -> np.ndarray:
        """Return the band index of each similarity at or above the threshold."""
        return np.searchsorted(self._band_floors(), similarity, side="right") - 1

    def _band_floors(self) -> np.ndarray:
        return np.linspace(self.threshold, 1, BANDS, endpoint=False)

    def _chance(self, depth: int) -> np.ndarray:
        """Return the probability that a pair at each band's lower bound shares a `depth`-digit prefix in any tree."""
        return 1 - (1 - self._band_floors() ** depth) ** self.trees

    def _shingles(
        self, words: Words, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = words.shingles(self.shingle_words)
        return rows.repeat(counts), hashes

    def _sign(self, texts: list[str]) -> pa.Array:
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.trees * MAX_DEPTH, dtype=np.uint32
            )
            | 1
        )
        minhashes = np.full((len(texts), len(multipliers)), 2**32 - 1, np.uint32)
        counts = np.zeros(len(texts), np.int64)
        for chunk in iter_passages(texts, self.shingle_words - 1):
            hashes, sizes = Words.of(chunk.texts).shingles(self.shingle_words)
            values, starts = (hashes >> 32).astype(np.uint32), run_offsets(sizes)[:-1][
                sizes > 0
            ]
            chunk_minhashes = np.stack(
                [np.minimum.reduceat(values * mult, starts) for mult in multipliers],
                axis=1,
            )
            rows = chunk.rows[sizes > 0]
            minhashes[rows] = np.minimum(minhashes[rows], chunk_minhashes)
            counts[chunk.rows] += sizes
        digits = splitmix64(minhashes[counts > 0].astype(np.uint64)).astype(np.uint8)
        labels = pa.ListArray.from_arrays(
            run_offsets(self.trees * (counts > 0)), digits.ravel().view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts), labels], ["size", "labels"]
        )


def max_common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common label prefix across all trees, in digits, for each pair of `left` and `right` rows."""
    min_xor = np.empty((len(left), len(right)), np.uint64)
    for row, labels in enumerate(left):
        min_xor[row] = (right ^ labels).view(np.uint64).min(axis=1)
    upper_bounds = np.array(
        [1 << prefix_shift_bits(depth) for depth in range(MAX_DEPTH, 0, -1)], np.uint64
    )
    return MAX_DEPTH - np.searchsorted(upper_bounds, min_xor, side="right")
