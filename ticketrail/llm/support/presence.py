"""Sparse binary matrix of the hashed features in a batch of texts, with support for blockwise multiplication."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ticketrail.llm.support.arrays import run_indices, concat_ranges, sorted_unique
from ticketrail.llm.support.passages import iter_passages
from ticketrail.llm.support.words import Words

ROW_BITS = 16
BLOCK_CELLS = 1 << 19

# Takes the words of a batch of texts and each text's row index; returns the row and hash of every feature occurrence.
OccurrenceFn = Callable[[Words, np.ndarray], tuple[np.ndarray, np.ndarray]]


def feature_keys(hashes: np.ndarray) -> np.ndarray:
    """Return the high bits of 64-bit hashes, which `Presence` uses as feature keys."""
    return (hashes >> ROW_BITS).view(np.int64)


@dataclass(frozen=True)
class Presence:
    """Binary document-feature matrix in compressed sparse column (CSC) layout.

    `features` is in ascending order, and feature `f` occurs in `rows[offsets[f] : offsets[f + 1]]`.
    """

    n_rows: int
    features: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[str],
        occurrence_fn: OccurrenceFn,
        max_feature_words: int = 1,
    ) -> "Presence":
        """Build the matrix by sorting, with one row per text. A feature spans at most `max_feature_words` words."""
        if len(texts) > 1 << ROW_BITS:
            raise ValueError(f"A presence matrix holds at most {1 << ROW_BITS} rows.")
        row_mask = np.uint64((1 << ROW_BITS) - 1)
        occurrences = (
            occurrence_fn(Words.of(batch.texts), batch.rows)
            for batch in iter_passages(texts, max_feature_words - 1)
        )
        cells = _sorted_union(
            [
                sorted_unique(hashes & ~row_mask | rows.view(np.uint64))
                for rows, hashes in occurrences
            ]
        )
        keys = feature_keys(cells)
        starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
        return cls(
            len(texts),
            keys[starts],
            np.append(starts, len(keys)),
            (cells & row_mask).view(np.int64),
        )

    @property
    def row_sizes(self) -> np.ndarray:
        """The number of distinct features in each row."""
        return np.bincount(self.rows, minlength=self.n_rows)

    @property
    def frequencies(self) -> np.ndarray:
        """The number of rows that contain each feature."""
        return np.diff(self.offsets)

    def dense_blocks(self, columns: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the given columns as dense binary blocks of bounded size, each with its slice of `columns`."""
        width = min(4096, max(1, BLOCK_CELLS // self.n_rows))
        frequencies = self.frequencies
        for start in range(0, len(columns), width):
            column_slice = slice(start, start + width)
            sizes = frequencies[columns[column_slice]]
            block = np.zeros((len(sizes), self.n_rows), np.float32)
            block[
                run_indices(sizes),
                self.rows[concat_ranges(self.offsets[columns[column_slice]], sizes)],
            ] = 1
            yield column_slice, block.T


def _sorted_union(sets: list[np.ndarray]) -> np.ndarray:
    return sets[0] if len(sets) == 1 else sorted_unique(np.concatenate(sets))
