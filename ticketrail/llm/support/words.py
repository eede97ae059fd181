"""Vectorized tokenization of text batches into flat arrays, so operators avoid per-word Python loops.

A word is a lowercased run of Unicode letters, marks and digits. Every other character is a separator.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ticketrail.llm.support.arrays import (
    run_offsets,
    run_indices,
    concat_ranges,
    splitmix64,
    sorted_unique,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_NON_ALPHANUMERIC_PATTERN = re.compile(r"[\W_]")


def _casefold_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


_CASEFOLDED_ASCII = np.array(
    [_casefold_code_point(code_point) for code_point in range(128)], np.uint32
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. `letters` holds all words' code points, with a 0 before, between and after words.

    `gaps` holds the positions of those separators, so word `i` lies between `gaps[i]` and `gaps[i + 1]`. Text `t` spans
    the words from `offsets[t]` up to `offsets[t + 1]`. Results for a text are independent of the rest of the batch.
    """

    letters: np.ndarray
    gaps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Split the texts into words."""
        code_points = np.frombuffer(
            "\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        non_ascii = sorted_unique(code_points[code_points > 127])
        casefold_table = np.zeros(max(128, int(code_points.max()) + 1), np.uint32)
        casefold_table[:128] = _CASEFOLDED_ASCII
        casefold_table[non_ascii] = [
            _casefold_code_point(code_point) for code_point in non_ascii.tolist()
        ]
        casefolded = casefold_table.take(code_points)

        in_word = casefolded != 0
        letters = casefolded[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
        word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        text_starts = run_offsets(np.array([len(text) + 1 for text in texts]))
        return cls(
            letters,
            np.flatnonzero(letters == 0),
            np.searchsorted(word_starts, text_starts),
        )

    def __len__(self) -> int:
        return len(self.gaps) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of code points in each word."""
        return np.diff(self.gaps) - 1

    def take(self, indices: np.ndarray) -> "Words":
        """Return the words at the given indices as a single text."""
        sizes = self.lengths[indices] + 1
        letters = np.append(
            self.letters[concat_ranges(self.gaps[indices], sizes)], np.uint32(0)
        )
        return Words(letters, run_offsets(sizes), np.array([0, len(indices)]))

    def spell(self, start: int, stop: int) -> str:
        """Decode the words in `[start, stop)` into a space-separated string."""
        return (
            self.letters[self.gaps[start] + 1 : self.gaps[stop]]
            .tobytes()
            .decode("utf-32-le")
            .replace("\0", " ")
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word, divided by its starting power to be position-independent."""
        size, starts = len(self.letters), self.gaps[:-1]
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        inverse_powers = powers[size - 1 - starts] * np.uint64(
            pow(_HASH_BASE, -size, 2**64)
        )
        return splitmix64(
            np.add.reduceat(powers * self.letters, starts) * inverse_powers
        )

    def character_grams(self, sizes: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hashes of the character n-grams of each size. A word includes its two separators."""
        word_indices = run_indices(np.diff(self.gaps))
        is_letter = self.letters != 0
        hashes = np.zeros(len(self.letters), np.uint64)
        within_word = np.ones(len(self.letters), bool)
        for size in range(1, sizes.stop):
            last_letters = self.letters[size - 1 :]
            hashes = (hashes[: len(last_letters)] + (last_letters + 1)) * np.uint64(
                _HASH_BASE
            )
            within_word = within_word[: len(last_letters)]
            if size > 2:
                within_word = within_word & is_letter[size - 2 : -1]
            if size in sizes:
                starts = np.flatnonzero(is_letter if size == 1 else within_word)
                yield word_indices.take(starts), hashes.take(starts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles in text order, and the shingle count per text.

        A text with fewer than `size` words has one shingle of all its words, and a text without words has none.
        """
        counts = self.counts
        padded_starts = run_offsets(counts + size)
        padded = np.zeros(padded_starts[-1], np.uint64)
        padded[concat_ranges(padded_starts[:-1], counts)] = self.hashes()
        shingle_counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
        return (
            shingle_hashes(padded, size)[
                concat_ranges(padded_starts[:-1], shingle_counts)
            ],
            shingle_counts,
        )


def find_word_boundary(text: str, position: int) -> int:
    """Return the index of the first separator at or after `position`, or the text length if there is none."""
    boundaries = (
        match.start()
        for match in _NON_ALPHANUMERIC_PATTERN.finditer(text, position)
        if not _casefold_code_point(ord(match[0]))
    )
    return next(boundaries, len(text))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of `size` consecutive hashes into one hash."""
    combined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for position in range(size):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[position : position + len(combined)]
    return splitmix64(combined)
