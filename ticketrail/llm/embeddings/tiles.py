"""Compare two bounded blocks of vectors, pruning pairs on their leading principal components.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates most of it in the leading
dimensions. After any prefix of dimensions, the rest of the dot product is at most the product of the two suffix norms,
so a pair is pruned as soon as its partial sum plus that bound falls below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Vectors per side of each matrix multiplication, sized so that the result fits in the CPU cache.
PANEL_SIZE = 512

# The bound is first checked once the leading axes hold this multiple of `1 - threshold` of the total energy.
_PREFILTER_SIZE = 5


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(float)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def compute_principal_axes(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each axis's fraction of the total energy, in descending order, and the axes as columns.

    The vectors are not centered, because that would change their cosine similarities.
    """
    energies, axes = np.linalg.eigh(unit_vectors.T @ unit_vectors / len(unit_vectors))
    return energies[::-1].clip(0), axes[:, ::-1].copy()


@dataclass(frozen=True)
class Tile:
    """Unit vectors and their rotated form, split into `stages`: ranges of dimensions, each with its suffix norm."""

    units: np.ndarray
    stages: list[np.ndarray]
    threshold: float

    @classmethod
    def of(cls, vectors: np.ndarray, threshold: float) -> "Tile":
        """Build a tile by rotating the vectors onto their principal axes. Each stage doubles the dimensions covered."""
        unit_vectors = normalize_vectors(vectors)
        energies, axes = compute_principal_axes(unit_vectors)
        rotated = (unit_vectors @ axes).astype(np.float32)
        start = 0
        stop = 1 + int(
            np.searchsorted(np.cumsum(energies), _PREFILTER_SIZE * (1 - threshold))
        )
        stop, stages = max(stop, len(axes) // 8), []
        while start < len(axes):
            stages.append(
                np.column_stack(
                    [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
                )
            )
            start, stop = stop, 2 * stop
        return cls(unit_vectors, stages, threshold)

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in each panel that remain candidates after all pruning stages, ignoring self-pairs."""
        # Bounds are summed in single precision, so lower the threshold by the rounding error to avoid missing a link.
        cutoff = self.threshold - (self.units.shape[1] + 8) * float(
            np.finfo(np.float32).eps
        )
        partial_sums = (
            np.diag(np.full(len(left), -np.inf, np.float32))
            if left[0] == right[0]
            else None
        )
        for stage in self.stages:
            bound = stage[left] @ stage[right].T
            is_candidate = (
                bound if partial_sums is None else bound + partial_sums
            ) >= cutoff
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            left, right = left[row_mask], right[column_mask]
            if not len(left):
                break
            product = stage[left, :-1] @ stage[right, :-1].T
            partial_sums = (
                product
                if partial_sums is None
                else partial_sums[row_mask][:, column_mask] + product
            )
        return left, right

    def links(self, first_block_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs of all links between the first `first_block_size` vectors and the rest.

        If the tile has only one block, it is compared with itself. Links are yielded one panel at a time, each exactly
        once, after their cosine similarity is verified in double precision.
        """
        size = len(self.units)
        tolerance = (
            self.units.shape[1] * np.finfo(float).eps if self.threshold == 1 else 0
        )
        for left_start in range(0, first_block_size, PANEL_SIZE):
            panel = np.arange(
                left_start, min(left_start + PANEL_SIZE, first_block_size)
            )
            for right_start in range(
                left_start if first_block_size == size else first_block_size,
                size,
                PANEL_SIZE,
            ):
                left, right = self.survivors(
                    panel, np.arange(right_start, min(right_start + PANEL_SIZE, size))
                )
                cosines = self.units[left] @ self.units[right].T
                rows, columns = np.nonzero(
                    (cosines >= self.threshold - tolerance) & (left[:, None] < right)
                )
                if len(rows):
                    yield left[rows], right[columns]

    def summarize(
        self, first_block_size: int, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's link count, weighted by `copies`, and the lowest index in its connected component."""
        link_counts = np.zeros(len(copies), np.int64)
        roots = np.arange(len(copies))
        for left, right in self.links(first_block_size):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_components(roots, left, right)
        return link_counts, roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
