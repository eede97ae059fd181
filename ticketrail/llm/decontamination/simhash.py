"""SimHash fingerprints of sliding windows, and an exact search for fingerprints within a Hamming radius."""

from collections.abc import Iterator

import numpy as np

from ticketrail.llm.support.arrays import run_offsets, run_indices, slices_by_size

NUM_BLOCKS = 4
VALUES_PER_BLOCK = 1 << 16
MAX_CANDIDATES_PER_BATCH = 1 << 16
_QUERY_BATCH_SIZE = 1 << 15
_CACHED_WINDOWS = 4096


class RollingSimHash:
    """SimHash of any window of up to `max_size` features, computed with one subtraction of prefix sums.

    A fingerprint bit is set if the majority of the window's hashes have it set. The 64 per-bit counters are packed into
    a few 64-bit prefix sums. Counters can overflow into their neighbors, but the carries cancel on subtraction.
    """

    def __init__(self, hashes: np.ndarray, max_size: int) -> None:
        self._count_type = np.min_scalar_type(max_size)
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._count_type, copy=False)
        )
        packed = bits.view(np.uint64)
        self._sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._sums[1:])

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the fingerprint of the window of `size` features starting at each position."""
        start_sums = self._sums[:-size]
        end_sums = self._sums[size:]
        result = np.empty(len(start_sums), np.uint64)
        for start in range(0, len(result), _CACHED_WINDOWS):
            chunk = slice(start, start + _CACHED_WINDOWS)
            counts = (end_sums[chunk] - start_sums[chunk]).view(self._count_type)
            result[chunk] = np.packbits(counts > size // 2).view(np.uint64)
        return result


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    Fingerprints within `radius` of each other differ by at most `radius // 4` bits in at least one block. Each block's
    table indexes a fingerprint under every value within that distance, so one lookup per block has no false negatives.
    A radius below 3 needs only `radius + 1` tables, since at least one of those blocks must match exactly.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(VALUES_PER_BLOCK)) <= radius // NUM_BLOCKS
        ).astype(np.uint16)
        self._tables = []
        for block_values in (
            fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T[: radius + 1]
        ):
            neighbors = (block_values[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(neighbors, minlength=VALUES_PER_BLOCK)
            index_dtype = np.min_scalar_type(len(neighbors))
            postings = np.argsort(neighbors, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    run_offsets(bucket_sizes).astype(np.int32),
                    postings.astype(index_dtype),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and fingerprint indices for pairs within the radius. Pairs may repeat."""
        for block_values, (is_occupied, offsets, postings) in zip(
            queries.view(np.uint16).reshape(-1, NUM_BLOCKS).T, self._tables
        ):
            for batch_start in range(0, len(block_values), _QUERY_BATCH_SIZE):
                keys = block_values[
                    batch_start : batch_start + _QUERY_BATCH_SIZE
                ].astype(np.intp)
                hits = np.flatnonzero(is_occupied.take(keys))
                keys, hits = keys.take(hits), hits + batch_start
                bucket_ends = offsets.take(keys + 1)
                bucket_sizes = bucket_ends - offsets.take(keys)
                for chunk in slices_by_size(bucket_sizes, MAX_CANDIDATES_PER_BATCH):
                    run_ends = np.cumsum(bucket_sizes[chunk])
                    hit_idx = run_indices(bucket_sizes[chunk])
                    candidates = postings.take(
                        (bucket_ends[chunk] - run_ends).take(hit_idx)
                        + np.arange(len(hit_idx))
                    )
                    diff_bits = queries.take(hits[chunk]).take(
                        hit_idx
                    ) ^ self._fingerprints.take(candidates)
                    matches = np.flatnonzero(
                        np.bitwise_count(diff_bits) <= self._radius
                    )
                    if len(matches):
                        yield hits[chunk][hit_idx[matches]], candidates[matches]
