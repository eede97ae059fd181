"""Tests that optimizer steps in cache-sized chunks and presorted vocabulary lookups match their naive equivalents."""

import numpy as np
import pytest

from ticketrail.llm.support import adam
from ticketrail.llm.support.adam import Adam, SparseGradient
from ticketrail.llm.support.arrays import SortedLookup


def test_adam_step_is_independent_of_chunk_size(
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    def run_step(chunk_size: int) -> dict[str, np.ndarray]:
        monkeypatch.setattr(adam, "_VALUES_AT_A_TIME", chunk_size)
        rng = np.random.default_rng(0)
        row_indices = np.array([7, 0, 3, 8, 4])
        weights = {name: np.ones((9, 4), np.float32) for name in ("dense", "sparse")}
        dense_gradient = np.zeros((9, 4), np.float32)
        dense_gradient[row_indices] = rng.normal(size=(5, 4))
        Adam(weights).step(
            {
                "dense": dense_gradient,
                "sparse": SparseGradient(row_indices, dense_gradient[row_indices]),
            },
            0.1,
        )
        return weights

    unchunked_weights = run_step(1000)
    np.testing.assert_equal(run_step(4), unchunked_weights)
    np.testing.assert_array_equal(
        unchunked_weights["sparse"], unchunked_weights["dense"]
    )


@pytest.mark.parametrize(
    ("known", "positions"), [([30, -5, 10], [2, -1, 1, -1, 0, 2]), ([], [-1] * 6)]
)
def test_sorted_lookup_finds_only_known_values(
    known: list[int], positions: list[int]
) -> None:
    assert (
        SortedLookup(np.array(known, np.int64))
        .positions(np.array([10, 99, -5, -6, 30, 10]))
        .tolist()
        == positions
    )
