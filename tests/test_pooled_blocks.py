"""Test that blocks pooling stores with different stations use the same fast paths as single-store blocks.

Histograms are aggregated by feature combination, and rows are split by column.
"""

import numpy as np
import pyarrow as pa
import pytest

from ticketrail.models.blocks import matrix_to_list_array
from ticketrail.models.trees import histograms
from ticketrail.models.trees.ensembles import Boosting
from ticketrail.models.trees.histograms import BinnedBlock

ROWS, HOURS, BINS = 600, 10, 4
FEATURE_NAMES = ["guests", "items", "station:FRY", "station:GRILL", "station:WOK"]


def test_sparse_fast_paths_match_row_wise_histograms_and_splits(
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    monkeypatch.setattr(histograms, "_MOST_COLUMNS", 2)
    rng = np.random.default_rng(0)
    labor_bins = [
        [BINS * n + int(rng.integers(BINS)) for n in (2, 3, 4) if rng.random() < 0.6]
        for _ in range(HOURS)
    ]
    row_bins = [
        [*(rng.integers(BINS, size=2) + [0, BINS]).tolist(), *labor_bins[row % HOURS]]
        for row in range(ROWS)
    ]
    data = {
        "ticket": np.arange(ROWS),
        "cells": row_bins,
        "residuals": matrix_to_list_array(rng.normal(size=(ROWS, 2))),
    }
    bins = [
        {"input": name, "threshold": bin_index - 0.5, "quantum": 2.0**-30}
        for name in FEATURE_NAMES
        for bin_index in range(BINS)
    ]
    block = BinnedBlock(pa.table(data), pa.Table.from_pylist(bins))
    entries = block.enter(Boosting(1, 1), [1])
    expected_histograms = block.histograms(entries, 2)

    block.find_mixes(FEATURE_NAMES[:2])
    assert len(block._combinations) == 2
    np.testing.assert_array_equal(block.histograms(entries, 2), expected_histograms)
    np.testing.assert_array_equal(
        block.whole_histograms(block.rounded_residuals()), expected_histograms
    )
    for bin_index, (feature_index, threshold) in enumerate(
        zip(block.bins.inputs, block.bins.thresholds)
    ):
        is_above = (
            block.value_of(np.arange(ROWS), np.full(ROWS, feature_index)) > threshold
        )
        np.testing.assert_equal(
            block.parted(np.arange(ROWS), bin_index),
            (np.flatnonzero(~is_above), np.flatnonzero(is_above)),
        )
    assert len(block._columns) == 2
