"""In-memory blocks of binned rows, and the histograms used for split finding.

Statistics (`tallies`) are packed into complex numbers so that one pass accumulates both parts: the real part is the row
count and the imaginary part is the residual sum. Several trees grow in parallel, one per leaf size and tree number,
each identified by a slot index.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketrail.models.blocks import matrix_to_list_array
from ticketrail.models.task import pad_runs
from ticketrail.models.trees.binning import Bins
from ticketrail.models.trees.ensembles import Ensemble

_CELLS_PER_CHUNK = 1 << 15

# Pre-aggregating by mix (a distinct combination of shared features) pays off from about this many rows per mix.
_MIN_ROWS_PER_MIX = 3

# Whole-block histograms aggregate features jointly as long as their bin combinations average this many rows.
_MIN_ROWS_PER_COMBINATION = 10

# Maximum number of features cached as dense columns, at one byte per row each.
_MOST_COLUMNS = 128


class Entries(NamedTuple):
    """Row-to-node assignments in the growing trees: row index (`rows`), node index (`places`) and statistics."""

    rows: np.ndarray
    places: np.ndarray
    tallies: np.ndarray

    def take(self, mask: np.ndarray) -> "Entries":
        """Return the entries selected by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Entries(*[column.take(indices) for column in self])

    def totals(self, n_nodes: int) -> np.ndarray:
        """Return the row count and residual sum of each node."""
        totals = np.zeros(n_nodes, complex)
        np.add.at(totals, self.places, self.tallies)
        return totals


class BinnedBlock:
    """Binned rows for one key.

    `cells` holds each row's bin indices, padded with the sentinel `len(bins)`. `residuals` has one row per leaf size.
    """

    def __init__(self, rows: pa.Table, bins: pa.Table) -> None:
        self._rows = rows
        self.bins = Bins.of(bins)
        self.tickets = rows["ticket"].to_numpy()
        row_lengths = pc.list_value_length(rows["cells"]).to_numpy()
        self.cells = pad_runs(
            pc.list_flatten(rows["cells"]).to_numpy(), row_lengths, len(self.bins)
        )
        self.is_dense = bool((row_lengths == len(self.bins.names)).all())
        residuals = pc.list_flatten(rows["residuals"]).to_numpy()
        self.residuals = residuals.reshape(len(rows), -1 if len(rows) else 1).T.copy()
        self._by_input = np.ascontiguousarray(
            self.cells.T, np.min_scalar_type(len(self.bins))
        )
        self._row_cells = self._by_input
        self._mix_cells = None
        self._mix_of = None
        self._columns: dict[int, np.ndarray] = {}

    def find_mixes(self, columns: Sequence[str]) -> None:
        """Find the distinct combinations (mixes) of all features except `columns`, and pre-aggregate by them if few.

        All orders in an hour share the same labor features, so most features then need not be accumulated per row.
        """
        is_row_feature = np.isin(self.bins.names.to_pylist(), list(columns))
        is_row_cell = np.append(is_row_feature[self.bins.inputs], False)[self.cells]
        n_rows = len(self.cells)
        if (
            not n_rows
            or is_row_cell.all()
            or (is_row_cell.sum(axis=1) != is_row_feature.sum()).any()
        ):
            return
        row_cells, shared_cells = (
            self._by_input.T[mask].reshape(n_rows, -1)
            for mask in (is_row_cell, ~is_row_cell)
        )
        as_bytes = shared_cells.view(
            f"V{shared_cells.shape[1] * shared_cells.itemsize}"
        ).ravel()
        _, first_indices, mix_ids = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        if len(first_indices) * _MIN_ROWS_PER_MIX <= len(shared_cells):
            self._row_cells, self._mix_cells, self._mix_of = (
                row_cells.T.copy(),
                shared_cells[first_indices].T.copy(),
                mix_ids,
            )

    def by_mix(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row bins, the per-mix bins and each row's mix index.

        The bin arrays have one column per row or mix. Without pre-aggregation, all rows share a single empty mix.
        """
        if self._mix_of is None:
            return (
                self._row_cells,
                np.empty((0, 1), np.intp),
                np.zeros(len(self.tickets), np.intp),
            )
        return self._row_cells, self._mix_cells, self._mix_of

    @cached_property
    def first_bins(self) -> np.ndarray:
        """The index of each feature's first bin."""
        return np.flatnonzero(np.diff(self.bins.inputs, prepend=-1))

    @cached_property
    def zero_bins(self) -> np.ndarray:
        """The index of each feature's zero bin, which also holds the rows missing that feature."""
        return self.bins.find(np.arange(len(self.bins.names)), 0.0)

    def as_table(self, keys: Sequence[str]) -> pa.Table:
        """Return the rows with their current residuals as an Arrow table."""
        return self._rows.select([*keys, "ticket", "cells"]).append_column(
            "residuals", matrix_to_list_array(self.residuals.T)
        )

    def rounded_residuals(self) -> np.ndarray:
        """Round the residuals to multiples of the quantization step, so that their sums are exact."""
        return np.rint(self.residuals / self.bins.quantum) * self.bins.quantum

    def enter(self, ensemble: Ensemble, trees: Sequence[int]) -> Entries:
        """Assign each tree's sampled rows to its root. Slots are ordered by leaf size, then by tree."""
        samples = [ensemble.sample(self.tickets, tree) for tree in trees] * len(
            self.residuals
        )
        rows = np.concatenate(samples)
        slots = np.repeat(np.arange(len(samples)), list(map(len, samples)))
        residuals = self.rounded_residuals()
        stats = np.ones(len(rows), complex)
        stats.imag = np.concatenate(
            [
                residuals[slot // len(trees)].take(sample)
                for slot, sample in enumerate(samples)
            ]
        )
        return Entries(rows, slots, stats)

    def whole_histograms(self, residuals: np.ndarray) -> np.ndarray:
        """Compute a whole-block histogram for each row of rounded `residuals`. Bin counts are computed only once."""
        return self._counts + 1j * np.array(
            [self._sums(weights) for weights in residuals]
        )

    @cached_property
    def _counts(self) -> np.ndarray:
        return self._sums(np.ones(len(self.tickets)))

    @cached_property
    def _combinations(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each bundle of jointly aggregated features, every row's combination ID and each combination's bins."""
        bundles = []
        for cells in sorted(
            self._row_cells, key=lambda cells: np.count_nonzero(np.bincount(cells))
        ):
            for i, (combination_ids, members) in enumerate(bundles):
                distinct, joint_ids = np.unique(
                    combination_ids * (len(self.bins) + 1) + cells, return_inverse=True
                )
                if len(distinct) * _MIN_ROWS_PER_COMBINATION <= len(cells):
                    bundles[i] = joint_ids, [*members, cells]
                    break
            else:
                bundles.append((np.unique(cells, return_inverse=True)[1], [cells]))
        combinations = [
            (ids, np.array(members).take(np.unique(ids, return_index=True)[1], axis=1))
            for ids, members in bundles
        ]
        return (
            combinations
            if self._mix_of is None
            else [*combinations, (self._mix_of, self._mix_cells)]
        )

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.bins) + 1)
        for combination_ids, cells in self._combinations:
            combination_sums = np.zeros((1, cells.shape[1]))
            np.add.at(combination_sums[0], combination_ids, weights)
            np.add.at(
                sums, cells.ravel(), combination_sums.repeat(len(cells), axis=0).ravel()
            )
        return sums[:-1]

    def histograms(self, entries: Entries, n_nodes: int) -> np.ndarray:
        """Compute the row count and residual sum per node and bin. A row only contributes to the features it has."""
        stats = np.zeros((n_nodes, len(self.bins) + 1), complex)
        _accumulate_histograms(stats, self._row_cells, entries)
        if self._mix_of is not None:
            pair_ids = self._mix_of.take(entries.rows) * n_nodes + entries.places
            pair_stats = entries._replace(places=pair_ids).totals(
                self._mix_cells.shape[1] * n_nodes
            )
            nonempty_pairs = np.flatnonzero(pair_stats.real > 0)
            _accumulate_histograms(
                stats,
                self._mix_cells,
                Entries(
                    *np.divmod(nonempty_pairs, n_nodes), pair_stats.take(nonempty_pairs)
                ),
            )
        return stats[:, :-1]

    def parted(self, rows: np.ndarray, split_bin: int) -> tuple[np.ndarray, np.ndarray]:
        """Split the rows on the feature of `split_bin` into those at or below that bin and those above it."""
        feature_index = self.bins.inputs.item(split_bin)
        is_above = self._column(feature_index).take(
            rows
        ) > split_bin - self.first_bins.item(feature_index)
        return rows.take((~is_above).nonzero()[0]), rows.take(is_above.nonzero()[0])

    def _column(self, feature_index: int) -> np.ndarray:
        """Return each row's bin for one feature, relative to that feature's first bin."""
        if feature_index not in self._columns:
            if len(self._columns) == _MOST_COLUMNS:
                del self._columns[next(iter(self._columns))]
            start, stop = np.searchsorted(
                self.bins.inputs, [feature_index, feature_index + 1]
            ).tolist()
            cell_indices = np.flatnonzero(
                (self._by_input >= start) & (self._by_input < stop)
            )
            column = np.full(
                len(self.tickets),
                self.zero_bins[feature_index] - start,
                np.min_scalar_type(stop - start),
            )
            column[cell_indices % len(column)] = (
                self._by_input.take(cell_indices) - start
            )
            self._columns[feature_index] = column
        return self._columns[feature_index]

    def value_of(self, rows: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return each row's binned value of the given feature, on the same side of every threshold as the raw value."""
        if self.is_dense:
            return self.bins.thresholds.take(
                self.cells.take(rows * self.cells.shape[1] + inputs)
            )
        row_cells = self.cells.take(rows, axis=0)
        positions = (
            row_cells >= self.first_bins[inputs, None].astype(row_cells.dtype)
        ).argmax(axis=1)
        cells = row_cells[np.arange(len(row_cells)), positions]
        has_feature = (cells < len(self.bins)) & (
            self.bins.inputs.take(cells, mode="clip") == inputs
        )
        return np.where(has_feature, self.bins.thresholds.take(cells, mode="clip"), 0.0)


def _accumulate_histograms(
    histograms: np.ndarray, cells: np.ndarray, entries: Entries
) -> None:
    """Add each entry in place to its node's row of `histograms`, at the bins listed in its column of `cells`."""
    offsets = entries.places * histograms.shape[1]
    chunk_size = 1 + _CELLS_PER_CHUNK // max(len(cells), 1)
    for start in range(0, len(offsets), chunk_size):
        chunk = slice(start, start + chunk_size)
        positions = cells.take(entries.rows[chunk], axis=1) + offsets[chunk]
        np.add.at(
            histograms.ravel(),
            positions.ravel(),
            entries.tallies[None, chunk].repeat(len(cells), axis=0).ravel(),
        )
