"""Weighted statistics, vectorized across groups. Runs on executors, using value counts pre-aggregated by Spark."""

import numpy as np


class SortedGroups:
    """Values with frequency weights, sorted by zero-based group index and then by ascending value."""

    def __init__(
        self, group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray
    ) -> None:
        self.group = group_ids
        self.values = values
        self.weights = weights
        self.sizes = np.bincount(group_ids, weights)
        self._through = np.cumsum(weights)
        self._before_group = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def from_labels(
        cls, labels: np.ndarray, values: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, "SortedGroups"]:
        """Group unsorted entries by label. Return the sorted unique labels and the groups in the same order."""
        unique_labels, group_ids = np.unique(labels, return_inverse=True)
        order = np.lexsort((values, group_ids))
        return unique_labels, cls(group_ids[order], values[order], weights[order])

    def mean(self) -> np.ndarray:
        """Return each group's weighted mean."""
        return self._average(self.values)

    def total(self) -> np.ndarray:
        """Return each group's weighted sum."""
        return np.bincount(self.group, self.weights * self.values)

    def sample_variance(self) -> np.ndarray:
        """Return each group's variance with Bessel's correction, or 0 for a single observation."""
        return self.deviation() ** 2 * self.sizes / np.maximum(self.sizes - 1, 1)

    def deviation(self) -> np.ndarray:
        """Return each group's population standard deviation."""
        return np.sqrt(self._average((self.values - self.mean()[self.group]) ** 2))

    def quantile(self, quantile: float) -> np.ndarray:
        """Return each group's linearly interpolated quantile. Undefined for a group whose weights are all 0."""
        position = quantile * (self.sizes - 1)
        lower = self._value_at(np.floor(position))
        upper = self._value_at(np.ceil(position))
        return lower + (position - np.floor(position)) * (upper - lower)

    def _average(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.group, self.weights * values) / np.maximum(
            self.sizes, 1
        )

    def _value_at(self, position: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(
            self._through,
            (self._before_group + position).astype(np.int64),
            side="right",
        )
        return self.values[np.minimum(indices, len(self.values) - 1)]
