"""Tabular tree representation with one row per node, and vectorized traversal of it.

The root is node 1, and node k has children 2k (left) and 2k + 1 (right). A split sends a row right if its `input` is
above `threshold`, and `gain` is the split's reduction in squared error. These three columns are null for leaves.
`value` is the node's contribution to the prediction for rows that end there. Tree 0 of each model is a single leaf
holding the target mean.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_SCHEMA = "min_leaf long, tree long, node long, input string, threshold double, gain double, n_rows long, value double"
NODE_COLUMNS = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
NODE_KEY = NODE_COLUMNS[:3]


@dataclass(frozen=True)
class Trees:
    """The nodes of one key's trees as arrays, sorted by `NODE_KEY`. A leaf's `left` index points to itself."""

    numbers: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, feature_names: pa.Array) -> "Trees":
        """Build the arrays from a node table, resolving child links and encoding features by `feature_names` index."""
        sorted_nodes = nodes.sort_by([(name, "ascending") for name in NODE_KEY])
        node_ids = sorted_nodes["node"].to_numpy()
        is_split = sorted_nodes["input"].is_valid().to_numpy()
        global_ids = (np.cumsum(node_ids == 1) << 32) + node_ids
        return cls(
            node_ids,
            pc.index_in(sorted_nodes["input"], feature_names)
            .fill_null(0)
            .to_numpy()
            .astype(np.intp),
            sorted_nodes["threshold"].fill_null(np.inf).to_numpy(),
            sorted_nodes["value"].to_numpy(),
            np.searchsorted(global_ids, global_ids + node_ids * is_split),
        )

    @property
    def roots(self) -> np.ndarray:
        """The index of each tree's root node."""
        return np.flatnonzero(self.numbers == 1)

    def descend(
        self,
        node_indices: np.ndarray,
        get_values: Callable[[np.ndarray], np.ndarray],
        levels: int,
    ) -> np.ndarray:
        """Traverse up to `levels` levels down from `node_indices` and return the indices of the nodes reached.

        `get_values` takes one feature index per row and returns each row's value of that feature.
        """
        for _ in range(levels):
            node_indices = self.left.take(node_indices) + (
                get_values(self.inputs.take(node_indices))
                > self.thresholds.take(node_indices)
            )
        return node_indices
