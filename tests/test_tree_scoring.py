"""Test that scoring sums tree outputs in order, without row-wise traversal of each tree."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from ticketrail.models.trees.models import _traverse_trees
from ticketrail.models.trees.nodes import Trees


def test_scores_scenarios_per_leaf_size_and_round_without_row_wise_traversal() -> None:
    node_values = np.random.default_rng(0).normal(size=(2, 50, 4))
    item_counts = np.arange(5000) % 60
    nodes = [
        {
            "min_leaf": leaf_size,
            "tree": tree,
            "node": node,
            "value": node_values[leaf_size, tree, node],
        }
        | ({"input": "items", "threshold": float(tree)} if node == 1 else {})
        for leaf_size, tree, node in product(range(2), range(50), (1, 2, 3))
    ]
    baseline = pa.chunked_array([[{"names": ["cooks"], "values": [3.0]}]])
    source_indices = np.zeros(len(item_counts), int)
    with patch.object(Trees, "descend", side_effect=AssertionError):
        scores = _traverse_trees(
            pa.Table.from_pylist(nodes),
            (2, 50),
            1,
            [49, 0, 49],
            baseline,
            source_indices,
            {"items": item_counts},
        )
    cumulative_sums = np.where(
        item_counts[:, None, None] > np.arange(50),
        node_values[:, :, 3],
        node_values[:, :, 2],
    ).cumsum(axis=2)
    np.testing.assert_array_equal(
        scores, cumulative_sums[:, :, [49, 0, 49]].reshape(len(item_counts), -1)
    )
