"""Test that bitset tree routing reaches the same leaves as row-wise traversal."""

import numpy as np
import pyarrow as pa
import pytest

from ticketrail.models.trees.nodes import Trees
from ticketrail.models.trees.routes import TreeRoutes

FEATURE_NAMES = pa.array(["", "cooks", "guests", "items"])


def build_unbalanced_trees(n_trees: int, depth: int) -> Trees:
    rng, nodes = np.random.default_rng(depth), []
    for tree in range(n_trees):
        node_ids = [1]
        for node_id in node_ids:
            split = {"input": None, "threshold": None}
            if node_id < 2 ** depth and rng.random() < 0.85:
                split = {
                    "input": FEATURE_NAMES[rng.integers(1, 4)].as_py(),
                    "threshold": float(rng.integers(-3, 4)),
                }
                node_ids += [2 * node_id, 2 * node_id + 1]
            nodes.append(
                {
                    "min_leaf": 1,
                    "tree": tree,
                    "node": node_id,
                    "value": rng.normal(),
                    **split,
                }
            )
    return Trees.of(pa.Table.from_pylist(nodes), FEATURE_NAMES)


@pytest.mark.parametrize("depth", [1, 3, 6, 9])
@pytest.mark.parametrize("n_rows", [1, 64, 131])
def test_bitset_routing_matches_row_wise_traversal(depth: int, n_rows: int) -> None:
    trees = build_unbalanced_trees(40, depth)
    row_indices = np.arange(n_rows)
    values = np.random.default_rng(0).choice(
        [*range(-4, 5), np.nan, np.inf], (n_rows, len(FEATURE_NAMES))
    )
    expected_leaves = trees.descend(
        trees.roots[:, None],
        lambda feature_indices: values[row_indices, feature_indices],
        depth,
    )
    np.testing.assert_array_equal(
        [
            leaves[leaf_indices]
            for leaves, leaf_indices in TreeRoutes(trees, depth).follow(values)
        ],
        expected_leaves,
    )
