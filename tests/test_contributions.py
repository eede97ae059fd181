"""Feature contributions aggregated per leaf match a node-by-node tree traversal."""

import numpy as np
import pytest

from tests.test_routes import FEATURE_NAMES, build_unbalanced_trees
from ticketrail.models.task import SparseRows
from ticketrail.models.trees.attribution import _iter_contributions


@pytest.mark.parametrize("depth", [2, 7])
def test_batched_contributions_match_tree_traversal(depth: int) -> None:
    trees = build_unbalanced_trees(200, depth)
    values = (
        np.random.default_rng(0)
        .integers(-4, 5, (300, len(FEATURE_NAMES)))
        .astype(float)
    )
    sparse_rows = SparseRows(
        np.tile(np.arange(len(FEATURE_NAMES)), (len(values), 1)),
        values,
        len(FEATURE_NAMES),
    )
    (actual,) = _iter_contributions(trees, depth, FEATURE_NAMES, sparse_rows)
    for row, contributions in zip(values[::20], actual.to_pylist()[::20]):
        expected = {}
        for node in trees.roots:
            while trees.left[node] != node:
                feature = FEATURE_NAMES[trees.inputs[node]].as_py()
                child = trees.left[node] + (
                    row[trees.inputs[node]] > trees.thresholds[node]
                )
                expected[feature], node = (
                    expected.get(feature, 0) + trees.values[child] - trees.values[node],
                    child,
                )
        assert dict(contributions) == pytest.approx(expected, abs=1e-10)
