"""Vectorized traversal of many trees using row bitmasks.

The thousands of trees in a model share a few hundred distinct split conditions (feature > threshold), each evaluated
once per row. The rows at a node are stored as a bitmask, so a split partitions 64 rows per operation.
"""

from collections.abc import Iterator

import numpy as np

from ticketrail.models.trees.nodes import Trees

# The number of bitmasks doubles at each level, so per-row traversal is cheaper beyond this depth.
_MAX_BITMASK_LEVELS = 6
_TREES_PER_CHUNK = 32
_MOST_ROWS, _MOST_VALUES = 4096, 1 << 22


class TreeRoutes:
    """Decision paths for trees of a given `depth`. A row's route has a bit set for each level where it goes right."""

    def __init__(self, trees: Trees, depth: int) -> None:
        self._trees = trees
        self._further_levels = max(depth - _MAX_BITMASK_LEVELS, 0)
        thresholds, ranks = np.unique(trees.thresholds, return_inverse=True)
        splits, node_to_split = np.unique(
            trees.inputs * len(thresholds) + ranks, return_inverse=True
        )
        self._inputs = splits // len(thresholds)
        self._thresholds = thresholds[splits % len(thresholds), None]
        self._levels, nodes = [], trees.roots[None]
        for _ in range(depth - self._further_levels):
            self._levels.append(node_to_split[nodes])
            left = trees.left[nodes]
            nodes = np.concatenate([left, left + (left != nodes)])
        self._ends = nodes.T.copy()

    def rows_at_a_time(self, num_features: int) -> int:
        """Return the batch size to use with `follow` for rows with `num_features` features."""
        return max(
            1, min(_MOST_ROWS, _MOST_VALUES // max(num_features, len(self._inputs)))
        )

    def follow(self, features: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each tree, the leaf node of each route and the route of each row in `features`."""
        is_above = np.zeros(
            (len(self._inputs), len(features) + -len(features) % 64), bool
        )
        is_above[:, : len(features)] = (
            features.T.copy()[self._inputs] > self._thresholds
        )
        split_masks = np.packbits(is_above, axis=1).view(np.uint64)
        row_ids = np.arange(len(features))
        for start in range(0, len(self._ends), _TREES_PER_CHUNK):
            chunk = slice(start, start + _TREES_PER_CHUNK)
            for end_nodes, routes in zip(
                self._ends[chunk], self._routes(split_masks, chunk)[:, : len(features)]
            ):
                if self._further_levels:
                    leaves = self._trees.descend(
                        end_nodes[routes],
                        lambda feature_ids: features[row_ids, feature_ids],
                        self._further_levels,
                    )
                    end_nodes, routes = np.unique(leaves, return_inverse=True)
                yield end_nodes, routes

    def _routes(self, split_masks: np.ndarray, trees: slice) -> np.ndarray:
        node_masks = np.empty(
            (2 ** len(self._levels), len(self._ends[trees]), split_masks.shape[1]),
            np.uint64,
        )
        node_masks[0] = ~np.uint64(0)
        routes = np.zeros((node_masks.shape[1], 64 * split_masks.shape[1]), np.uint8)
        for splits in self._levels:
            left = node_masks[: len(splits)]
            right = node_masks[len(splits) : 2 * len(splits)]
            np.bitwise_and(left, split_masks.take(splits[:, trees], axis=0), out=right)
            left ^= right
            routes += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), axis=1
            ) * np.uint8(len(splits))
        return routes
