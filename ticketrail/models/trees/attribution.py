"""Decompose tree ensemble predictions into per-feature contributions, in seconds.

Each split on a decision path changes the predicted value, and that change is attributed to the split feature. Unlike
feature importances, contributions are signed and specific to a row. They explain the model and are not causal: of two
correlated features, the one the trees split on first gets most of the attribution.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.models.blocks import BLOCK_ROWS, Blocks, keyed_schema
from ticketrail.models.task import SparseRows
from ticketrail.models.trees.models import TreeModels, with_chain_key
from ticketrail.models.trees.nodes import Trees
from ticketrail.models.trees.routes import TreeRoutes

_ATTRIBUTION_SCHEMA = "base_seconds double, contributions map<string, double>"

# Sized so the running sums stay in the CPU cache while contributions are accumulated tree by tree.
_SUMS_PER_CHUNK = 1 << 15


def attribute_predictions(
    models: TreeModels,
    df: DataFrame,
    row_id: str,
    passthrough_cols: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's keys, ID and `passthrough_cols`, with `base_seconds` and `contributions` by feature name.

    The base value and contributions sum to the prediction. Zero contributions are omitted, and rows whose key has no
    model are dropped. `df` is read twice, so it should be materialized.
    """
    if len(models.leaf_sizes) != 1:
        raise ValueError(
            "Contributions need one model per key, not one for each of several leaf sizes."
        )
    keys, depth = models.keys, models.ensemble.depth
    output_cols = [*keys, row_id, *passthrough_cols]

    def attribute_block(block: pa.Table, nodes: pa.Table) -> pa.Table:
        names = pa.array(sorted({"", *nodes["input"].drop_null().unique().to_pylist()}))
        trees = Trees.of(nodes, names)
        map_type = pa.map_(pa.string(), pa.float64())
        chunks = (
            _iter_contributions(
                trees, depth, names, SparseRows.of(block["_inputs"], names)
            )
            if len(block)
            else []
        )
        base_values = pa.array(np.full(len(block), trees.values[trees.roots].sum()))
        with_base = block.select(output_cols).append_column("base_seconds", base_values)
        return with_base.append_column(
            "contributions", pa.chunked_array(list(chunks), map_type)
        ).combine_chunks()

    cast_keys = [F.col(key).cast(models.nodes.schema[key].dataType) for key in keys]
    features_df = with_chain_key(df, keys).select(
        *cast_keys, row_id, *passthrough_cols, models.inputs.sparse().alias("_inputs")
    )
    blocks = Blocks.of(
        features_df.join(models.known, keys, "left_semi"), keys, row_id, block_rows
    )
    cogrouped = blocks.beside(models.nodes.drop("gain", "n_rows"))
    return cogrouped.applyInArrow(
        attribute_block, keyed_schema(features_df, output_cols, _ATTRIBUTION_SCHEMA)
    )


def _iter_contributions(
    trees: Trees, depth: int, names: pa.Array, rows: SparseRows
) -> Iterator[pa.Array]:
    """Yield per-row maps of feature name to contribution in seconds, in chunks of bounded size."""
    routes, (split_features, deltas) = TreeRoutes(trees, depth), _decision_paths(
        trees, depth
    )
    chunk_size = min(
        routes.rows_at_a_time(len(names)), 1 + _SUMS_PER_CHUNK // len(names)
    )
    for start in range(0, len(rows.values), chunk_size):
        values = rows.dense(slice(start, start + chunk_size))
        contributions = np.zeros(values.shape)
        for leaves, route_ids in routes.follow(values):
            flat_indices = split_features.take(leaves, axis=1) + np.arange(
                0, len(leaves) * len(names), len(names)
            )
            route_sums = np.bincount(
                flat_indices.ravel(),
                deltas.take(leaves, axis=1).ravel(),
                len(leaves) * len(names),
            )
            contributions += route_sums.reshape(len(leaves), -1).take(route_ids, axis=0)
        nonzero = np.flatnonzero(contributions)
        offsets = np.searchsorted(
            nonzero, np.arange(len(values) + 1) * len(names)
        ).astype(np.int32)
        yield pa.MapArray.from_arrays(
            offsets, names.take(nonzero % len(names)), contributions.take(nonzero)
        )


def _decision_paths(trees: Trees, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the split features and value deltas along each node's decision path, with one column per node."""
    node_ids = np.arange(len(trees.left))
    parents = node_ids.copy()
    internal_nodes = np.flatnonzero(trees.left != node_ids)
    parents[trees.left[internal_nodes]] = parents[trees.left[internal_nodes] + 1] = (
        internal_nodes
    )
    split_features = np.empty((depth, len(node_ids)), np.intp)
    deltas = np.empty((depth, len(node_ids)))
    for step in range(depth):
        parent_ids = parents[node_ids]
        split_features[step], deltas[step], node_ids = (
            trees.inputs[parent_ids],
            trees.values[node_ids] - trees.values[parent_ids],
            parent_ids,
        )
    return split_features, deltas
