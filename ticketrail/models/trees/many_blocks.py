"""Grow trees for keys whose rows span multiple blocks, with one Spark aggregation per tree level.

Each block emits its histograms as rows keyed by model, node and bin. Spark sums them and selects each node's best
split, for all stores, folds and leaf sizes at once. The blocks stay cached on the executors, and only the growing trees
are sent to them. Sums are exact, so the trees are identical to those a single task would grow from the same rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ticketrail.models.blocks import (
    Blocks,
    deserialize,
    keyed_schema,
    serialize,
    build_result_table,
)
from ticketrail.models.trees.binning import BINNED_ROWS_SCHEMA, TrainingSets
from ticketrail.models.trees.ensembles import Ensemble
from ticketrail.models.trees.histograms import BinnedBlock
from ticketrail.models.trees.nodes import NODE_COLUMNS, NODE_KEY, NODE_SCHEMA, Trees
from ticketrail.operators.grouping import aggregate_by_key, union_by_name
from ticketrail.sources.folders import Folder
from ticketrail.sources.scratch import materialize, workspace

# Materialize residuals at this interval, since each pass must reapply all trees grown since they were last written.
_TREES_PER_REFRESH = 4

# A row with a null `input` holds the totals for the whole node.
_HISTOGRAM_SCHEMA = "min_leaf long, tree long, node long, input string, threshold double, n double, total double"


def grow_by_level(
    rows: DataFrame,
    sets: TrainingSets,
    ensemble: Ensemble,
    leaf_sizes: Sequence[int],
    trees: range,
    block_rows: int,
    folder: Folder,
) -> DataFrame:
    """Grow `trees` and return the union of their nodes and the binned rows with updated residuals.

    The nodes and any updated rows are materialized in `folder`.
    """
    keys = sets.keys
    node_dfs = []
    previous_folder = None
    refresh_interval = _TREES_PER_REFRESH if ensemble.corrects_residuals else len(trees)

    def update_residuals(content: pa.Table, nodes: pa.Table) -> pa.Table:
        return _load_block(content, nodes, ensemble).as_table(keys)

    for start in range(0, len(trees), refresh_interval):
        with _cached_blocks(rows, sets, block_rows) as blocks:
            node_dfs.append(
                _grow_trees(
                    blocks,
                    ensemble,
                    leaf_sizes,
                    trees[start : start + refresh_interval],
                    folder,
                )
            )
            if ensemble.corrects_residuals:
                residuals_folder = folder.create_child("residuals")
                updated_df = blocks.beside(node_dfs[-1]).applyInArrow(
                    update_residuals, keyed_schema(rows, keys, BINNED_ROWS_SCHEMA)
                )
                rows = materialize(updated_df, "rows", residuals_folder, compact=True)
                if previous_folder:
                    previous_folder.discard()
                previous_folder = residuals_folder
    return union_by_name([*node_dfs, rows])


@contextmanager
def _cached_blocks(
    rows: DataFrame, sets: TrainingSets, block_rows: int
) -> Iterator[Blocks]:
    """Cache one row per block with its Arrow-serialized rows and bins. Lost blocks are recomputed from stored rows."""
    blocks = Blocks.sized(rows, sets.sizes, sets.keys, "ticket", block_rows)
    block_keys = [*sets.keys, "block"]

    def serialize_block(table: pa.Table, bins: pa.Table) -> pa.Table:
        return build_result_table(
            bins, block_keys, rows=[serialize(table)], bins=[serialize(bins)]
        )

    serialized_df = blocks.beside(sets.bins).applyInArrow(
        serialize_block,
        keyed_schema(blocks.rows, block_keys, "rows binary, bins binary"),
    )
    cached_df = (
        serialized_df.repartition(blocks.tasks, *block_keys)
        .sortWithinPartitions(*block_keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield replace(blocks, rows=cached_df)
    finally:
        cached_df.unpersist()


def _grow_trees(
    blocks: Blocks,
    ensemble: Ensemble,
    leaf_sizes: Sequence[int],
    trees: range,
    folder: Folder,
) -> DataFrame:
    spark = blocks.rows.sparkSession
    keys = blocks.keys
    nodes = spark.createDataFrame(
        [], keyed_schema(blocks.rows, keys, NODE_SCHEMA)
    ).limit(0)
    with workspace(spark) as scratch:
        for start in range(0, len(trees), ensemble.grown_together):
            batch = trees[start : start + ensemble.grown_together]
            for level in range(ensemble.depth):
                compute_histograms = partial(
                    _compute_level_histograms, keys, ensemble, leaf_sizes, batch, level
                )
                histograms_df = blocks.beside(nodes).applyInArrow(
                    compute_histograms, keyed_schema(nodes, keys, _HISTOGRAM_SCHEMA)
                )
                finalized_df = nodes.filter(
                    f"tree < {batch.start} OR node < {2**level}"
                )
                nodes = materialize(
                    finalized_df.union(
                        split_nodes(histograms_df, keys, ensemble.weight)
                    ),
                    "nodes",
                    scratch,
                )
        return materialize(nodes, "nodes", folder)


def split_nodes(
    histograms_df: DataFrame, keys: Sequence[str], weight: float
) -> DataFrame:
    """Return each node with its best split and two child leaves, or as a leaf if no split reduces the squared error.

    Ties are broken by feature name, then by lowest threshold. Missing feature values are treated as zero.
    """
    node_keys = [*keys, *NODE_KEY]
    node_partition = f"PARTITION BY {', '.join(node_keys)}"
    bins_df = aggregate_by_key(
        histograms_df,
        [*node_keys, "input", "threshold"],
        n="sum(n)",
        total="sum(total)",
    )
    total_exprs = [
        f"sum(if(input IS NULL, {name}, 0)) OVER ({node_partition}) AS all_{name}"
        for name in ("n", "total")
    ]
    left_exprs = [
        f"sum({name}) OVER ({node_partition}, input ORDER BY threshold)"
        f" + if(threshold >= 0, all_{name} - sum({name}) OVER ({node_partition}, input), 0) AS left_{name}"
        for name in ("n", "total")
    ]
    left_deviation = "(left_total - left_n * try_divide(all_total, all_n))"
    score_expr = f"if(least(left_n, all_n - left_n) >= min_leaf, {left_deviation} * {left_deviation} / (left_n * (all_n - left_n)), 0)"
    candidates_df = (
        bins_df.selectExpr("*", *total_exprs)
        .selectExpr("*", *left_exprs)
        .selectExpr("*", f"{score_expr} AS score")
    )
    split_expr = "struct(input, threshold, score * all_n AS gain, left_n, left_total)"
    best_split_expr = f"min_by({split_expr}, struct(-score, input, threshold)) FILTER (WHERE score > 0)"
    best_splits_df = aggregate_by_key(
        candidates_df, [*node_keys, "all_n", "all_total"], best=best_split_expr
    )
    parent_and_children_expr = """stack(3,
        node, best.input, best.threshold, best.gain, all_n, all_total,
        2 * node, NULL, NULL, NULL, best.left_n, best.left_total,
        2 * node + 1, NULL, NULL, NULL, all_n - best.left_n, all_total - best.left_total
    ) AS (node, input, threshold, gain, n, total)"""
    node_stats_df = best_splits_df.selectExpr(
        *keys, "min_leaf", "tree", parent_and_children_expr
    ).filter("n IS NOT NULL")
    nodes_df = node_stats_df.selectExpr(
        "*", "bigint(n) AS n_rows", f"total / greatest(n, 1) * {weight!r}D AS value"
    )
    return nodes_df.select(*keys, *NODE_COLUMNS)


def _load_block(
    content: pa.Table, completed_nodes: pa.Table, ensemble: Ensemble
) -> BinnedBlock:
    """Deserialize a cached block and, for boosting, subtract the completed trees' predictions from its residuals."""
    block = BinnedBlock(
        *[deserialize(content[name][0].as_buffer()) for name in ("rows", "bins")]
    )
    if ensemble.corrects_residuals:
        trees = Trees.of(completed_nodes, block.bins.names)
        rows = np.arange(len(block.tickets))
        for residuals, roots in zip(
            block.residuals, np.split(trees.roots, len(block.residuals))
        ):
            for root in roots:
                leaves = trees.descend(
                    np.full(len(rows), root),
                    partial(block.value_of, rows),
                    ensemble.depth,
                )
                residuals -= trees.values[leaves]
    return block


def _compute_level_histograms(
    keys: Sequence[str],
    ensemble: Ensemble,
    leaf_sizes: Sequence[int],
    batch: range,
    level: int,
    content: pa.Table,
    nodes: pa.Table,
) -> pa.Table:
    """Compute one block's histograms, in `_HISTOGRAM_SCHEMA`, for the nodes at one level of a batch of trees."""
    block = _load_block(content, nodes.filter(pc.field("tree") < batch.start), ensemble)
    entries = block.enter(ensemble, batch)
    slots = np.arange(len(leaf_sizes) * len(batch))
    node_ids = np.ones_like(slots)
    if level:
        partial_trees = Trees.of(
            nodes.filter(pc.field("tree") >= batch.start), block.bins.names
        )
        reached_nodes = partial_trees.descend(
            partial_trees.roots[entries.places],
            partial(block.value_of, entries.rows),
            level,
        )
        is_frontier = partial_trees.numbers >= 2**level
        slots = (np.cumsum(partial_trees.numbers == 1) - 1)[is_frontier]
        node_ids = partial_trees.numbers[is_frontier]
        entries = entries._replace(
            places=(np.cumsum(is_frontier) - 1)[reached_nodes]
        ).take(is_frontier[reached_nodes])

    stats = np.column_stack(
        [block.histograms(entries, len(slots)), entries.totals(len(slots))]
    )
    output_mask = stats.real > 0
    output_mask[:, block.zero_bins] = np.logical_or.reduceat(
        output_mask[:, :-1], block.first_bins, axis=1
    )
    output_mask[:, -1] = True
    node_indices, bin_indices = np.nonzero(output_mask)
    nullable_bin_indices = pa.array(bin_indices, mask=bin_indices == len(block.bins))
    return build_result_table(
        content,
        keys,
        min_leaf=np.repeat(leaf_sizes, len(batch))[slots[node_indices]],
        tree=np.tile(batch, len(leaf_sizes))[slots[node_indices]],
        node=node_ids[node_indices],
        input=block.bins.names.take(block.bins.inputs).take(nullable_bin_indices),
        threshold=pa.array(block.bins.thresholds).take(nullable_bin_indices),
        n=stats.real[output_mask],
        total=stats.imag[output_mask],
    )
