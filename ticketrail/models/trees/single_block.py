"""Tree training for keys whose rows fit in a single block, so histograms can be built without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from ticketrail.models.blocks import keyed_schema, build_result_table
from ticketrail.models.trees.binning import BINNED_ROWS_SCHEMA, Bins, TrainingSets
from ticketrail.models.trees.ensembles import Ensemble
from ticketrail.models.trees.histograms import BinnedBlock, Entries
from ticketrail.models.trees.nodes import NODE_SCHEMA


def grow_in_tasks(
    rows: DataFrame,
    sets: TrainingSets,
    ensemble: Ensemble,
    leaf_sizes: Sequence[int],
    trees: range,
    tasks: int,
) -> DataFrame:
    """Grow `trees` in one Spark stage and return the union of their nodes and binned rows with updated residuals."""
    keys = sets.keys
    columns = sets.columns
    batch_size = ensemble.grown_together

    def fit_group(table: pa.Table, bins: pa.Table) -> pa.Table:
        block = BinnedBlock(table, bins)
        block.find_mixes(columns)
        batches = (
            trees[start : start + batch_size]
            for start in range(0, len(trees), batch_size)
        )
        levels = [
            level
            for batch in batches
            for level in _grow_trees(block, ensemble, leaf_sizes, batch)
        ]
        min_leaf, tree, node, split_bin, gain, totals, value = map(
            np.concatenate, zip(*levels)
        )
        nodes = build_node_table(
            table,
            keys,
            block.bins,
            min_leaf,
            tree,
            node,
            split_bin,
            gain,
            totals.real,
            value,
        )
        return pa.concat_tables(
            [nodes, block.as_table(keys)], promote_options="default"
        )

    return cogroup_by_task(rows, sets, tasks).applyInArrow(
        fit_group,
        keyed_schema(sets.sizes, keys, f"{NODE_SCHEMA}, {BINNED_ROWS_SCHEMA}"),
    )


def cogroup_by_task(
    rows: DataFrame, sets: TrainingSets, tasks: int
) -> PandasCogroupedOps:
    """Cogroup each key's rows with its bins, partitioned by the key's assigned `task`."""
    keys = sets.keys
    assigned_dfs = (
        df.join(assign_tasks_by_size(sets.sizes, keys, tasks), list(keys))
        for df in (rows, sets.bins)
    )
    left, right = (
        df.toDF(*df.columns).repartitionById(tasks, "task").groupBy("task", *keys)
        for df in assigned_dfs
    )
    return left.cogroup(right)


def build_node_table(
    table: pa.Table, keys: Sequence[str], bins: Bins, *columns: np.ndarray
) -> pa.Table:
    """Build a table of the keys and `NODE_SCHEMA` columns, deriving `input` and `threshold` from the split bin."""
    min_leaf, tree, node, split_bin, gain, n_rows, value = columns
    split_indices = pa.array(split_bin.astype(np.int64), mask=gain == 0)
    return build_result_table(
        table,
        keys,
        min_leaf=min_leaf.astype(np.int64),
        tree=tree.astype(np.int64),
        node=node.astype(np.int64),
        input=bins.names.take(bins.inputs).take(split_indices),
        threshold=pa.array(bins.thresholds).take(split_indices),
        gain=pa.array(gain, mask=gain == 0),
        n_rows=n_rows.astype(np.int64),
        value=value,
    )


def assign_tasks_by_size(
    sizes_df: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Assign each key a `task`, largest first. Spark launches tasks in order, so the longest fits start earliest.

    Keys are assigned in snake order to balance load: the largest key shares a task with the smallest of the next round.
    """
    position_sql = f"(row_number() OVER (ORDER BY n_rows DESC, {', '.join(keys)}) - 1) % {2 * tasks} AS turn"
    return sizes_df.selectExpr(*keys, position_sql).selectExpr(
        *keys, f"least(turn, {2 * tasks - 1} - turn) AS task"
    )


def _grow_trees(
    block: BinnedBlock, ensemble: Ensemble, leaf_sizes: Sequence[int], trees: range
) -> list[tuple[np.ndarray, ...]]:
    """Grow one tree per lane (a leaf size and tree ID pair), level by level, and update the block's residuals.

    `node_rows` holds the row indices of each node. Uses histogram subtraction: only the smaller child of a split is
    scanned, and its sibling's histogram is the parent's minus the smaller child's.
    """
    min_leaf_sizes = np.repeat(leaf_sizes, len(trees))
    tree_ids = np.tile(trees, len(leaf_sizes))
    lanes = np.arange(len(tree_ids))
    nodes = np.ones(len(tree_ids), np.int64)
    residuals = block.rounded_residuals()
    corrections = np.zeros(block.residuals.shape)
    if ensemble.samples_rows:
        entries = block.enter(ensemble, trees)
        node_rows = np.split(entries.rows, np.searchsorted(entries.places, lanes[1:]))
        totals = entries.totals(len(lanes))
        histograms = block.histograms(entries, len(lanes))
    else:
        node_rows = [np.arange(len(block.tickets))] * len(lanes)
        totals = len(block.tickets) + 1j * residuals.sum(axis=1)
        histograms = block.whole_histograms(residuals)
    levels = []
    cum_hists = _cumulative_histograms(block, histograms, totals)
    for level in range(ensemble.depth + 1):
        values = totals.imag / np.maximum(totals.real, 1) * ensemble.weight
        split_bins, gains = np.zeros(len(lanes), np.intp), np.zeros(len(lanes))
        if level < ensemble.depth:
            splittable = np.flatnonzero(totals.real >= 2 * min_leaf_sizes[lanes])
            split_bins[splittable], gains[splittable] = _find_best_splits(
                cum_hists[splittable],
                totals[splittable, None],
                min_leaf_sizes[lanes[splittable], None],
            )
        levels.append(
            (
                min_leaf_sizes[lanes],
                tree_ids[lanes],
                nodes,
                split_bins,
                gains,
                totals,
                values,
            )
        )
        for leaf in (
            np.flatnonzero(~(gains > 0)).tolist() if ensemble.corrects_residuals else ()
        ):
            corrections[lanes[leaf]][node_rows[leaf]] = values[leaf]
        parents = np.flatnonzero(gains > 0)
        if not len(parents):
            break

        split_bins, parent_totals, left_totals = (
            split_bins[parents],
            totals[parents],
            cum_hists[parents, split_bins[parents]],
        )
        right_is_smaller = 2 * left_totals.real > parent_totals.real
        smaller_totals = np.where(
            right_is_smaller, parent_totals - left_totals, left_totals
        )
        child_rows = [
            block.parted(node_rows[parent], split_bin)
            for parent, split_bin in zip(parents.tolist(), split_bins.tolist())
        ]
        node_rows = [
            pair[side]
            for pair, side in zip(
                child_rows * 2, np.append(right_is_smaller, ~right_is_smaller).tolist()
            )
        ]
        lanes = np.concatenate([lanes[parents]] * 2)
        totals = np.concatenate([smaller_totals, parent_totals - smaller_totals])
        nodes = np.concatenate(
            [
                2 * nodes[parents] + right_is_smaller,
                2 * nodes[parents] + ~right_is_smaller,
            ]
        )
        if level + 1 < ensemble.depth:
            node_indices = np.arange(len(parents)).repeat(
                smaller_totals.real.astype(np.intp)
            )
            smaller_entries = Entries(
                np.concatenate(node_rows[: len(parents)]),
                node_indices,
                np.ones(len(node_indices), complex),
            )
            smaller_entries.tallies.imag = residuals.take(
                (lanes // len(trees) * len(block.tickets))[node_indices]
                + smaller_entries.rows
            )
            smaller_cum_hists = _cumulative_histograms(
                block, block.histograms(smaller_entries, len(parents)), smaller_totals
            )
            cum_hists = np.concatenate(
                [smaller_cum_hists, cum_hists[parents] - smaller_cum_hists]
            )
    block.residuals -= corrections
    return levels


def _cumulative_histograms(
    block: BinnedBlock, histograms: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return, for each node and bin, the totals over that bin and all lower bins of the same feature."""
    if not block.is_dense:
        histograms[:, block.zero_bins] += totals[:, None] - np.add.reduceat(
            histograms, block.first_bins, axis=1
        )
    histograms[:, block.first_bins[1:]] -= totals[:, None]
    return histograms.cumsum(axis=1)


def _find_best_splits(
    cum_hists: np.ndarray, totals: np.ndarray, min_leaf_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's first highest-gain bin and its gain, which is 0 if no split meets the minimum leaf size."""
    left_counts = cum_hists.real.copy()
    n_rows = totals.real
    scores = cum_hists.imag - left_counts * (totals.imag / n_rows)
    scores *= scores
    count_products = left_counts * (n_rows - left_counts)
    np.putmask(
        count_products,
        count_products < min_leaf_sizes * (n_rows - min_leaf_sizes),
        np.inf,
    )
    scores /= count_products
    split_bins = scores.argmax(axis=1)
    return (
        split_bins,
        scores[np.arange(len(split_bins)), split_bins] * totals.real[:, 0],
    )
