"""Find similar texts by searching the LSH forest bottom-up and verifying candidates, without materializing pairs.

Texts that share trie nodes are grouped into bounded blocks, and two blocks that share a node form a tile. Every pair
belongs to exactly one tile, however many trees it collides in. Each tile returns link counts and a spanning forest, one
row per text, so a large cluster of near-duplicates is split into many small tasks with little output.

Counting every link requires all tiles of such a cluster, which is quadratic in its number of blocks. Finding connected
components requires far fewer: a ring of tiles connects the cluster's core first, so tiles within a core can be skipped.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.similarity.forest import (
    BANDS,
    MAX_DEPTH,
    LshForest,
    max_common_prefix_lengths,
    prefix_shift_bits,
)
from ticketrail.llm.support.components import connected_components
from ticketrail.llm.support.frames import materialize_lookup_table
from ticketrail.sources.folders import Folder
from ticketrail.sources.scratch import materialize

_LINKS_SCHEMA = (
    "node long, root long, linked_docs long, linked_texts long, bands array<long>"
)

# Minimum number of blocks in a family for the tiles saved by a ring pass to outweigh its extra steps.
RING_BLOCKS = 8
_NO_CORE = -1


def find_similarity_links(
    texts: DataFrame,
    contents: DataFrame,
    forest: LshForest,
    folder: Folder,
    every_link: bool,
) -> DataFrame:
    """Return each `node`'s link counts per tile (`linked_docs`, `linked_texts`) and a `root` it is connected to.

    `texts` has `node`, `text_key`, `copies`, `size` and `labels` for each distinct text, and `contents` has `text_key`
    and `text`. The search starts at the leaves. The similarities of the links found so far are used to estimate how
    many were missed, and hence how far to shorten the prefixes. Each pass verifies only new candidate pairs.

    If `every_link` is false, the rows connect the same texts but the counts are not meaningful.
    """
    trie = materialize(
        _drop_singleton_branches(texts, forest.safe_depth), "trie", folder
    )
    candidate_nodes = texts.join(trie.select("node").distinct(), "node")
    candidate_keys = materialize_lookup_table(
        candidate_nodes.select("text_key", "node"), "suspects"
    )
    candidate_texts = contents.join(candidate_keys, "text_key").select(
        "node", F.make_valid_utf8("text").alias("text")
    )
    candidate_texts = candidate_texts.dropDuplicates(["node"]).join(
        texts.select("node", "copies", "labels"), "node"
    )
    candidates = materialize(candidate_texts, "candidates", folder)

    def verify_tiles(tiles: DataFrame, depths: range) -> DataFrame:
        return materialize(
            _verify(tiles.join(candidates, "node"), depths, forest), "links", folder
        )

    link_dfs = []
    searched_depth, depth = MAX_DEPTH + 1, MAX_DEPTH
    while depth < searched_depth:
        depths = range(depth, searched_depth)
        collisions = _candidate_branches(trie, depths)
        members = _assign_families(collisions, forest, folder)
        families = _split_families_into_blocks(
            members.withColumn("core", F.lit(_NO_CORE)), folder
        )
        large_families = families.filter(F.col("own.splits") >= RING_BLOCKS)
        if not every_link and not large_families.isEmpty():
            link_dfs.append(verify_tiles(_ring_tiles(large_families), depths))
            cores = _with_core_components(
                members,
                components_from_links(reduce(DataFrame.union, link_dfs)),
                folder,
            )
            families = _split_families_into_blocks(cores, folder)
        link_dfs.append(verify_tiles(_candidate_tiles(collisions, families), depths))
        searched_depth = depth
        depth = _choose_next_depth(reduce(DataFrame.union, link_dfs), depth, forest)
    return reduce(DataFrame.union, link_dfs).drop("bands")


def components_from_links(links: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` in the output of `find_similarity_links`."""
    return connected_components(
        links.select(F.col("node").alias("source"), F.col("root").alias("target"))
    )


def _choose_next_depth(links: DataFrame, depth: int, forest: LshForest) -> int:
    """Return the longest prefix length that meets the recall target over all links and over each text's weakest link.

    One large cluster of near-duplicates can account for nearly all links, so link counts alone would mask missed pairs.
    """
    if depth == forest.safe_depth:
        return depth
    band_counts = links.select(
        "node", F.posexplode("bands").alias("band", "links")
    ).filter(F.col("links") > 0)
    min_bands = band_counts.groupBy("node").agg(
        F.min("band").alias("band"), F.lit(1).alias("texts")
    )
    totals = (
        band_counts.unionByName(min_bands, allowMissingColumns=True)
        .groupBy("band")
        .sum("links", "texts")
        .fillna(0)
    )
    histograms = np.zeros((BANDS, 2))
    for band, *counts in totals.collect():
        histograms[band] = counts
    return min(forest.sufficient_depth(histogram, depth) for histogram in histograms.T)


def _prefix_hash(depth: int) -> Column:
    """Hash the tree and label prefix. Hash collisions only add texts to a tile, which compares the actual labels."""
    return F.xxhash64("tree", F.shiftrightunsigned("label", prefix_shift_bits(depth)))


def _drop_singleton_branches(texts: DataFrame, depth: int) -> DataFrame:
    """Return the forest's sorted leaves, dropping those that are alone in their branch even at the shortest prefix."""
    leaves = texts.select("node", "size", F.posexplode("labels").alias("tree", "label"))
    leaves = leaves.withColumn("branch", _prefix_hash(depth))
    shared_branches = (
        leaves.groupBy("branch").count().filter(F.col("count") > 1).select("branch")
    )
    candidate_leaves = leaves.join(
        materialize_lookup_table(shared_branches, "branches"), "branch", "left_semi"
    )
    return candidate_leaves.drop("branch").sortWithinPartitions("tree", "label")


def _candidate_branches(trie: DataFrame, depths: range) -> DataFrame:
    """Return `node`, `size` and each `branch` where the node may first collide with another text at these depths.

    `least` is the minimum node in the branch.
    """
    child = _prefix_hash(depths.stop) if depths.stop <= MAX_DEPTH else F.col("node")
    leaves = trie.select(
        "node", "size", _prefix_hash(depths.start).alias("branch"), child.alias("child")
    )
    branches = leaves.groupBy("branch").agg(
        F.min("node").alias("least"), (F.min("child") != F.max("child")).alias("forks")
    )
    return leaves.join(
        materialize_lookup_table(branches.filter("forks").drop("forks"), "forks"),
        "branch",
    )


def _assign_families(
    collisions: DataFrame, forest: LshForest, folder: Folder
) -> DataFrame:
    """Return each `node` with its `family` and its `load`, the fraction of a block that it fills.

    A node's parent is the minimum node it collides with, and its family ID is its grandparent. A cluster of
    near-duplicates therefore almost always ends up in a single family.
    """
    load = F.greatest(
        F.max("size") / forest.block_shingles, F.lit(1 / forest.block_texts)
    ).alias("load")
    parents = materialize(
        collisions.groupBy("node").agg(F.min("least").alias("least"), load),
        "met",
        folder,
    )
    return parents.join(
        parents.select(F.col("node").alias("least"), F.col("least").alias("family")),
        "least",
    )


def _with_core_components(
    members: DataFrame, components: DataFrame, folder: Folder
) -> DataFrame:
    """Add `core`: the member's component if it exceeds one block within its family. Smaller components share blocks."""
    joined = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    large_components = (
        joined.groupBy("family", "component")
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > 1)
    )
    cores = materialize_lookup_table(
        large_components.select(
            "family", "component", F.col("component").alias("core")
        ),
        "cores",
    )
    with_cores = joined.join(cores, ["family", "component"], "left").fillna(
        {"core": _NO_CORE}
    )
    return materialize(
        with_cores.select("node", "family", "load", "core"), "members", folder
    )


def _split_families_into_blocks(members: DataFrame, folder: Folder) -> DataFrame:
    """Return each `node` with an `own` struct for its group: the `family`, the `core` and the block count `splits`."""
    group_keys = ["family", "core"]
    splits = materialize(
        members.groupBy(*group_keys).agg(F.ceil(F.sum("load")).alias("splits")),
        "splits",
        folder,
    )
    return materialize_lookup_table(
        members.join(splits, group_keys).select(
            "node", F.struct(*group_keys, "splits").alias("own")
        ),
        "families",
    )


def _candidate_tiles(collisions: DataFrame, families: DataFrame) -> DataFrame:
    """Return `node`, its `block`, and each `partner` block that may hold a candidate match outside the node's core.

    Collisions are deduplicated per family before expanding to blocks, so rows are not multiplied by the tree count.
    """
    node_branches = collisions.select("node", "branch").join(families, "node")
    branch_groups = node_branches.select(
        "branch", F.col("own").alias("other")
    ).distinct()
    cross_group_pairs = (
        node_branches.join(branch_groups, "branch")
        .filter(F.col("own") != F.col("other"))
        .drop("branch")
    )
    all_pairs = cross_group_pairs.unionByName(
        node_branches.select("node", "own", F.col("own").alias("other"))
    )
    required_pairs = all_pairs.filter(
        (F.col("own.core") == _NO_CORE) | (F.col("own.core") != F.col("other.core"))
    ).distinct()
    return _build_block_pairs(
        required_pairs, F.sequence(F.lit(0), F.col("other.splits") - 1)
    )


def _ring_tiles(families: DataFrame) -> DataFrame:
    """Return `node` and its `block`, with the previous and the next block in its family as `partner`."""
    neighbors = F.array(
        *(F.pmod(_split_index() + offset, "own.splits") for offset in (-1, 1))
    )
    return _build_block_pairs(families.withColumn("other", F.col("own")), neighbors)


def _build_block_pairs(group_pairs: DataFrame, partner_splits: Column) -> DataFrame:
    """Compute IDs for the node's block in its `own` group and for the `other` group's blocks in `partner_splits`."""
    block = F.xxhash64("own.family", "own.core", _split_index()).alias("block")
    partner = F.xxhash64("other.family", "other.core", "split").alias("partner")
    return group_pairs.withColumn("split", F.explode(partner_splits)).select(
        "node", block, partner
    )


def _split_index() -> Column:
    return F.pmod(F.xxhash64("node"), "own.splits")


def _verify(tiles: DataFrame, depths: range, forest: LshForest) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, blocks, copies = (
            tile[name].to_numpy() for name in ("node", "block", "copies")
        )
        labels = (
            tile["labels"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        depth = max_common_prefix_lengths(labels[left], labels[right])
        is_new = (depth >= depths.start) & (depth < depths.stop)
        if tile["low"][0] == tile["high"][0]:
            is_new = np.triu(is_new, 1)

        similarity = (
            forest.similarities(tile["text"].to_pylist(), left, right)
            if is_new.any()
            else 0.0 * depth
        )
        rows, columns = np.nonzero(is_new & (similarity >= forest.threshold))
        sources = np.append(left[rows], right[columns])
        targets = np.append(right[columns], left[rows])
        bands = np.bincount(
            left[rows] * BANDS + forest.band(similarity[rows, columns]),
            minlength=len(nodes) * BANDS,
        )
        degrees = np.bincount(sources, minlength=len(nodes))
        linked = np.flatnonzero(degrees)
        return pa.table(
            {
                "node": nodes[linked],
                "root": nodes[
                    _min_component_labels(len(nodes), sources, targets)[linked]
                ],
                "linked_docs": np.bincount(sources, copies[targets])[linked].astype(
                    np.int64
                ),
                "linked_texts": degrees[linked],
                "bands": pa.array(
                    list(bands.reshape(-1, BANDS)[linked]), pa.list_(pa.int64())
                ),
            }
        )

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return (
        tiles.withColumns(tile_keys)
        .drop("partner")
        .groupBy(*tile_keys)
        .applyInArrow(verify_tile, _LINKS_SCHEMA)
    )


def _min_component_labels(
    size: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each of `size` nodes with the minimum node in its component. Edges must be given in both directions."""
    roots = np.arange(size)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    return roots
