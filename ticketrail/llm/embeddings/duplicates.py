"""Cluster near-duplicate embeddings by partitioning them into bounded tiles that Spark tasks compare independently.

Exact duplicates are collapsed and counted first. A label with more distinct vectors than fit in one block is sorted
along its first principal axis and split into blocks. Each pair of blocks forms a tile, unless their distance along that
axis rules out a match. A tile emits one row per linked vector rather than per pair, so a large cluster of near
duplicates costs compute time but no extra storage.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.embeddings.tiles import (
    Tile,
    compute_principal_axes,
    normalize_vectors,
)
from ticketrail.llm.support.components import connected_components
from ticketrail.llm.support.ordering import with_row_number
from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.sources.folders import Folder
from ticketrail.sources.scratch import materialize, workspace

MIN_COSINE_SIMILARITY = 0.93

# Scalar values per block, e.g. 32,768 vectors of 64 dimensions. This keeps a tile under 200 MB.
VALUES_PER_BLOCK = 1 << 21

_VECTOR_COLUMNS = ["node", "copies", "vector"]


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = MIN_COSINE_SIMILARITY,
    key: str = "vec_id",
    vector: str = "embedding",
    label: Column | str = "label",
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return one row per input row with its integer key, `n_links`, `component_id` and a `kept` flag.

    Two rows are linked if their labels are equal and their double-precision cosine similarity is at least `threshold`.
    The search is exact. `component_id` is the minimum key in the connected component, and the row with that key is kept.

    A row has no links if its key or label is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different lengths are never linked. Duplicate rows link to each other, and different
    vectors with the same key are treated separately. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    renamed_df = df.select(key, vector, label).toDF("id", "vector", "label")
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = F.expr(
        f"id IS NOT NULL AND label IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    hashed_df = renamed_df.select(
        F.col("id").cast("long"),
        F.when(is_valid, _hash_columns("label", "vector")).alias("node"),
        F.struct("label", F.size("vector").alias("width")).alias("space"),
        "vector",
    )
    with workspace(df.sparkSession) as folder:
        grouped = hashed_df.filter("node IS NOT NULL").groupBy(
            "node", "space", "vector"
        )
        distinct_df = materialize(
            grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies")),
            "vectors",
            folder,
        )
        components = materialize(
            _assign_components(distinct_df, threshold, block_values, folder),
            "vector-classes",
        )
    component_id = F.coalesce("component_id", "id")
    return hashed_df.join(components, "node", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _hash_columns(*columns: str) -> Column:
    """Return a 128-bit hash of the columns as a struct of two 64-bit halves."""
    return F.struct(
        *[F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low")]
    )


def _assign_components(
    distinct_df: DataFrame, threshold: float, block_values: int, folder: Folder
) -> DataFrame:
    """Return `n_links` and `component_id` for each `node` that has an exact or near duplicate."""
    block_capacity = f"greatest(1, {block_values} div space.width)"
    block_counts = aggregate_by_key(
        distinct_df, ["space"], blocks=f"ceil(count(*) / {block_capacity})"
    )
    num_spaces, num_blocks = block_counts.selectExpr(
        "count(*)", "coalesce(sum(blocks), 0)"
    ).first()
    unsplit_tiles = distinct_df.selectExpr(
        "space", "0L AS low", "0L AS high", "0L AS block", *_VECTOR_COLUMNS
    )
    tiles, num_tiles = unsplit_tiles, num_spaces
    if num_blocks > num_spaces:
        large_labels = materialize(
            block_counts.filter("blocks > 1"), "large-labels", folder
        )
        blocked_df = _rank_by_principal_axis(
            distinct_df, large_labels, folder
        ).withColumn("block", F.expr(f"rank div {block_capacity}"))
        pairs = materialize(block_pairs(blocked_df, threshold), "block-pairs", folder)
        tile_blocks = pairs.withColumn(
            "block", F.explode(F.array_distinct(F.array("low", "high")))
        )
        split_tiles = blocked_df.join(tile_blocks, ["space", "block"]).select(
            *unsplit_tiles.columns
        )
        tiles = unsplit_tiles.join(large_labels, "space", "left_anti").union(
            split_tiles
        )
        num_tiles = num_spaces + pairs.count()

    # Small labels share partitions, while a large label gets roughly one partition per tile.
    num_partitions = max(
        num_tiles
        - num_spaces
        + min(
            2 * num_spaces, 4 * distinct_df.sparkSession.sparkContext.defaultParallelism
        ),
        1,
    )
    linked_df = _compare_tiles(
        tiles.repartition(num_partitions, "space", "low", "high"), threshold
    )
    if num_blocks > num_spaces:
        tile_links = materialize(linked_df, "tile-links", folder)
        components = connected_components(
            tile_links.selectExpr("node AS source", "component AS target")
        )
        linked_df = aggregate_by_key(
            tile_links, ["node"], partners="sum(partners)"
        ).join(components, "node")

    nodes = distinct_df.join(linked_df, "node", "left").selectExpr(
        "node",
        "id",
        "copies - 1 + coalesce(partners, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    nodes = materialize(nodes.filter("n_links > 0"), "linked-vectors", folder)
    component_ids = materialize(
        aggregate_by_key(nodes, ["component"], component_id="min(id)"),
        "component-names",
        folder,
    )
    return nodes.join(component_ids, "component").select(
        "node", "n_links", "component_id"
    )


def _rank_by_principal_axis(
    distinct_df: DataFrame, large_labels: DataFrame, folder: Folder
) -> DataFrame:
    """Return the vectors of large labels with their `position` and `rank` along the label's first principal axis.

    The axis is estimated from a sample of about one block. It only affects which tiles are pruned, never the links.
    """

    def compute_first_axis(table: pa.Table) -> pa.Table:
        _, axes = compute_principal_axes(normalize_vectors(_to_vector_matrix(table)))
        return pa.table({"space": table["space"][:1], "axis": [axes[:, 0].tolist()]})

    sample_df = (
        distinct_df.join(large_labels, "space")
        .filter("pmod(node.low, blocks) = 0")
        .select("space", "vector")
    )
    schema = sample_df.selectExpr(
        "space", "CAST(vector AS ARRAY<DOUBLE>) AS axis"
    ).schema
    axes_df = sample_df.groupBy("space").applyInArrow(compute_first_axis, schema)
    vectors_df = distinct_df.join(
        materialize(large_labels.join(axes_df, "space", "left"), "axes", folder),
        "space",
    )
    scaled_df = vectors_df.withColumn(
        "scale", F.expr("double(greatest(array_max(vector), -array_min(vector)))")
    )
    dot_product = "aggregate(zip_with(vector, axis, (x, a) -> x / scale * a), 0D, (total, x) -> total + x)"
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x / scale, 2)))"
    projected_df = scaled_df.selectExpr(
        "space", *_VECTOR_COLUMNS, f"coalesce({dot_product} / {norm}, 0D) AS position"
    )
    return with_row_number(projected_df, "space", ["position"], "rank")


def block_pairs(blocked_df: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs `low` <= `high` in each `space` whose `position` ranges are close enough for a link.

    Linked unit vectors are at most sqrt(2 - 2 * threshold) apart, which also bounds their distance along any axis.
    Blocks are sorted by position, so each is paired with itself and a contiguous range of the following blocks.
    """
    max_distance = math.sqrt(2 - 2 * threshold) + 1e-6
    ranges = aggregate_by_key(
        blocked_df, ["space", "block"], least="min(position)", greatest="max(position)"
    )
    events = ranges.selectExpr(
        "space",
        "block",
        f"stack(2, least, true, greatest + {max_distance!r}D, false) AS (at, begins)",
    )
    last_started_block = (
        "max(if(begins, block, NULL)) OVER (PARTITION BY space ORDER BY at) AS last"
    )
    end_events = events.selectExpr("*", last_started_block).filter("NOT begins")
    return end_events.selectExpr(
        "space", "block AS low", "explode(sequence(block, last)) AS high"
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile and linked `node`, with its `partners` count and its tile-local `component` root."""

    def compare_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        first_block_size = int(
            np.sum(table["block"].to_numpy() == table["low"].to_numpy())
        )
        link_counts, roots = Tile.of(_to_vector_matrix(table), threshold).summarize(
            first_block_size, table["copies"].to_numpy()
        )
        result = pa.table(
            {
                "node": table["node"],
                "partners": link_counts,
                "component": table["node"].take(roots),
            }
        )
        return result.filter(link_counts > 0)

    schema = tiles.selectExpr("node", "copies AS partners", "node AS component").schema
    return tiles.groupBy("space", "low", "high").applyInArrow(compare_tile, schema)


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
