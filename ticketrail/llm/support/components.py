"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020), using only DataFrame operations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.sources.scratch import materialize, workspace

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for both endpoints of the undirected edges (`source`, `target`).

    Each component is identified by one of its nodes. Self-loops and edges with a null endpoint are ignored.

    Each iteration merges all nodes that choose the same neighbor, which shrinks chains by a constant factor, so the
    number of iterations is logarithmic. Choices are aggregated map-side, so no task collects all neighbors of a
    high-degree node. Every iteration is materialized in the shared folder.
    """
    valid_edges = edges.select("source", "target").filter(
        F.col("source") != F.col("target")
    )
    with workspace(edges.sparkSession) as folder:
        remaining_edges = materialize(valid_edges, "edges", folder)
        mappings = []
        while num_edges := remaining_edges.count():
            num_partitions = math.ceil(num_edges / EDGES_PER_TASK)
            mappings.append(
                materialize(
                    _choose_neighbors(remaining_edges, len(mappings)).coalesce(
                        num_partitions
                    ),
                    "merges",
                    folder,
                )
            )
            remaining_edges = materialize(
                _contract_edges(remaining_edges, mappings[-1]).coalesce(num_partitions),
                "edges",
                folder,
            )

        components = (
            mappings.pop() if mappings else remaining_edges.toDF("node", "component")
        )
        for mapping in reversed(mappings):
            joined = mapping.join(
                components.toDF("component", "final"), "component", "left"
            )
            components = joined.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(components, "components")


def _choose_neighbors(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbor in this iteration's ordering.

    In even iterations a node may choose itself, which collapses pairs and cliques. In odd iterations it may not, which
    merges all leaves of a hub at once. The first iteration ranks by node ID, and later ones by a pseudorandom hash.
    """
    neighbor_pairs = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
        for a, b in (edges.columns, edges.columns[::-1])
    ]
    if iteration % 2 == 0:
        neighbor_pairs += [
            F.struct(F.col(endpoint).alias("node"), F.col(endpoint).alias("other"))
            for endpoint in edges.columns
        ]
    rank = F.xxhash64(F.lit(iteration), "other") if iteration else F.col("other")
    return (
        edges.select(F.inline(F.array(*neighbor_pairs)))
        .groupBy("node")
        .agg(F.min_by("other", rank).alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = edges.join(mapping.toDF("source", "a"), "source").join(
        mapping.toDF("target", "b"), "target"
    )
    cross_edges = relabeled.filter(F.col("a") != F.col("b"))
    return cross_edges.select(
        F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target")
    ).distinct()
