"""Cluster near-duplicate documents by shingle similarity, and deduplicate to one document per cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.similarity.forest import LshForest
from ticketrail.llm.similarity.links import find_similarity_links, components_from_links
from ticketrail.llm.support.frames import materialize_lookup_table, with_struct_fields
from ticketrail.sources.scratch import materialize, workspace


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run a similarity self-join and return one row per document with its cluster and link counts.

    `class_id` is the smallest key in the document's connected component, and `class_size` is the component's document
    count. `n_links` counts the other documents at or above the similarity threshold, including exact duplicates, and
    `n_text_links` counts the other distinct texts among them. Every link is verified against the shingles. Exact
    duplicates are collapsed first, so they add no comparisons.

    A text shorter than the shingle size forms a single shingle. Null text is treated as empty, and a text with no words
    links only to its exact duplicates. Repeated rows count as exact duplicates, and null keys sort last. Other columns
    are dropped. Empty input produces empty output.
    """
    keyed = docs.select(
        F.col(key_col).alias("key"), F.col(text_col).alias("text"), _text_key(text_col)
    )
    return keyed.join(
        _cluster_distinct_texts(keyed, forest, every_link=True), "text_key", "left"
    ).select(
        F.col("key").alias(key_col),
        F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_links", "n_text_links")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest key in each `cluster_near_duplicates` cluster, preserving all its columns.

    Ties are broken by text hash and then by the other columns, so the result does not depend on row order. Texts
    already known to be connected are not compared, so the cost of a near-duplicate cluster is linear in its size.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.col(key_col).alias("key"),
        F.col(text_col).alias("text"),
        _text_key(text_col),
    )
    clusters = _cluster_distinct_texts(keyed.drop("row"), forest, every_link=False)
    candidates = keyed.join(clusters, "text_key").filter(
        F.col("is_first") & F.col("key").eqNullSafe(F.col("class_id"))
    )
    canonical = candidates.groupBy("text_key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return (
        keyed.join(clusters, "text_key", "left_anti")
        .select("row")
        .union(canonical.select("row"))
        .select("row.*")
    )


def _text_key(text_col: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text_col, F.lit("")))).alias("text_key")


def _cluster_distinct_texts(
    docs: DataFrame, forest: LshForest, every_link: bool
) -> DataFrame:
    """Return the cluster of each distinct text that has an exact or near duplicate.

    `is_first` marks the cluster's canonical text. Link counts are only accurate when `every_link` is true.
    """
    with workspace(docs.sparkSession) as folder:
        grouped = with_struct_fields(docs, forest.signature("text")).groupBy("text_key")
        signatures = grouped.agg(
            F.count("*").alias("copies"),
            F.min("key").alias("key"),
            *(F.first(name).alias(name) for name in ("size", "labels")),
        )
        nodes = materialize(
            signatures.withColumn("node", F.monotonically_increasing_id()),
            "signatures",
            folder,
        )
        links = find_similarity_links(
            nodes, docs.select("text_key", "text"), forest, folder, every_link
        )
        components = components_from_links(links)

        degrees = links.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("linked_docs", "linked_texts"))
        )
        joined = nodes.drop("size", "labels").join(
            degrees.join(components, "node"), "node", "left"
        )
        members = joined.filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        members = materialize(
            members.withColumn("component", F.coalesce("component", "node")),
            "related",
            folder,
        )
        canonical = F.min(F.struct(F.col("key").isNull(), "key", "text_key")).alias(
            "first"
        )
        clusters = members.groupBy("component").agg(
            canonical, F.sum("copies").alias("class_size")
        )
        assignments = members.join(
            materialize(clusters, "classes", folder), "component"
        ).select(
            "text_key",
            F.col("first.key").alias("class_id"),
            "class_size",
            (F.col("copies") - 1 + F.coalesce("linked_docs", F.lit(0))).alias(
                "n_links"
            ),
            F.coalesce("linked_texts", F.lit(0)).alias("n_text_links"),
            (F.col("text_key") == F.col("first.text_key")).alias("is_first"),
        )
        return materialize_lookup_table(assignments, "text-classes")
