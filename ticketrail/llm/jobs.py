"""Jobs that run the corpus operators on full tables in a corpus directory, with DuckDB SQL equivalents where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.llm import corpus
from ticketrail.llm.corpus import read_table
from ticketrail.llm.decontamination.leaks import find_leaks
from ticketrail.llm.embeddings.duplicates import find_embedding_duplicates
from ticketrail.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filter_orders,
    flag_documents,
)
from ticketrail.llm.language import identify_languages
from ticketrail.llm.likelihood.model import fit_masked_model, score_likelihood
from ticketrail.llm.manifest import build_manifest
from ticketrail.llm.packing import build_token_batches, pack_documents
from ticketrail.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
)
from ticketrail.llm.similarity.classes import cluster_near_duplicates
from ticketrail.llm.spot_signatures import SpotSigs
from ticketrail.llm.toxicity.model import score_toxicity
from ticketrail.llm.url_filter import extract_url_aliases, apply_url_rules
from ticketrail.llm.warc.captures import (
    assemble_captures,
    first_field_value,
    resolve_revisits,
)
from ticketrail.llm.warc.reader import read_warc
from ticketrail.llm.warc.writer import PAGE_ID_FIELD, write_warc
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.scratch import materialize

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM originals
"""


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return a summary of each page's record.

    The page id comes from the capture's metadata record, and the size and digest from the payload that was read back.
    Revisit records take their size and digest from the response they refer to.
    """
    archive = Outputs(spark, output_dir, corpus_dir).new_version("archive")
    write_warc(read_table(spark, corpus_dir, "pages"), archive)
    captures = assemble_captures(read_warc(spark, archive, payloads=False)).select(
        "capture_id",
        first_field_value(F.col("metadata"), PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id"),
        "response.payload_bytes",
        F.col("response.payload_sha256").alias("payload_digest"),
        F.struct("response.record_type", "response.refers_to").alias("response"),
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(
        materialize(captures, "captures"), *map(F.col, ["page_id", *payload_cols])
    ).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. Use `held_out` rows to evaluate on unseen text."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = score_toxicity(docs, corpus.train_toxicity_model(spark, corpus_dir))
    return scored.select(
        "doc_id", corpus.is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def likelihood_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and pseudo-perplexity under a model trained on all documents."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return score_likelihood(docs, fit_masked_model(docs)).drop("text")


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, and best-matching item and position."""
    docs = read_table(spark, corpus_dir, "documents")
    leaks_df = find_leaks(
        docs.select("doc_id", "text"), read_table(spark, corpus_dir, "benchmark")
    )
    max_similarity = F.array_max("leaks.similarity")
    best_match = F.get(
        "leaks", F.array_position("leaks.similarity", max_similarity).cast("int") - 1
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.coalesce(max_similarity, F.lit(0.0)).alias("similarity"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "first_word", "n_words")
        ),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language. Use `held_out` rows to evaluate on unseen text."""
    docs = read_table(spark, corpus_dir, "documents")
    predictions = identify_languages(
        docs, corpus.train_language_classifier(spark, corpus_dir)
    )
    return predictions.select(
        "doc_id", corpus.is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and its number of similarity links."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))


def spot_signature_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents with near-duplicate body text, ignoring boilerplate such as lists and menus."""
    return SpotSigs().classes(read_table(spark, corpus_dir, "documents"))


def packed_batches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sequences with their length bucket, batch and slot within the batch."""
    return pack_documents(read_table(spark, corpus_dir, "documents"))


def token_batches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the batches from `packed_batches` as padded token matrices for training, with the unpadded lengths."""
    docs = read_table(spark, corpus_dir, "documents")
    return build_token_batches(docs, pack_documents(docs))


def judged_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply `url_rules` to each page, propagating verdicts through its URL aliases and the optional `redirects` table."""
    pages = read_table(spark, corpus_dir, "pages")
    aliases = extract_url_aliases(pages)
    if corpus.has_table(spark, corpus_dir, "redirects"):
        aliases = aliases.union(read_table(spark, corpus_dir, "redirects"))
    return apply_url_rules(
        pages.select("page_id", "url"),
        read_table(spark, corpus_dir, "url_rules"),
        aliases,
    )


def document_shards(spark: SparkSession, corpus_dir: str, shards: int = 8) -> DataFrame:
    """Return a manifest of each document's shard and slot, plus the shard it would get if one more shard were added.

    `size` is the text's length in bytes plus a separator, and `text_crc32` is a checksum for readers to verify the
    text. Null text is treated as empty. `law` records the sharding strategy: assignment depends only on the key.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard("doc_id", uniform_shard_weights(shards + 1))
    return assign_shards(manifest, uniform_shard_weights(shards)).withColumn(
        "grown_shard", shard_after_resize
    )


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its cluster, and whether to keep it."""
    return find_embedding_duplicates(read_table(spark, corpus_dir, "embeddings"))


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-language removal counts for each step of all 120 orders of the five standard filters."""
    labels = read_table(spark, corpus_dir, "labels", "quality")
    return audit_filter_orders(
        flag_documents(read_table(spark, corpus_dir, "documents"), labels),
        STANDARD_FILTERS,
        "lang",
    )


def corpus_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the corpus's Merkle root with each document's leaf hash and inclusion proof."""
    return build_manifest(read_table(spark, corpus_dir, "documents"))
