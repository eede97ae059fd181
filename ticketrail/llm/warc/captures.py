"""Assemble WARC records into one nested row per capture, regardless of their source file or order."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.sources.scratch import materialize

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Join records on `WARC-Concurrent-To` into rows of `capture_id`, `response`, `requests` and `metadata`.

    `response` is a response, revisit or resource record, and `capture_id` is its ID. The other two are arrays of
    companion records sorted by ID. Crawlers differ in which record references which, so links are followed in both
    directions, and a record that references only a request joins that request's capture. A record linked to several
    responses is assigned to the one with the smallest ID.

    Every response produces one row, including duplicates; request and metadata records are deduplicated by ID.
    Orphaned companions form a capture with a null `response`. A missing record ID is replaced with a content hash.
    Other record types, such as `warcinfo`, are dropped. Extra columns are preserved inside the nested records, and
    empty input yields empty output.
    """
    fallback_id = F.concat(
        F.lit("<urn:md5:"), F.md5(F.to_json(F.struct("*"))), F.lit(">")
    )
    materialized_df = materialize(
        records_df.withColumn("record_id", F.coalesce("record_id", fallback_id)),
        "warc-records",
    )
    responses_df = materialized_df.filter(F.col("record_type").isin(*RESPONSE_TYPES))
    companions_df = materialized_df.filter(F.col("record_type").isin(*COMPANION_TYPES))

    def collect_records(record_type: str) -> Column:
        matching_record = F.when(
            F.col("record.record_type") == record_type, F.struct("record_id", "record")
        )
        return F.sort_array(F.collect_list(matching_record))["record"]

    deduplicated_df = companions_df.groupBy("record_id").agg(
        F.min(F.struct("*")).alias("record")
    )
    assigned_df = deduplicated_df.join(
        _map_companions_to_captures(responses_df, companions_df), "record_id", "left"
    )
    capture_id = F.coalesce(
        "capture_id", F.array_min("record.concurrent_to"), "record_id"
    ).alias("capture_id")
    grouped_df = assigned_df.groupBy(capture_id).agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )

    nested_responses_df = responses_df.select(
        F.col("record_id").alias("capture_id"), F.struct("*").alias("response")
    )
    captures_df = nested_responses_df.join(grouped_df, "capture_id", "full")
    return captures_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures_df: DataFrame, *original_cols: Column) -> DataFrame:
    """Add `original`, a struct of `original_cols` evaluated on the capture that each revisit refers to.

    It is null for non-revisits and for revisits whose original is missing. Only revisits go through the join shuffle,
    and adaptive query execution handles the skew from many revisits of the same payload.
    """
    is_revisit = F.col("response.record_type").eqNullSafe("revisit")
    candidates_df = captures_df.filter(~is_revisit & F.col("response").isNotNull())
    originals_df = candidates_df.groupBy("capture_id").agg(
        F.min(F.struct(*original_cols)).alias("original")
    )
    revisits_df = captures_df.filter(is_revisit).select(F.struct("*").alias("row"))
    resolved_df = revisits_df.join(
        originals_df, F.col("row.response.refers_to") == F.col("capture_id"), "left"
    )
    resolved_df = resolved_df.select(
        F.col("row").withField("original", F.col("original")).alias("row")
    ).select("row.*")
    return resolved_df.unionByName(
        captures_df.filter(~is_revisit).drop("original"), allowMissingColumns=True
    )


def first_field_value(records: Column, field_name: str) -> Column:
    """Return the first value of an HTTP header or metadata field in an array of records, or null."""
    pattern = rf"(?im)^{re.escape(field_name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.array_join(records["fields"], "\r\n"), pattern, 1), F.lit("")
    )


def _map_companions_to_captures(
    responses_df: DataFrame, companions_df: DataFrame
) -> DataFrame:
    """Return `record_id` and `capture_id` for the companion records that are one or two hops from a response."""
    links_df = companions_df.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    captures_df = responses_df.select(
        F.col("record_id").alias("capture_id"), "concurrent_to"
    )
    to_response_df = links_df.toDF("record_id", "capture_id").join(
        captures_df, "capture_id", "left_semi"
    )
    from_response_df = captures_df.select(
        F.explode("concurrent_to").alias("record_id"), "capture_id"
    )
    min_capture_id = F.min("capture_id").alias("capture_id")
    direct_df = (
        to_response_df.unionByName(from_response_df)
        .groupBy("record_id")
        .agg(min_capture_id)
    )
    indirect_df = (
        links_df.join(direct_df.toDF("other", "capture_id"), "other")
        .groupBy("record_id")
        .agg(min_capture_id)
    )
    combined_df = direct_df.join(
        indirect_df.toDF("record_id", "further"), "record_id", "full"
    )
    return combined_df.select(
        "record_id", F.coalesce("capture_id", "further").alias("capture_id")
    )
