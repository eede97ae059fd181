"""Write pages as WARC transactions, deduplicating identical payloads."""

import zlib
from collections.abc import Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.support import urls
from ticketrail.llm.support.frames import materialize_lookup_table
from ticketrail.sources.folders import Folder

PAGE_ID_FIELD = "page-id"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CRLF = "\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write each (`page_id`, `url`, `html`) row to a new directory as request, response and metadata records.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID stores the
    payload, and the others get a revisit record instead of a response. The metadata record contains the page ID.

    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and null IDs sort last. Record IDs are
    derived from the row's content and break ties, so duplicate rows produce identical records. Other columns are
    ignored, and empty input produces an archive with no records.

    Files are written through Spark's commit protocol, so executor loss leaves no partial output. Each record is a
    separate gzip member, as archive indexers expect.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = _with_originals(_build_captures(pages), min_revisit_bytes)
    records = F.array(_request_record(date), _response_record(date), _metadata(date))
    gzip_members = captures.select(
        F.arrow_udf(_gzip_transactions, "binary")(records).cast("string")
    )
    gzip_members.write.text(path, compression="none", lineSep="\0")

    folder = Folder(pages.sparkSession, path)
    for name in folder.children():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def _gzip_transactions(transactions: pa.Array) -> pa.Array:
    """Gzip each transaction's records and strip the final zero byte, which the writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    compressed = []
    for records in transactions:
        members = b"".join(
            zlib.compress(record, level=1, wbits=_GZIP_WBITS)
            for record in records.as_py()
        )
        if members[-1]:
            members += zlib.compress(b"", wbits=_GZIP_WBITS)
        compressed.append(members[:-1])
    return pa.array(compressed, pa.binary())


def _build_captures(pages: DataFrame) -> DataFrame:
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    rows = pages.select(
        "page_id", uri.alias("uri"), F.coalesce("html", F.lit("")).alias("payload")
    )
    rows = rows.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}
    )
    return rows.withColumn(
        "capture", F.md5(F.concat_ws(" ", "digest", "uri", "page_id"))
    )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`: the ID of the capture that stores this row's payload, or null if the row stores its own."""
    first_capture = F.min(F.struct(F.col("page_id").isNull(), "page_id", "capture"))[
        "capture"
    ]
    by_digest = captures.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(first_capture.alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    joined = captures.join(
        materialize_lookup_table(duplicates, "repeated-payloads"), "digest", "left"
    )
    return joined.withColumn("original", F.nullif("original", "capture"))


def _request_record(date: str) -> Column:
    uri = F.col("uri")
    target = F.concat(
        F.coalesce(F.nullif(urls.path(uri), F.lit("")), F.lit("/")), urls.query(uri)
    )
    block = _format_header(
        F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1")), {"Host": urls.host(uri)}
    )
    return _companion_record(
        "request", "application/http; msgtype=request", block, date
    )


def _metadata(date: str) -> Column:
    field = F.concat(
        F.lit(f"{PAGE_ID_FIELD}: "), F.col("page_id").cast("string"), F.lit(_CRLF)
    )
    return _companion_record(
        "metadata", "application/warc-fields", F.coalesce(field, F.lit("")), date
    )


def _response_record(date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("capture", "response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id("original", "response"),
        "Content-Type": "application/http; msgtype=response",
    }
    return _format_record(
        fields,
        F.concat(http_header, F.when(is_revisit, "").otherwise(F.col("payload"))),
        date,
    )


def _companion_record(
    record_type: str, content_type: str, block: Column, date: str
) -> Column:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id("capture", record_type),
        "WARC-Concurrent-To": _record_id("capture", "response"),
        "Content-Type": content_type,
    }
    return _format_record(fields, block, date)


def _format_record(
    fields: Mapping[str, Column | str], block: Column, date: str
) -> Column:
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "Content-Length": F.octet_length(block),
    }
    return F.concat(
        _format_header("WARC/1.1", {**fields, **common_fields}), block, F.lit(2 * _CRLF)
    ).cast("binary")


def _format_header(
    start_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    """Format a header as the start line, one line per non-null field, and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF))


def _record_id(capture_col: str, record_type: str) -> Column:
    """Build a name-based (version 3) UUID from the capture ID and record type."""
    hex_digest = F.md5(F.concat(capture_col, F.lit(record_type)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
