"""Read WARC files into a DataFrame of records."""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketrail.llm.support.tasks import Batches

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "http_line": pa.string(),
        "fields": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "payload": pa.binary(),
    }
)
BATCH_BYTES = 4 << 20

_VERSION_MARKER = b"WARC/1."
_HEADER_TERMINATOR = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the `*.warc.gz` and `*.warc` files at `path` into one row per record, with the columns of `RECORD_SCHEMA`.

    For an HTTP message, `http_line` is the start line, `fields` the header lines and the payload the raw body.
    For a block of WARC fields, `fields` holds them and the payload is empty. Any other block is entirely payload.
    Payload size and SHA-256 are computed from the bytes read, even when `payloads=False` omits the payload itself.

    Compressed files are streamed, so memory is bounded by the largest record; uncompressed files are loaded whole.
    A truncated or malformed file raises an error that includes its path.
    """

    def parse_batches(batches: Batches) -> Batches:
        file_chunks = (
            pair
            for batch in batches
            for pair in zip(batch["file"].to_pylist(), batch["piece"])
        )
        rows, buffered_bytes = [], 0
        for file_path, pairs in itertools.groupby(
            file_chunks, key=lambda pair: pair[0]
        ):
            for header, block in split_records(
                (chunk.as_py() for _, chunk in pairs), file_path
            ):
                rows.append(_record_to_row(file_path, header, block, payloads))
                buffered_bytes += len(block) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    columns = [
        F.col("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("piece"),
    ]
    compressed_df = spark.read.text(
        path, lineSep=_VERSION_MARKER.decode(), pathGlobFilter="*.warc.gz"
    ).select(*columns)
    uncompressed_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.warc"
    ).select(*columns)
    records_df = compressed_df.union(uncompressed_df).mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )
    return records_df.withColumn("date", F.try_to_timestamp("date"))


def split_records(
    chunks: Iterable[bytes], file_path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header and block of each record, given the chunks of a file split on the WARC version marker.

    A block may itself contain the marker, so only `Content-Length` determines where a record ends.
    """
    buffer = bytearray()
    header = None
    start = 0
    end = 0
    for index, chunk in enumerate(chunks):
        if index:
            buffer += _VERSION_MARKER
        buffer += chunk
        while buffer:
            if header is None:
                header_end = buffer.find(_HEADER_TERMINATOR)
                if header_end < 0:
                    break
                header = _parse_header(buffer[:header_end], file_path)
                start = header_end + len(_HEADER_TERMINATOR)
                end = start + int(header["content-length"])
            if len(buffer) < end + len(_HEADER_TERMINATOR):
                break
            if not buffer.startswith(_HEADER_TERMINATOR, end):
                raise ValueError(
                    f"A record in {file_path} does not end where its Content-Length says."
                )
            yield header, bytes(buffer[start:end])
            del buffer[: end + len(_HEADER_TERMINATOR)]
            header = None
    if buffer:
        raise ValueError(f"{file_path} ends in the middle of a record.")


def _parse_header(header: bytes, file_path: str) -> dict[str, str]:
    """Parse a WARC header into a dict keyed by lowercase field name. Values of repeated fields are space-joined."""
    fields: dict[str, str] = {}
    for line in _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]:
        name, _, value = line.partition(":")
        name = name.lower()
        fields[name] = (
            f"{fields[name]} {value.strip()}" if name in fields else value.strip()
        )
    if (
        not header.startswith(_VERSION_MARKER)
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(
            f"A record in {file_path} lacks its version line or its Content-Length."
        )
    return fields


def _record_to_row(
    file_path: str, header: dict[str, str], block: bytes, keep_payload: bool
) -> dict[str, Any]:
    content_type = header.get("content-type", "").lower()
    http_line, fields, payload = None, None, block
    if content_type.startswith("application/http"):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
        http_line, _, fields = http_header.decode(errors="replace").partition("\r\n")
    elif content_type.startswith("application/warc-fields"):
        fields = block.decode(errors="replace").rstrip("\r\n")
        payload = b""
    return {
        "file": file_path,
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type"),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "concurrent_to": header.get("warc-concurrent-to", "").split(),
        "refers_to": header.get("warc-refers-to"),
        "declared_digest": header.get("warc-payload-digest"),
        "http_line": http_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).hexdigest(),
        "payload": payload if keep_payload else None,
    }
