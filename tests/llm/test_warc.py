"""Tests for lossless WARC round trips and capture assembly from other crawlers' records. All pages are made up."""

import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.samples import with_clashing_columns
from tests.support import to_sorted_tuples
from ticketrail.llm.__main__ import main
from ticketrail.llm.jobs import archived_pages
from ticketrail.llm.warc.captures import (
    assemble_captures,
    first_field_value,
    resolve_revisits,
)
from ticketrail.llm.warc.reader import read_warc
from ticketrail.llm.warc.writer import PAGE_ID_FIELD, write_warc

SHARED_PAYLOAD = "<p>" + "é" * 47 + "</>"
FAKE_RECORD_PAYLOAD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.WARC/1.\0"
PAGES = [
    (7, "https://a.example/7", SHARED_PAYLOAD),
    (3, "https://a.example/3?q=1#top", SHARED_PAYLOAD),
    (3, "https://a.example/3?q=1#top", SHARED_PAYLOAD),
    (None, "https://a.example/none", SHARED_PAYLOAD),
    (10, "https://a.example/short", "x" * 99),
    (11, "https://a.example/short", "x" * 99),
    (12, None, None),
    (13, "line\r\nWARC-Type: forged", ""),
    (14, "https://a.example/decoy", FAKE_RECORD_PAYLOAD),
    (15, "https://a.example/long", "long page " * 200_000),
]


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(2)


def record(
    record_type: str, record_id: str | None, *concurrent_to: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *([f"WARC-Record-ID:\r\n <{record_id}>"] if record_id else []),
    ]
    lines += [
        *(f"WARC-Concurrent-To: <{linked_id}>" for linked_id in concurrent_to),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    archive_dir = tmp_path_factory.mktemp("crawl") / "archive"
    write_warc(with_clashing_columns(pages(spark, PAGES)), str(archive_dir))
    return archive_dir


def test_payloads_round_trip_byte_for_byte(spark: SparkSession, archive: Path) -> None:
    captures_df = resolve_revisits(
        assemble_captures(read_warc(spark, str(archive))), F.col("response.payload")
    )
    page_id = first_field_value(F.col("metadata"), PAGE_ID_FIELD).cast("long")
    actual = to_sorted_tuples(
        captures_df, page_id, F.coalesce("original.payload", "response.payload")
    )
    assert actual == to_sorted_tuples(
        pages(spark, PAGES), "page_id", F.coalesce("html", F.lit("")).cast("binary")
    )
    requests = to_sorted_tuples(
        captures_df.filter(page_id == 3),
        "requests.http_line",
        first_field_value(F.col("requests"), "host"),
    )
    assert requests == [(["GET /3?q=1 HTTP/1.1"], "a.example")] * 2


def test_each_record_is_a_separate_gzip_member(archive: Path) -> None:
    members = []
    for file in archive.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_only_duplicate_payloads_of_at_least_100_bytes_become_revisits(
    spark: SparkSession, tmp_path: Path
) -> None:
    pages(spark, PAGES).write.parquet(str(tmp_path / "corpus" / "pages.parquet"))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_original_id = (
            ("revisit", 3) if page_id in (7, None) else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_original_id,
            )
        )
    assert len(SHARED_PAYLOAD.encode()) == 100

    main(
        ["archived_pages", str(tmp_path / "corpus"), "--output", str(tmp_path / "out")]
    )

    result_df = spark.read.parquet(
        str(tmp_path / "out" / "results" / "archived_pages" / "*")
    )
    assert sorted(to_sorted_tuples(result_df), key=str) == sorted(expected, key=str)
    assert list((tmp_path / "out" / "archive").glob("*/*.warc.gz"))


def test_resolves_record_links_in_both_directions_and_across_files(
    spark: SparkSession, tmp_path: Path
) -> None:
    gzip_records = [
        record("warcinfo", "info"),
        record("response", "a", "a-request"),
        record("request", "b-request", "b"),
    ]
    uncompressed_records = [
        record("request", "a-request"),
        record("metadata", "a-note", "a-request"),
        record("resource", "b", block=b"\xff\x00"),
        *[record("metadata", "b-note", "b", "b-request")] * 2,
        record("metadata", "b-links", "b"),
        record("request", "orphan", "lost"),
        record("response", None),
    ]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    (tmp_path / "two.warc").write_bytes(b"".join(uncompressed_records))

    captures_df = assemble_captures(
        with_clashing_columns(read_warc(spark, str(tmp_path)))
    )

    *explicit_id_rows, generated_id_row = to_sorted_tuples(
        captures_df,
        "capture_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
    )
    assert explicit_id_rows == [
        ("<a>", b"", ["<a-request>"], ["<a-note>"]),
        ("<b>", b"\xff\x00", ["<b-request>"], ["<b-links>", "<b-note>"]),
        ("<lost>", None, ["<orphan>"], []),
    ]
    assert generated_id_row[0].startswith("<urn:md5:") and generated_id_row[1:] == (
        b"",
        [],
        [],
    )


def test_truncated_file_error_includes_file_name(
    spark: SparkSession, tmp_path: Path
) -> None:
    (tmp_path / "cut.warc").write_bytes(
        record("response", "a", block=b"0123456789")[:-8]
    )
    with pytest.raises(PythonException, match="cut.warc ends in the middle"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_captures(spark: SparkSession, tmp_path: Path) -> None:
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert to_sorted_tuples(archived_pages(spark, str(tmp_path))) == []


def test_capture_assembly_matches_reference_link_traversal(
    spark: SparkSession, tmp_path: Path
) -> None:
    rng = random.Random(0)
    record_types = {
        f"r{i:03}": rng.choice(["response", "request", "metadata"]) for i in range(200)
    }
    links = {
        record_id: rng.sample([*record_types, "lost"], rng.choice([0, 1, 1, 2]))
        for record_id in record_types
    }
    for part in range(3):
        records = [
            record(record_types[record_id], record_id, *links[record_id])
            for record_id in list(record_types)[part::3]
        ]
        (tmp_path / f"{part}.warc").write_bytes(b"".join(records))
    response_ids = [
        record_id for record_id in record_types if record_types[record_id] == "response"
    ]

    def get_linked_responses(record_id: str) -> list[str]:
        is_request_or_metadata = record_types.get(record_id, "response") != "response"
        return [
            response_id
            for response_id in response_ids
            if is_request_or_metadata
            and (response_id in links[record_id] or record_id in links[response_id])
        ]

    expected = {
        record_id: {"request": [], "metadata": []} for record_id in response_ids
    }
    for record_id in sorted(record_types.keys() - response_ids):
        two_hop_responses = [
            response_id
            for linked_id in links[record_id]
            for response_id in get_linked_responses(linked_id)
        ]
        capture_id = min(
            get_linked_responses(record_id)
            or two_hop_responses
            or links[record_id]
            or [record_id]
        )
        expected.setdefault(capture_id, {"request": [], "metadata": []})[
            record_types[record_id]
        ].append(f"<{record_id}>")

    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    result_df = captures_df.selectExpr(
        "capture_id", "requests.record_id AS requests", "metadata.record_id AS metadata"
    )
    assert to_sorted_tuples(result_df) == [
        (f"<{capture_id}>", *expected[capture_id].values())
        for capture_id in sorted(expected)
    ]
