"""CSV records parse correctly across input splits, and corruption affects only one record. All data is synthetic."""

import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType
from tests.support import Configure, at, to_sorted_tuples
from ticketrail.sources.csv_records import read_csv, read_records
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.schemas import PUNCHES_SCHEMA, SchemaError

# Several of these values contain lines that look like a complete record, or like the start or end of one.
LOCATIONS = [
    None,
    "",
    " Café\\ ",
    '"',
    "\n",
    'say "hi", \\"then\\"\r\n\r\nleave\r',
    "note\n7,1,2,3,fry,,\nend",
    'note\n7,1,2,3,fry,,"\nend',
    "note\n7,1,2,3,",
    ",,\nnote",
    ",".join(PUNCHES_SCHEMA.names) + "\n" + "a long note\n" * 300,
]


def field(value: object) -> str:
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if value == "" or set(text) & set(',"\r\n')
        else text
    )


def format_punch_record(punch: tuple) -> str:
    return ",".join(map(field, punch)) + ('"' if punch[-1] is None else "")


def write(
    path: Path, header: list[str], records: list[str], newline: str = "\n"
) -> None:
    path.parent.mkdir(exist_ok=True)
    content = newline.join([",".join(header), *records]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


@pytest.fixture(scope="module")
def notes(spark: SparkSession) -> StructType:
    return StructType.fromDDL("id long, station string, note string, seconds int")


def test_unbalanced_quote_quarantines_only_its_own_record(
    spark: SparkSession, configure: Configure, notes: StructType, tmp_path: Path
) -> None:
    configure("spark.sql.files.maxPartitionBytes", "2k")
    edge_case_fields = {
        300: ("a, b", "c"),
        500: ("two\nlines", 'and\n"two"\nmore'),
        651: (None, "after\ndamage"),
        700: ("", ""),
    }
    rows = [(n, *edge_case_fields.get(n, ("FRY", "x")), n) for n in range(1000)]
    malformed_records = {
        10: '10,"FRY,x,10',
        400: '400,FRY,"x,400',
        600: '600,FRY",x,600',
        601: '"601,FRY,x,601',
        650: '650,FRY,x,"650',
        800: '800,FRY,"two\nlines",n/a',
        900: '900,FRY,"x,900',
        950: "950,FRY,x,950,",
    }
    write(
        tmp_path / "notes.csv",
        notes.names,
        [malformed_records.get(row[0], ",".join(map(field, row))) for row in rows],
    )

    records = read_records(spark, str(tmp_path), notes)

    assert to_sorted_tuples(records.rows) == [
        row for row in rows if row[0] not in malformed_records
    ]
    assert to_sorted_tuples(records.quarantine, "legible.id", "raw_text") == list(
        malformed_records.items()
    )
    assert to_sorted_tuples(records.quarantine, "line")[:3] == [(12,), (402,), (605,)]
    assert len(records.rows.inputFiles()) >= 4


def test_strict_read_round_trips_valid_data_and_reports_malformed_line(
    spark: SparkSession, notes: StructType, tmp_path: Path
) -> None:
    rows = [
        (n, text, LOCATIONS[-n], n)
        for n, text in enumerate([*LOCATIONS[:-1], "bare\rreturn"])
    ]
    output_path = Outputs(spark, str(tmp_path)).replace(
        "notes", spark.createDataFrame(rows, notes).coalesce(2), "csv"
    )
    assert to_sorted_tuples(read_csv(spark, output_path, notes)) == rows

    write(Path(output_path) / "more.csv", notes.names, ["1,a,b,2", '2,"a,b,3'])
    with pytest.raises(SchemaError, match="line 3 of .*more.csv"):
        read_csv(spark, output_path, notes)


def test_empty_files_return_no_rows_and_mismatched_header_raises(
    spark: SparkSession, notes: StructType, tmp_path: Path
) -> None:
    assert read_records(spark, str(tmp_path), notes).rows.isEmpty()
    write(tmp_path / "blank.csv", ['\ufeff"id"', *notes.names[1:]], ["", ""])
    records = read_records(spark, str(tmp_path), notes)
    assert records.rows.isEmpty() and records.quarantine.isEmpty()

    write(tmp_path / "swapped.csv", notes.names[::-1], [])
    with pytest.raises(
        SchemaError, match="swapped.csv must be exactly id,station,note,seconds"
    ):
        read_records(spark, str(tmp_path), notes)
