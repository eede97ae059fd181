"""Read CSV files of any size in parallel splits, supporting multiline fields and quarantining malformed records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS
from ticketrail.sources.csv_spans import (
    QUOTED_CONTENT_PATTERN,
    find_multiline_spans,
    compute_line_transitions,
)
from ticketrail.sources.folders import Folder
from ticketrail.sources.schemas import TEXT, SchemaError, extend_schema
from ticketrail.sources.scratch import materialize, workspace

# Matches both compressed and uncompressed CSV files.
CSV_FILE_GLOB = "*.csv*"

_VALID_FIELD_PATTERN = f'(?:"{QUOTED_CONTENT_PATTERN}"|[^,"]*+)'


@dataclass(frozen=True)
class ParsedRecords:
    """Typed valid `rows`, and a `quarantine` with the `file`, first `line` and `raw_text` of each malformed record.

    The quarantine's `legible` struct holds the fields that could still be parsed.
    """

    rows: DataFrame
    quarantine: DataFrame


def read_records(
    spark: SparkSession, path: str, schema: StructType, pattern: str = CSV_FILE_GLOB
) -> ParsedRecords:
    """Parse all files under `path` that match `pattern`. Each file's header must match the schema's column names.

    A record is malformed if it has the wrong number of fields, a misplaced quote, or a value that does not match its
    type. It is quarantined once and never affects adjacent records. Lines may end in LF or CRLF, and blank lines are
    skipped.

    The raw lines are materialized before parsing only if the input has multiline records.
    """
    positional_schema = StructType.fromDDL(
        ", ".join(
            f"f{i} {field.dataType.simpleString()}" for i, field in enumerate(schema)
        )
    )
    raw_lines = spark.read.text(
        path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    lines = _scan_lines(raw_lines, schema)
    if lines.filter("moves[0] > 0").isEmpty():
        records = _with_line_number(
            materialize(
                _parse_records(lines.drop("moves"), positional_schema),
                "csv-records",
                compact=True,
            )
        )
    else:
        with workspace(spark) as folder:
            numbered_lines = _with_line_number(
                materialize(lines, "csv-lines", folder, compact=True), folder
            )
            records = materialize(
                _parse_records(
                    _assemble_records(numbered_lines, folder), positional_schema
                ),
                "csv-records",
                compact=True,
            )

    _validate_headers(records.filter("line = 1"), schema.names)
    records = records.filter("line > 1 AND raw_text IS DISTINCT FROM ''")
    fields = [
        F.col("fields")[positional_name].alias(name)
        for positional_name, name in zip(positional_schema.names, schema.names)
    ]
    malformed_records = records.filter("raw_text IS NOT NULL")
    return ParsedRecords(
        records.filter("raw_text IS NULL").select(*fields),
        malformed_records.select(
            "file", "line", "raw_text", F.struct(*fields).alias("legible")
        ),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV in strict mode, failing if a header or value does not match the schema.

    If every line has balanced quotes, use Spark's built-in reader, which is splittable and needs no materialization.
    """
    lines = spark.read.text(path)
    if lines.filter(
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    ).isEmpty():
        return spark.read.options(**READ_OPTIONS).csv(
            path, schema, enforceSchema=False, mode="FAILFAST"
        )
    records = read_records(spark, path, schema, pattern="*")
    if malformed_record := records.quarantine.select("file", "line").first():
        raise SchemaError(
            f"The record on line {malformed_record['line']} of {malformed_record['file']} is damaged."
        )
    return records.rows


def _scan_lines(raw_lines: DataFrame, schema: StructType) -> DataFrame:
    """Select each line's `file`, `split`, increasing id (`place`), `text` and parser state transitions (`moves`)."""
    return raw_lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
        compute_line_transitions(
            F.col("value"), [field.dataType == TEXT for field in schema]
        ).alias("moves"),
    )


def _with_line_number(lines: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Replace `place` with the 1-based `line` number within each file. The input must be materialized."""
    split_stats = lines.groupBy("file", "split").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    offsets = split_stats.selectExpr(
        "file",
        "split",
        "sum(size) OVER (PARTITION BY file ORDER BY split) - last AS shift",
    )
    with_offsets = lines.join(
        materialize(offsets, "line-shifts", folder), ["file", "split"], "left"
    )
    return with_offsets.withColumn("line", F.expr("place + shift")).drop(
        "place", "shift"
    )


def _assemble_records(lines: DataFrame, folder: Folder) -> DataFrame:
    """Return the `file`, first `line` and `text` of each record. Only lines of multiline records are aggregated."""
    records = lines.select("file", "line", "text")
    span_lines = find_multiline_spans(lines, folder).selectExpr(
        "file", "first", "explode(sequence(first, last)) AS line"
    )
    with_span_start = records.join(
        materialize(span_lines, "spanned-lines", folder), ["file", "line"], "left"
    )
    concat_lines_sql = (
        "array_join(sort_array(collect_list(struct(line, text))).text, '\\n')"
    )
    multiline_records = (
        with_span_start.filter("first IS NOT NULL")
        .groupBy("file", "first")
        .agg(F.expr(concat_lines_sql))
    )
    return (
        with_span_start.filter("first IS NULL").drop("first").union(multiline_records)
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record's `text` into `fields`. Malformed and blank records also retain it as `raw_text`."""
    normalized = records.withColumn(
        "text", F.expr("if(endswith(text, '\\r'), left(text, length(text) - 1), text)")
    )
    is_well_formed = F.col("text").rlike(
        rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    sanitized_text = F.substring_index(F.replace("text", F.lit('"')), ",", len(schema))
    options = {
        **READ_OPTIONS,
        "header": "false",
        "columnNameOfCorruptRecord": "unreadable",
    }
    flagged = normalized.withColumn("is_sound", is_well_formed)
    parseable_text = F.when(F.col("is_sound"), F.col("text")).otherwise(sanitized_text)
    parsed = flagged.withColumn(
        "fields",
        F.from_csv(
            parseable_text, extend_schema(schema, unreadable=TEXT).toDDL(), options
        ),
    )
    raw_text_sql = "if(text <> '' AND is_sound AND fields.unreadable IS NULL, NULL, text) AS raw_text"
    return parsed.selectExpr(*records.drop("text").columns, "fields", raw_text_sql)


def _validate_headers(headers: DataFrame, names: list[str]) -> None:
    """Raise `SchemaError` if any header differs from `names`.

    A header that parsed as a valid record, as happens with an all-string schema, is rebuilt from its fields.
    """
    header_text = F.coalesce(
        "raw_text", F.regexp_replace(F.to_csv("fields", WRITE_OPTIONS), r",\z", "")
    )
    unquoted = headers.select("file", F.replace(header_text, F.lit('"')).alias("names"))
    if invalid_header := unquoted.filter(F.col("names") != ",".join(names)).first():
        missing_columns = [
            name
            for name in names
            if name and name not in invalid_header["names"].split(",")
        ]
        error_detail = (
            f"lacks {', '.join(missing_columns)}"
            if missing_columns
            else f"must be exactly {','.join(names)}"
        )
        raise SchemaError(f"The header of {invalid_header['file']} {error_detail}.")
