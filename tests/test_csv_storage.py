"""Files containing only single-line records are materialized once, after parsing."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tests.support import to_sorted_tuples
from ticketrail.sources import csv_records
from ticketrail.sources.schemas import SchemaError


def test_raw_text_of_single_line_records_is_not_materialized(
    spark: SparkSession, tmp_path: Path
) -> None:
    # The malformed record is synthetic.
    (tmp_path / "notes.csv").write_bytes(
        b'station,note\r\nfry,"a, b"\n\r\n\nwok\nstation,note\n'
    )
    with patch.object(
        csv_records, "materialize", wraps=csv_records.materialize
    ) as materialize_spy:
        records = csv_records.read_records(
            spark, str(tmp_path), StructType.fromDDL("station string, note string")
        )
    assert not any(
        "text" in call.args[0].columns for call in materialize_spy.call_args_list
    )
    assert to_sorted_tuples(records.rows) == [("fry", "a, b"), ("station", "note")]
    assert to_sorted_tuples(records.quarantine, "line", "raw_text") == [(5, "wok")]
    with pytest.raises(SchemaError, match="lacks cook"):
        csv_records.read_records(
            spark, str(tmp_path), StructType.fromDDL("station string, cook string")
        )
