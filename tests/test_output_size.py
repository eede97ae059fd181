"""Test compression of per-store output tables."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support import to_sorted_tuples
from ticketrail.sources.outputs import Outputs


def test_per_store_tables_are_compressed_with_zstd(
    spark: SparkSession, tmp_path: Path
) -> None:
    df = spark.range(10).selectExpr("id", "id % 2 AS store_key")
    assert to_sorted_tuples(
        Outputs(spark, str(tmp_path)).publish("items", df)
    ) == to_sorted_tuples(df)
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}
