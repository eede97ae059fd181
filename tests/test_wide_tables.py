"""Tests that wide tables have uniquely named columns for every distinct pivot value."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import read_report_csv, to_sorted_tuples
from ticketrail.errors import TooManyColumnsError
from ticketrail.jobs.wide_files import chain_station_week
from ticketrail.operators.pivot import pivot_measures
from ticketrail.operators.wide_tables import WideTables
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.scope import ALL_STORES, Stores

STATIONS = [
    "FRY",
    "Fry",
    "FRY ",
    "",
    None,
    "null",
    "a.b`c,\n",
    "前菜",
    "焼き場",
    "x" * 300,
    "x" * 301,
]
SLOT_KEYS = ["store_key", "slot"]
MEASURES = ["items", "orders"]


def create_cells_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "store_key long, slot int, station string, items long, orders long"
    ).coalesce(1)


def write(
    spark: SparkSession,
    folder: Path,
    slots: list,
    cells: list,
    stores: Stores = ALL_STORES,
    max_columns: int = 24,
) -> WideTables:
    outputs = Outputs(spark, str(folder), stores=stores)
    tables = WideTables(
        outputs, "load", StructType.fromDDL("store_key long, slot int"), "station"
    )
    slots_df = spark.createDataFrame(slots, tables.fixed).coalesce(1)
    tables.write(
        slots_df, create_cells_df(spark, cells), SLOT_KEYS, MEASURES, max_columns
    )
    return tables


def test_pivot_keeps_similar_values_distinct_and_fills_empty_cells(
    spark: SparkSession,
) -> None:
    rows = [(1, 1, station, index, 1) for index, station in enumerate(STATIONS)] * 2 + [
        (1, 2, "Fry", 50, 1)
    ]
    pivoted = pivot_measures(
        create_cells_df(spark, rows),
        SLOT_KEYS,
        "station",
        {"items": "sum(items)", "n": "count(*)"},
        empty=0,
    )
    assert len(
        {column_name.lower() for column_name in pivoted.rows.columns}
    ) == 2 + 2 * len(STATIONS)
    first_row, second_row = pivoted.rows.orderBy("slot").collect()
    for station, measure, column_name, position in to_sorted_tuples(
        pivoted.columns, "station", "measure", "column_name", "position"
    ):
        assert pivoted.rows.columns[position - 1] == column_name
        assert (
            first_row[column_name]
            == {"items": 2 * STATIONS.index(station), "n": 2}[measure]
        )
        assert second_row[column_name] == {"items": 50, "n": 1}[measure] * (
            station == "Fry"
        )


def test_pivot_rejects_too_many_columns_and_name_collisions_but_allows_empty_input(
    spark: SparkSession,
) -> None:
    df = create_cells_df(spark, [(1, 1, station, 1, 1) for station in STATIONS])
    measures = {"items": "sum(items)"}
    with pytest.raises(
        TooManyColumnsError, match="needs 13 columns, but max_columns is 12"
    ):
        pivot_measures(df, SLOT_KEYS, "station", measures, max_columns=12)
    with pytest.raises(ValueError, match="named items_null"):
        pivot_measures(
            df.withColumnRenamed("slot", "Items_Null"),
            ["Items_Null"],
            "station",
            measures,
        )
    assert (
        to_sorted_tuples(
            pivot_measures(df.limit(0), SLOT_KEYS, "station", measures).rows
        )
        == []
    )


def test_writes_per_store_columns_and_overwrites_on_rerun(
    spark: SparkSession, tmp_path: Path
) -> None:
    cells = [
        *[(1, 1, station, n, 2 * n) for n, station in enumerate(STATIONS)],
        (2, 2, "WOK", 7, 3),
        (4, 1, "A", 1, 1),
    ]
    tables = write(spark, tmp_path, [(1, 1), (2, 2), (2, 1), (3, 1), (4, 1)], cells)
    zero_filled_cells = [*cells, (2, 1, "WOK", 0, 0)]
    expected = {
        (*cell[:3], measure, count)
        for cell in zero_filled_cells
        for measure, count in zip(MEASURES, cell[3:])
    }
    assert (
        set(to_sorted_tuples(tables.cells(), *SLOT_KEYS, "station", "measure", "cell"))
        == expected
    )
    (csv_path,) = (tmp_path / "load" / "store_key=2").glob("*.csv")
    assert pd.read_csv(csv_path).to_numpy().tolist() == [[2, 1, 0, 0], [2, 2, 7, 3]]
    assert to_sorted_tuples(tables.of_store(3)) == [(3, 1)]

    with pytest.raises(TooManyColumnsError, match="of store_key 1 needs 24 columns"):
        write(spark, tmp_path, [(1, 5)], cells, max_columns=23)
    write(spark, tmp_path, [(2, 9)], [(2, 9, "Fry", 4, 1)], stores=Stores(2, 4))

    assert to_sorted_tuples(tables.of_store(2)) == [(2, 9, 4, 1)]
    assert set(tables.of_store(2).columns) < set(tables.of_store(1).columns)
    assert to_sorted_tuples(tables.cells().groupBy(*SLOT_KEYS).count()) == [
        (1, 1, 22),
        (2, 9, 2),
    ]


def test_empty_input_produces_no_cells(spark: SparkSession, tmp_path: Path) -> None:
    assert write(spark, tmp_path, [], []).cells().isEmpty()
