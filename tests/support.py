"""Helpers for building small inputs and comparing results."""

import csv
import os
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ticketrail.jobs.sql import load_definitions, resolve_dependencies
from ticketrail.models.trees.models import TreeModels
from ticketrail.settings import Settings
from ticketrail.sources.schemas import WAREHOUSE_SCHEMAS

Configure = Callable[[str, str], None]
Result = Callable[[str], pd.DataFrame]

FEW_TREES_SETTINGS = Settings(max_trees=20)


def get_data_dir(name: str) -> str:
    """Return the path of the named sample warehouse."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample warehouses sf0.001 and sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(time: str, day: str = "2019-06-14") -> datetime:
    """Build a naive datetime for the given time. The date defaults to a regular Friday."""
    return datetime.fromisoformat(f"{day} {time}")


class DuckDbWarehouse:
    """A DuckDB copy of the warehouse that materializes each SQL definition once, on first use.

    Source data is loaded into tables because, with views, DuckDB relies on Parquet statistics, which ignore NaN.
    `only` maps table names to SQL predicates that filter the rows to load.
    """

    def __init__(self, folder: str, only: Mapping[str, str] | None = None) -> None:
        self._connection = duckdb.connect()
        self._definitions = load_definitions()
        for table in WAREHOUSE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                condition = (only or {}).get(table, "true")
                self._connection.execute(
                    f"CREATE TABLE {table} AS SELECT * FROM '{source}' WHERE {condition}"
                )

    def query(self, sql: str) -> pa.Table:
        """Run a query against the warehouse, first materializing any SQL definitions it depends on."""
        for name in resolve_dependencies(sql, self._definitions):
            self._connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS {self._definitions[name]}"
            )
        return self.execute(sql)

    def execute(self, sql: str) -> pa.Table:
        """Run a query without resolving its dependencies."""
        return pa.table(self._connection.sql(sql))

    def frame(self, sql: str) -> pd.DataFrame:
        """Return the result of `query` as a pandas DataFrame."""
        return self.query(sql).to_pandas()

    def result(self, name: str) -> pa.Table:
        """Return all rows of the named SQL definition."""
        return self.query(f"SELECT * FROM {name}")


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns. Nulls sort first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_report_csv(folder: Path) -> list[dict[str, str]]:
    """Read the rows of a report's latest version, in part-file order."""
    rows = []
    for part_file in sorted(max(folder.iterdir()).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_columns(df: DataFrame) -> set[str]:
    """Run the query and return the columns used as hash partitioning keys in any shuffle."""
    partition_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", get_final_plan(df)
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(partition_keys)))


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def reference_predict(models: TreeModels, features: pd.DataFrame) -> pd.DataFrame:
    """Add `predicted_seconds` by traversing the trees of each row's store. Requires a column for each model feature."""
    nodes = {
        (node.store_key, node.tree, node.node): node for node in models.nodes.collect()
    }
    tree_ids = {tree_id for _, tree_id, _ in nodes}

    def get_leaf_value(row: dict, tree_id: int, node_id: int = 1) -> float:
        node = nodes[row["store_key"], tree_id, node_id]
        return (
            get_leaf_value(
                row, tree_id, 2 * node_id + (row[node.input] > node.threshold)
            )
            if node.input
            else node.value
        )

    rows = features.to_dict("records")
    return features.assign(
        predicted_seconds=[
            sum(get_leaf_value(row, tree_id) for tree_id in tree_ids) for row in rows
        ]
    )


def assert_kmeans_converged(points: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert that cluster labels are contiguous from 0 and each point is assigned to its nearest centroid."""
    num_clusters = min(k, len(np.unique(points.round(9), axis=0)))
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(points)), labels]
        <= squared_distances.min(axis=1) + 1e-6
    ).all()


def standardize_columns(df: pd.DataFrame) -> np.ndarray:
    """Convert each column to z-scores. Constant columns become 0."""
    return ((df - df.mean()) / df.std(ddof=0).replace(0, np.inf)).to_numpy()


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert equality on the columns of `actual`, ignoring row order. Its leading columns must form a unique key."""
    columns = list(actual.columns)
    left, right = (
        df[columns].sort_values(columns).reset_index(drop=True)
        for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        left, right, check_dtype=False, check_names=False, check_exact=False, rtol=1e-9
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within `tolerance`."""
    left, right = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert left.num_rows == right.num_rows

    float_columns = [
        field.name for field in left.schema if pa.types.is_floating(field.type)
    ]
    left, right = _in_order(left, float_columns), _in_order(right, float_columns)
    for name in left.column_names:
        if name in float_columns:
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name], right[name], rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif not left[name].equals(right[name]):
            pd.testing.assert_series_equal(
                left[name].to_pandas(),
                right[name].to_pandas(),
                check_exact=True,
                obj=name,
            )


def _in_order(table: pa.Table, float_columns: Sequence[str]) -> pa.Table:
    sort_keys = table.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(name, pc.round(table[name], 6))
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
