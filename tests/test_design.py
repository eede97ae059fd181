"""Scoring with a DesignSpec and listing its terms have low per-row overhead."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_final_plan, to_sorted_tuples
from ticketrail.models.design import DesignSpec

DESIGN = DesignSpec({}, ["items"], classes=2, labor=())


@pytest.fixture
def orders(spark: SparkSession) -> DataFrame:
    rows = [
        (1, order_id, 3, time_class, {"FRY": 0.5})
        for order_id, time_class in enumerate([0, 1, 1, None])
    ]
    return spark.createDataFrame(
        rows,
        "store_key long, id int, items int, time_class int, labor map<string, double>",
    )


def test_score_does_not_copy_weights_per_row(
    spark: SparkSession, orders: DataFrame
) -> None:
    models_df = spark.sql(
        "SELECT 1L AS store_key, array(100D, 1D, 2D, 3D, 4D, 5D, 6D, 8D) AS weights"
    )
    scored_df = DESIGN.score(orders, models_df, "seconds")
    assert "slice" not in get_final_plan(scored_df)
    assert to_sorted_tuples(scored_df, "id", "seconds") == [
        (0, 128),
        (1, 167),
        (2, 167),
        (3, 104),
    ]


def test_rows_are_deduplicated_before_collecting_classes(orders: DataFrame) -> None:
    terms_df = DESIGN.own_terms(orders)
    assert (
        " HashAggregate"
        in get_final_plan(terms_df).rpartition("ObjectHashAggregate")[2]
    )
    assert [(row.labor_terms, sorted(row.classes)) for row in terms_df.collect()] == [
        (["FRY"], [0, 1])
    ]
