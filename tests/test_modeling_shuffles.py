"""Rows containing every labor variable are wide, so the modeling jobs shuffle as few of them as possible."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_warehouse import write_edge_case_warehouse
from tests.support import FEW_TREES_SETTINGS, get_shuffle_columns
from ticketrail.flows.modeling import Modeling
from ticketrail.keys import STORE_DAY_KEYS
from ticketrail.sources.buckets import BucketSpec


@pytest.fixture(scope="module")
def flow(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Modeling:
    flow = Modeling.open(
        spark,
        write_edge_case_warehouse(tmp_path_factory.mktemp("warehouse")),
        FEW_TREES_SETTINGS,
    )
    flow.kitchen.buckets = BucketSpec(STORE_DAY_KEYS, 3)
    return flow


def test_slot_inputs_preserve_store_day_partitioning(flow: Modeling) -> None:
    assert flow.slot_inputs.count() == flow.slot_percentiles.count() > 0
    assert (
        get_shuffle_columns(flow.slot_inputs.groupBy(*STORE_DAY_KEYS).count()) == set()
    )
