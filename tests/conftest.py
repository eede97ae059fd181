"""Shared pytest fixtures for the Spark session and test warehouses."""

import functools
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    FEW_TREES_SETTINGS,
    Configure,
    Result,
    DuckDbWarehouse,
    get_data_dir,
)
from ticketrail.cli import all_jobs
from ticketrail.flows.base import Flow
from ticketrail.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "ticketrail tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def shared_flows() -> Iterator[None]:
    """Cache flows so jobs with the same warehouse and settings reuse intermediate tables, speeding up the suite."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Flow, "open", classmethod(functools.cache(Flow.open.__func__)))
        yield


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Configure]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the eight-store warehouse path, preferring the variant with extra nulls and duplicates if available."""
    return (
        get_data_dir("odd")
        if Path(get_data_dir("odd")).exists()
        else get_data_dir("sf0.01")
    )


@pytest.fixture(scope="session")
def sample_sql(sample: str) -> DuckDbWarehouse:
    """Open the sample warehouse in DuckDB."""
    return DuckDbWarehouse(sample)


@pytest.fixture(scope="session")
def small() -> str:
    """Return the two-store warehouse path."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_sql(small: str) -> DuckDbWarehouse:
    """Open the small warehouse in DuckDB."""
    return DuckDbWarehouse(small)


@pytest.fixture(scope="session")
def result(spark: SparkSession, sample: str) -> Result:
    """Return a function that runs a named job on the sample warehouse and caches its output as a pandas DataFrame."""
    return functools.cache(
        lambda job_name: all_jobs()[job_name](spark, sample, FEW_TREES_SETTINGS)
        .toArrow()
        .to_pandas()
    )
