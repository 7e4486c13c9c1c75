from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from panelcast import build_session
from panelcast.sources.outputs import create_small_table
from panelcast.workspace import Limits, Workspace
from tests.sessions import TINY_LIMITS, sharing_stages
from tests.tables import write_corrupted_copy, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, so favour fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Start Spark from a temporary directory so Python workers can't import the package, as on a cluster without it.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    return write_corrupted_copy(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def estimates() -> dict:
    return {}


@pytest.fixture
def shared_stages(estimates) -> Iterator[None]:
    with sharing_stages(estimates):
        yield


@pytest.fixture(params=[Limits(), TINY_LIMITS], ids=["simple plan", "spread plan"])
def workspace(spark, request) -> Workspace:
    return Workspace(spark, request.param)


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_table(spark, rows, schema)
