from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.sources.loads import LOAD_ROWS_SETTING
from riskloom.workspace import CHECKPOINT_SETTING
from tests.made_up import write_edge_case_tables, write_tables

# Lower the per-task and per-batch row limits so that small test datasets exercise the hot-key and
# backlog code paths.
SMALL_BATCH_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "40",
    LOAD_ROWS_SETTING: "450",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the time zone, so use one far from UTC with daylight saving time.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_slices(configure) -> None:
    for key, value in SMALL_BATCH_SETTINGS.items():
        configure(key, value)


@pytest.fixture(params=["whole", "sliced"])
def either_slicing(request) -> None:
    if request.param == "sliced":
        request.getfixturevalue("small_slices")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "unruly", "empty"])
def data_dir(request) -> str:
    """Parametrize over realistic sample tables, edge-case tables with hot-key slicing, and empty tables."""
    if request.param == "unruly":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(f"{request.param}_dir")
