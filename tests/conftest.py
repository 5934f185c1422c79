import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldwise.operators.joins import BROADCAST_LIMIT_SETTING
from foldwise.runtime import SESSION_SETTINGS
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master(os.environ.get("TEST_MASTER", "local[*]"))
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def get_sample_data_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny() -> Path:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> Path:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(tiny, tmp_path_factory) -> Path:
    """The `tiny` tables with additional missing values, duplicates and edge-case rows."""
    return write_dirty_tables(tiny, tmp_path_factory.mktemp("rough"), n_files=1)


@pytest.fixture(scope="session")
def restored(tiny, tmp_path_factory) -> Path:
    """The same rows as `rough`, shuffled and split across several files."""
    return write_dirty_tables(tiny, tmp_path_factory.mktemp("restored"), n_files=3)


@pytest.fixture
def without_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
