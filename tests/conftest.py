"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from examlake.runtime import session_builder
from examlake.sources.dataset import Dataset
from tests.building import write_edge_case_dataset, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A shared local SparkSession. Its half-hour UTC offset and DST expose any dependence on the session time zone."""
    session = (
        session_builder("examlake-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    """A small edge-case dataset with many ties, nulls, duplicates and boundary values."""
    return Dataset(
        spark, write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=2)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """A dataset whose tables have no rows."""
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def large(spark, data_root) -> Dataset:
    """The sf0.1 sample dataset, which is large enough for statistical checks."""
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
