"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from patentloom import build_session
from tests.samples import EDGE_CASE_TABLES, generate_skewed_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so that small inputs still span multiple tasks."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def get_generated_folder(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(root, name))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory with a few thousand generated patents."""
    return get_generated_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory with 10x the data of `data_dir`, enough for estimates to show approximation error."""
    return get_generated_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory with a few hand-written records covering each kind of data quality issue."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory) -> str:
    """Directory with a few hundred random records, skewed toward a hot value in every column."""
    return write_tables(
        tmp_path_factory.mktemp("crowded"), **generate_skewed_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
