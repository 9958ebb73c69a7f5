"""Fixtures for all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from casesift.session import build_session
from tests.awkward import write_edge_case_tables


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session(
        "local[*]",
        settings | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_tables), data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Split ordered tables into four-row slices so that small inputs exercise carry-over between slices."""
    monkeypatch.setattr("casesift.operators.ordered.SLICE_BITS", 2)
