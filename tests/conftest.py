"""Fixtures for the shared Spark session, sample tables and per-test input tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.tables import SCHEMAS, table_location
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        help="check results on this folder of TEST_DATA_DIR instead of the small ones",
    )


def data_folder(request, default_scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(
        Path(
            os.environ["TEST_DATA_DIR"],
            request.config.getoption("--scale", None) or default_scale,
        )
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Use four cores and retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ledgerloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Sample tables of about 500 companies, enough to train and evaluate the models."""
    return data_folder(request, "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(request, spark, tmp_path_factory) -> str:
    """Sample tables with edge-case rows appended."""
    source_dir = data_folder(request, "sf0.001")
    tables = {
        name: [
            tuple(row.values())
            for row in pq.read_table(table_location(source_dir, name)).to_pylist()
        ]
        + EDGE_CASE_ROWS.get(name, [])
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("rough"), **tables)


@pytest.fixture
def tables(spark, tmp_path):
    """Factory that writes input tables from tuples and returns their directory. Omitted tables are empty."""
    return lambda **rows: write_tables(tmp_path / "input", **rows)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
