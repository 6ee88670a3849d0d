"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hamsieve.session import build_session
from hamsieve.sources.schemas import TABLES
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import connect

SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("hamsieve-tests", "local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> str:
    """Write the smallest sample tables with edge-case rows appended and return their directory."""
    folder = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        edge_cases = [
            dict(zip(sample.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
        )
        pq.write_table(combined, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def larger_tables(data_root) -> str:
    """Return the directory of sample tables large enough for meaningful held-out accuracy."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def duck(tables):
    return connect(tables)
