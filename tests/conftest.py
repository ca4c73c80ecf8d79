"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventide-tests-")
    session = build_session("local[4]", app_name="eventide-tests", shuffle_partitions=4,
                            conf={"spark.driver.memory": "4g",
                                  "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                  "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con
