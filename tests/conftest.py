"""Shared fixtures: one local session for the whole run and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from ``TEST_DATA_DIR``.  The
session gets its own shared folder for checkpoints and written tables, as a cluster
would name in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from gridpulse.session import local_session

TABLES = ["readings", "sensor_messages", "sensor_samples", "devices", "trips", "zones"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("gridpulse-tests", cores=8, checkpoint_dir=f"{scratch}/shared")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    from gridpulse.session import shared_dir
    return shared_dir(spark)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per table over the same Parquet files, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
