"""Shared fixtures: one local Spark session and DuckDB connections over the
test tables. The folder holding sf0.001, sf0.01 and sf0.1 comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from brigade.model import RAW_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


def data_dir(name: str) -> str:
    return f"{data_root()}/{name}"


def scale_dirs() -> list[str]:
    """Small scales plus the copy with NULLs and repeated keys, where present."""
    names = ["sf0.001", "sf0.01"]
    if os.path.isdir(data_dir("odd")):
        names.append("odd")
    return names


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("brigade-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brigade-test-ckpt-"))
    yield session
    session.stop()


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of a scale as a view."""
    if scale not in _DUCK:
        con = duckdb.connect()
        for spec in RAW_TABLES:
            path = f"{data_dir(scale)}/{spec.name}.parquet"
            con.execute(f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[scale] = con
    return _DUCK[scale]
