"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
extracts; tests that need an extract are skipped when it is unset.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["src_procedures", "src_readmissions", "src_patients", "column_mappings",
          "value_mappings", "contract_rules"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortkit-tests-")
    session = (SparkSession.builder.master("local[4]").appName("cohortkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def folder(data_dir):
    """The sf0.01 extract."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def con(folder):
    """DuckDB with one view per registry table of the sf0.01 extract."""
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


def plain(v):
    """Python value of a DuckDB or Spark cell in a comparable form."""
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_equal(actual, expected, tol=1e-9):
    """Compare two lists of tuples as multisets, floats within ``tol``."""
    def norm(v):
        if isinstance(v, float):
            return ("f", round(v / tol) * tol if v == v else "nan")
        return ("v", v)
    def key(r):
        return tuple((x is None, str(type(x)), str(x)) for x in r)
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for x, y in zip(ra, re):
            if isinstance(x, float) and isinstance(y, float):
                assert (x != x and y != y) or abs(x - y) <= tol * max(1.0, abs(y)), (ra, re)
            else:
                assert x == y, (ra, re)
