"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from plaudit.session import build_session
from plaudit.sources.tables import REVIEW_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    scratch = tempfile.mkdtemp(prefix="plaudit-tests-")
    session = build_session(
        "local[*]", app_name="plaudit-tests", shuffle_partitions=8, extra=extra
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="plaudit-test-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in REVIEW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'")
    return con


def normalize(rows) -> list[tuple]:
    """Rows as sortable tuples; floats to 9 significant digits, NaN as a tag, lists as tuples."""
    def value(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else float(f"{v:.9g}")
        if isinstance(v, list):
            return tuple(value(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, value(x)) for k, x in v.items()))
        return v

    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)
