"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linkrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def dump_frame(spark, lines, file_path="dumps/a.xml"):
    """A dump_lines frame from a list of lines (or (path, line) pairs)."""
    rows = []
    for offset, item in enumerate(lines):
        path, line = item if isinstance(item, tuple) else (file_path, item)
        rows.append((path, offset, line))
    return spark.createDataFrame(rows, "file_path string, line_offset bigint, line string")


def normalise(value):
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple(
        (0, round(v[1], 6)) if isinstance(v, tuple) and len(v) == 2 and v[0] == "f"
        else (1, repr(v)) for v in row
    )


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    """Compare two row lists as multisets (or in order), floats within ``rel``."""
    a = [tuple(normalise(v) for v in r) for r in actual]
    e = [tuple(normalise(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for x, y in zip(a, e):
        assert _close(x, y, rel), (x, y)


def _close(u, v, rel) -> bool:
    if isinstance(u, tuple) and len(u) == 2 and u[0] == "f":
        return (isinstance(v, tuple) and len(v) == 2 and v[0] == "f"
                and math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-12))
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(p, q, rel) for p, q in zip(u, v))
    return u == v
