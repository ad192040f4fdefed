"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
build_session = __import__("touchline.session", fromlist=["build_session"]).build_session


def data_root() -> Path:
    """Folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``, from ``TEST_DATA_DIR``."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return Path(value)


def table_dirs() -> list[str]:
    """The small table folders the comparisons run over, odd copy included when present."""
    root = data_root()
    names = ["sf0.001", "sf0.01", "odd"]
    return [str(root / n) for n in names if (root / n).exists()]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="touchline-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-tests-"))
    yield session
    session.stop()


def feed_table_dirs() -> list[str]:
    """Table folders for delivery checks: the small ones plus sf0.1, whose landing table has the most odd files."""
    root = data_root()
    return table_dirs() + ([str(root / "sf0.1")] if (root / "sf0.1").exists() else [])
