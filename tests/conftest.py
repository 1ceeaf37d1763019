"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfshift import build_session
from shelfshift.operators import holdings, ordered, skew
from tests.messy import generate_messy_tables
from tests.support import DataSet, check_stored_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            # Hadoop does not report bytes read for vectored reads of local files.
            "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the sample dataset at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return DataSet(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Generate a small dataset with many conflicts and edge cases, seeded by MESSY_SEED."""
    tables = generate_messy_tables(int(os.environ.get("MESSY_SEED", "1")))
    return DataSet.write(tmp_path_factory.mktemp("messy"), **tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return DataSet.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def data(request, monkeypatch):
    """Parametrize a test over all datasets.

    For the messy dataset, lower the skew thresholds so that a few rows make a hot key, and check
    the query plan of every materialized step, including those in write and streaming jobs.
    """
    if request.param == "messy":
        check_stored_plans(request.getfixturevalue("spark"), monkeypatch)
        monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 2)
        monkeypatch.setattr(skew, "TILE_ROWS", 2)
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that builds a dataset from rows per table. Omitted tables are empty."""
    return lambda **tables: DataSet.write(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def walks(monkeypatch) -> Mock:
    """Spy on ``_walk_blocks`` to count the passes needed to resolve holdings."""
    monkeypatch.setattr(holdings, "_walk_blocks", Mock(wraps=holdings._walk_blocks))
    return holdings._walk_blocks
