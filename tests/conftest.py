"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from watchfloor.catalog import Catalog
from watchfloor.session import session_builder


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("watchfloor tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone; this one has a DST change in the data.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    return Catalog(spark, tmp_path / "catalog")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoints")


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_values = {}

    def set_option(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
