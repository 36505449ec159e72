"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from countyworks.session import build_session
from countyworks.sinks.warehouse import Warehouse
from tests.support.tables import write_dirty_copy, write_tables

# The optional "odd" dataset is sf0.01 with nulls, duplicate rows and duplicate keys.
# Set TEST_DATASETS to other subdirectories of TEST_DATA_DIR for a longer run.
BASE_DATASET = "odd" if Path(os.environ["TEST_DATA_DIR"], "odd").is_dir() else "sf0.01"
DATASETS = os.environ.get("TEST_DATASETS", f"{BASE_DATASET},awkward").split(",")


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks once, as on a cluster.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "6g",
        # A large UTC offset exposes jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_location(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=DATASETS)
def location(request, data_root, tmp_path_factory) -> str:
    """Return a directory of all input tables, either unchanged or with nulls, ties, duplicates and county skew added."""
    if request.param == "awkward":
        return write_dirty_copy(
            data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
        )
    return str(data_root / request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Build an input directory from rows keyed by table name. Omitted columns are null and omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
