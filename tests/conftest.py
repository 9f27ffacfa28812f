"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import pytest

from tasteloom.session import build_session
from tests.datasets import write_edge_case_dataset, write_planted_dataset


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Provide a Spark session. Autouse because even building a table from a schema requires one."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with build_session("tasteloom tests", settings) as session:
        yield session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    return write_planted_dataset(tmp_path_factory.mktemp("planted"))
