"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from tests import odd_shop
from tests.support import create_local_session, get_sample_folder, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), **odd_shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
