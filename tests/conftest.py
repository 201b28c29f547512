from __future__ import annotations

import os

import pytest
from sigwatch.operators.blocks import MIN_ROWS_SETTING
from sigwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use tiny blocks so that nearly every edge-case row is next to a block boundary.
        MIN_ROWS_SETTING: "2",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a realistic dataset with about 10,000 labelled rows."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of a realistic dataset with about 1,000 labelled rows."""
    return _data_folder("sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
