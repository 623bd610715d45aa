"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from forecourt import build_session
from forecourt.models.trees import PRESET_ENV_VAR
from forecourt.runtime import CHECKPOINT_SETTING
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def compact_trees() -> Iterator[None]:
    """Default to the compact preset so that jobs train small tree ensembles."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(PRESET_ENV_VAR, "compact")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch dates mistakenly computed in the session time zone.
        "spark.sql.session.timeZone": "Asia/Singapore",
    }
    session = build_session("local[*]", conf)
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, tiny_dir) -> str:
    return odd_tables.build(tmp_path_factory.mktemp("odd"), tiny_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
