from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.archive_data import write_downloads
from tests.sample_data import write_edge_case_tables, write_lines
from wattloom.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with its own DST transitions to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxMetadataStringLength": "1000",
        # On tiny inputs the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
    }
    session = create_local_session("*", "wattloom-tests", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    """Directory with the tiny dataset plus synthetic markets and runs that cover edge cases."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), tiny_dir, keep_given=True
    )


@pytest.fixture(scope="session")
def built_dir(tiny_dir, tmp_path_factory) -> str:
    """Directory with only the synthetic edge-case markets and runs."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("built"), tiny_dir, keep_given=False
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return write_lines(tmp_path_factory.mktemp("empty"), tiny_dir, {})


@pytest.fixture(scope="session")
def downloads_dir(small_dir, tmp_path_factory) -> str:
    """Directory with the small dataset's ZIP downloads plus corrupt and malicious archives."""
    return write_downloads(tmp_path_factory.mktemp("downloads"), small_dir)
