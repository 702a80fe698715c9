from __future__ import annotations

import os
from pathlib import Path

import pytest

from indexpanel.runtime import create_session
from tests.support import messy
from tests.support.tables import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "2000",
        # Use a large UTC offset with daylight saving time to verify that results are independent of the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_SAMPLES", "sf0.01").split(",")
)
def sample_dir(request, sample_root) -> str:
    """Directory of sample tables for one scale factor. Override with e.g. ``TEST_SAMPLES=sf0.001,sf0.1``."""
    return str(sample_root / request.param)


@pytest.fixture(scope="session", params=os.environ.get("TEST_SEEDS", "1").split(","))
def messy_dir(request, tmp_path_factory) -> str:
    """Directory of edge-case tables generated from a random seed. Override with e.g. ``TEST_SEEDS=2,3``."""
    return messy.populate_tables(
        InputTables(tmp_path_factory.mktemp("messy")), int(request.param)
    ).path


@pytest.fixture
def tables(tmp_path) -> InputTables:
    """Empty input tables for the test to populate."""
    return InputTables(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
