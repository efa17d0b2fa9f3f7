import os
from pathlib import Path

import pytest

from marketlens.session import build_session
from tests.marketplace import generate_marketplace, inject_nulls, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to catch timestamp arithmetic that does not use wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small marketplace dataset with nulls, duplicates, ties and unmatched keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_marketplace())


@pytest.fixture(scope="session")
def sparse_dir(tmp_path_factory):
    """Write the edge-case dataset with enough nulls that most columns are too sparse to clean."""
    return write_tables(
        tmp_path_factory.mktemp("sparse"), inject_nulls(generate_marketplace())
    )
