import os
from pathlib import Path

import pytest

from cytotally.session import build_session
from tests.support.datasets import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "cytotally tests",
        {"spark.master": "local[*]", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data():
    """Root directory of the full-sized datasets. Not required by tests that build their own rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def trial_dir(test_data):
    """Directory of the smallest full-sized dataset."""
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with many edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["awkward_dir", "trial_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
