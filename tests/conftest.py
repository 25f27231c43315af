import os
from pathlib import Path

import pytest

from brookmill.session import build_session
from tests.awkward import EDGE_CASE_ROWS
from tests.support import Dataset, TopicFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The test data spans this time zone's daylight saving transition, which must not affect any result.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def generated():
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Dataset.build(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset.build(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(spark, tmp_path):
    return TopicFolder(spark, tmp_path)


@pytest.fixture
def path(tmp_path):
    """Return a function that builds a path string under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
