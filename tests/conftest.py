"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from orderweir.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a DST time zone that exposes reliance on UTC."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("orderweir-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
