import os

import pytest

from sitecorpus.runtime import skew
from sitecorpus.runtime.session import get_session, session_settings
from tests.awkward import TABLES
from tests.support import Tables, write_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "3g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


def _load_sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample():
    """Load the sample tables at the medium scale factor."""
    return _load_sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return _load_sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force every job to use its code path for tables too large to broadcast."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "TASK_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
