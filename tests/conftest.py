import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from pricewise.session import spark_session


@pytest.fixture(scope="session")
def spark():
    s = spark_session("local[*]", app_name="pricewise-tests", shuffle_partitions=8, driver_memory="8g")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricewise-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pricewise-case-")
