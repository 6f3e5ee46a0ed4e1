import os
import tempfile

import pytest

from leadlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="leadlens-tests-")
    session = build_session(
        master="local[*]", app_name="leadlens-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{work}/checkpoints",
               "spark.sql.warehouse.dir": f"{work}/warehouse",
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    """The sf0.01 table folder."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    """The small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="leadlens-out-")
