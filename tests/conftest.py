import os
import tempfile

import pytest

from precis.session import build_session


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale's tables, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="precis-tests-")
    session = build_session("local[4]", "precis-tests", 8,
                            {"spark.checkpoint.dir": work, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
