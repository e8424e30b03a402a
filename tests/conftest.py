import os
import tempfile

import pytest

from ledgerscope.plans.settings import AS_OF_VARIABLE
from ledgerscope.session import build_session
from tests.oracle import AS_OF


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets (TEST_DATA_DIR, required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    os.environ[AS_OF_VARIABLE] = AS_OF
    session = build_session("local[*]", app_name="ledgerscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
