from __future__ import annotations

import os
import tempfile

import pytest

from callsift.session import local_session

def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)

@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="callsift-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callsift-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")

@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")
