import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from gatewatch.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app_name="gatewatch-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


def tables_at(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)
