import os

import pytest

from geotally.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"
