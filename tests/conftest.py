"""Session-scoped fixtures for a local Spark session and synthetic market data."""

import pytest

from tests.markets import write_market_data
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("market"))
    write_market_data(spark, path)
    return path
