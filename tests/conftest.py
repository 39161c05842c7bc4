import os

import pytest

from tidepool.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("tidepool-tests", master="local[4]", shuffle_partitions=4)
    s.conf.set("spark.sql.session.timeZone", "UTC")
    s.sparkContext.setLogLevel("ERROR")
    yield s
