import os

import pytest

from cardspend.session import build_session


@pytest.fixture(scope="session")
def spark():
    # stored intermediates go under spark.checkpoint.dir when the environment
    # names one; otherwise the library picks a fresh local folder
    session = build_session("local[4]", app_name="cardspend-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def tmp_folder(tmp_path):
    return str(tmp_path)
