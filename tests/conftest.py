import os
import tempfile

import pytest

from passline.session import local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="passline-test-")
    s = local_session(cores=4, shuffle_partitions=4, app="passline-tests", checkpoint_dir=f"{work}/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
