import importlib
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
build_session = importlib.import_module("bourse.session").build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", shuffle_partitions=8, app="bourse-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01 and sf0.1 landing zones."""
    return os.environ["TEST_DATA_DIR"]
