import os
import tempfile

import pytest

from keytally.session import build_session, use_checkpoint_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "keytally-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        use_checkpoint_dir(session, tempfile.mkdtemp(prefix="keytally-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root()), "odd")
    return path


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="keytally-test-")
