import os
import tempfile

import pytest

from specguard.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="specguard-test-ckpt-")
    s = build_session("local[*]", 8, {"spark.checkpoint.dir": ckpt})
    yield s
    s.stop()
