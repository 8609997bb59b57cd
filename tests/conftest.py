import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def build(**kw):
    from estatespark.session import build_session
    return build_session(**kw)


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="estatespark-test-")
    session = build(master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(folder, "checkpoints"),
                                   "estatespark.output.dir": os.path.join(folder, "out")})
    yield session
    session.stop()
