import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _build_session(**kwargs):
    from fxstar.session import build_session
    return build_session(**kwargs)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fxstar-tests-")
    session = _build_session(master="local[8]", app_name="fxstar-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra={"spark.fxstar.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fxstar-run-")
