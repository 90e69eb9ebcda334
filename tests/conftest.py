import os
from pathlib import Path

import pytest

from brasa.session import build_session, checkpoint_dir


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "brasa-tests", 8)
    checkpoint_dir(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_root("sf0.01")
