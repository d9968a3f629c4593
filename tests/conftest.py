from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from panelforge.session import build_session

    s = build_session("panelforge-tests", master="local[4]", shuffle_partitions=4, driver_memory="6g")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_root():
    from helpers import data_root

    return data_root("sf0.01")


@pytest.fixture(scope="session")
def tiny_root():
    from helpers import data_root

    return data_root("sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="panelforge-test-")
