from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import odd_plant
from tests.support.local_spark import build_local_session
from tests.support.plain_plant import PlainPlant


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return str(odd_plant.build_dataset(tmp_path_factory.mktemp("odd_plant")))


@pytest.fixture(scope="session")
def odd(odd_dir) -> PlainPlant:
    return PlainPlant(odd_dir)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
