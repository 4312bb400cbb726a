from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(params=["odd_corpus", "sample_dir", "empty_corpus"])
def corpus(request) -> str:
    """Return the directory of the edge-case, sample or empty corpus tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
