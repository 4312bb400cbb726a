from __future__ import annotations

import math
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from coilcast.llm import segments
from coilcast.llm.corpus import read_table
from tests.support.compare import settings


def test_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(segments, "SLICE_BYTES", 4)
    texts = [b"", b"ab", b"cd", b"a long one", b"", b"e"]
    slices = [
        chunk.to_pylist() for chunk in segments.iter_bounded_slices(pa.array(texts))
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]
