"""Helpers for size-bounded slicing of Arrow arrays and segmented sums over flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def iter_bounded_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Slice non-null ``texts`` so each slice exceeds ``SLICE_BYTES`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // SLICE_BYTES)) + 1
    return (texts[start:stop] for start, stop in pairwise([0, *boundaries, len(texts)]))


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` over consecutive segments of the given ``sizes``, which may be 0."""
    prefix_sums = np.concatenate([[0], values.cumsum(dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(sizes)], prepend=0)
