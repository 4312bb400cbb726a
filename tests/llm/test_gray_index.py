from __future__ import annotations

import numpy as np

from coilcast.llm import gray_index


def random_fingerprints(count: int) -> np.ndarray:
    return (
        np.random.default_rng(0)
        .integers(2**64, size=count, dtype=np.uint64)
        .view(np.int64)
    )


def test_larger_corpus_uses_longer_keys_to_reduce_candidate_pairs():
    corpus_sizes = (0, 10**8, 10**10, 10**11)
    assert [gray_index.choose_key_block_count(size, 4) for size in corpus_sizes] == [
        2,
        2,
        3,
        4,
    ]
    fingerprints = random_fingerprints(200_000)

    def count_candidate_pairs(n_key_blocks: int) -> int:
        masks = gray_index.build_block_masks(4, n_key_blocks)
        bucket_sizes = (
            np.unique(fingerprints & mask, return_counts=True)[1] for mask in masks
        )
        return sum((size * (size - 1) // 2).sum() for size in bucket_sizes)

    assert (
        count_candidate_pairs(2)
        > 20 * count_candidate_pairs(3)
        > 100 * count_candidate_pairs(4)
    )
