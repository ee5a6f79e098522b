"""Tests for benchmark decontamination: fingerprints, the Hamming index and flagging."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import random_words
from watchfloor.llm.batches import shingle_hashes
from watchfloor.llm.decontamination import window_fingerprints
from watchfloor.llm.hamming import HammingIndex
from watchfloor.llm.queries import benchmark_contamination

BENCHMARK_ITEMS = [random_words(size, seed=size) for size in (5, 14, 15, 60, 300)]


def brute_force_max_cosines(
    texts: list[list[str]], items: list[list[str]]
) -> dict[tuple[int, int], float]:
    """Return the maximum cosine similarity per (text, item) pair by checking every offset."""

    def count_shingles(words: list[str]) -> Counter:
        return Counter(zip(*(words[offset:] for offset in range(5))))

    shingles_by_item = [count_shingles(item) for item in items]
    max_cosines = {}
    doc_freq = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )

    def cosine_similarity(window: Counter, item_shingles: Counter) -> float:
        idf = {
            s: math.log1p(len(items) / (doc_freq[s] if s in item_shingles else 1))
            for s in window | item_shingles
        }
        window_vec, item_vec = (
            [counts[s] * idf[s] for s in idf] for counts in (window, item_shingles)
        )
        return (
            math.sumprod(window_vec, item_vec)
            / math.hypot(*window_vec)
            / math.hypot(*item_vec)
        )

    for text_id, text in enumerate(texts):
        for item_id, (item, item_shingles) in enumerate(zip(items, shingles_by_item)):
            if count_shingles(text) & item_shingles:
                offsets = range(5 - len(item), len(text) - 4)
                windows = (text[max(start, 0) : start + len(item)] for start in offsets)
                max_cosines[text_id, item_id] = max(
                    cosine_similarity(count_shingles(window), item_shingles)
                    for window in windows
                )
    return max_cosines


def test_window_fingerprints_match_bitwise_majority_vote():
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    word_hashes[1000:2000] = word_hashes[0]
    bits = np.unpackbits(shingle_hashes(word_hashes, 2).view(np.uint8)).reshape(-1, 64)
    for size, fingerprints in window_fingerprints(
        word_hashes, [2, 15, 256, 257, 700, 6000]
    ).items():
        votes = (
            bits[start : start + size - 1].sum(axis=0)
            for start in range(len(word_hashes) - size + 1)
        )
        assert fingerprints.tolist() == [
            np.packbits(2 * n > size - 1).view(np.uint64)[0] for n in votes
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = np.packbits(rng.random((4000, 64)) < (radius + 1) / 64).view(np.uint64)
    queries = np.tile(fingerprints, 20) ^ flip_masks
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert (
        HammingIndex(fingerprints, radius).search(queries).tolist() == expected.tolist()
    )
