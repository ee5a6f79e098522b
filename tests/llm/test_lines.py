"""Tests for line deduplication and its minimal perfect hash."""

import numpy as np
import pytest
from watchfloor.llm.perfect_hash import CountShard

BROADCAST_MODES = pytest.mark.parametrize(
    "broadcast_bytes", [2**26, -1], ids=["broadcast", "routed"]
)


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_count_shard_builds_minimal_perfect_hash(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size + 1000, 2), np.uint64)
    shard = CountShard.build(keys[:size], np.arange(size) + 2)
    assert sorted(shard.slots(keys[:size])) == list(range(size))
    assert shard.lookup(keys).tolist() == [*range(2, size + 2), *[0] * 1000]
    assert sum(array.nbytes for array in vars(shard).values()) < 13 * size + 100
