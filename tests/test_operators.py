"""Tests comparing the generic operators with brute-force results on random data with a hot key."""

import ipaddress
import random
import re
from itertools import accumulate

import pytest
from watchfloor.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable

KEYS = ["hot"] * 6 + ["a", "b", "z"]


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture(autouse=True)
def many_tasks(configure):
    """Disable AQE partition coalescing so that groups span partitions even in small shuffles."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    if request.param == "shuffled":
        configure(BROADCAST_LIMIT_SETTING, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)


def _count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by the exchanges in an executed plan."""
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        _count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_lookup_broadcasts_only_within_size_limit(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 10_000)
    assert LookupTable.of(
        spark.range(5).selectExpr("repeat('x', 100) AS v")
    ).fits_broadcast
    assert not LookupTable.of(
        spark.range(5).selectExpr("repeat('x', 5000) AS v")
    ).fits_broadcast
    assert LookupTable.of(spark.range(0)).is_empty
