"""Tests for the scalar functions. The malformed strings are synthetic test data."""

import ipaddress
import random
from datetime import datetime

import pytest
from watchfloor.functions import text, values
from watchfloor.functions.sql import literal


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "100\\% _",
        "a\nb",
        "接続",
        0.1,
        -(2**40),
        True,
        None,
    ],
)
def test_literal_preserves_value(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_literal_treats_naive_datetime_as_utc(spark):
    naive_literal = literal(datetime(1970, 1, 2))
    assert (
        spark.range(1).selectExpr(f"unix_seconds({naive_literal})").first()[0] == 86_400
    )


def _random_address_string(rng: random.Random) -> str:
    if rng.random() < 0.4:
        address = ipaddress.IPv4Address(rng.getrandbits(32))
        address_str = str(address)
    else:
        groups = [rng.getrandbits(rng.choice([0, 0, 0, 0, 4, 9, 16])) for _ in range(8)]
        address = ipaddress.IPv6Address(":".join(f"{group:x}" for group in groups))
        mixed_notation = (
            f"{address.exploded[:30]}{ipaddress.IPv4Address(address.packed[12:])}"
        )
        address_str = rng.choice(
            [address.compressed, address.exploded.upper(), mixed_notation]
        )
    if rng.random() < 0.3:
        position = rng.randrange(len(address_str))
        address_str = (
            address_str[:position]
            + rng.choice(["", ":", "::", ".", "0", "g"])
            + address_str[position + 1 :]
        )
    cidr_suffix = rng.choice(["", f"/{rng.randint(0, address.max_prefixlen + 2)}"])
    return address_str + cidr_suffix
