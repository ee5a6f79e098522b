"""Sample landing tables augmented with nulls, duplicates and edge-case rows.

All malformed strings and secrets in this module are synthetic test data.
"""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

_NON_NULL_COLUMNS = {
    *("line_id", "file_id", "action_id", "account_id", "source_file", "feed_name"),
    *("landed_at", "fetched_at", "acted_at"),
}
_INVALID_JSON_OBJECTS = [
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    "[{}]",
    "{'a': 1}",
    "null",
    "7",
    '"{}"',
    '{"a": {',
]
_ATTACKER_IP = "203.0.113.66"
_LONG_STRING = "x" * 300


def _make_flow_log(*flow_tuples: str | None) -> dict:
    groups = [
        None,
        {"rule": "r", "flowTuples": None},
        {"flowTuples": list(flow_tuples)},
    ]
    flows = [None, {"flowGroups": groups}]
    record = {"time": "2026-03-30T10:00:00Z", "flowRecords": {"flows": flows}}
    return {"records": [None, record | {"targetResourceID": "/subscriptions/"}, record]}


def _make_compute_api_call(**overrides: object) -> dict:
    defaults = {"eventSource": "ec2.aws.example", "recipientAccountId": "000000000001"}
    return defaults | {"eventTime": "2026-03-31T22:00:00Z"} | overrides
