"""Builders for raw test telemetry. All hosts, users, addresses and secrets are synthetic."""

from datetime import datetime
from watchfloor.intel.feeds import RAW_INDICATOR_SCHEMA
from watchfloor.normalize.hosts import normalize_host_events
from watchfloor.normalize.silver import silver_rows

FLOW_SCHEMA = """
    provider string, source_id bigint, seq int, landed_at timestamp, event_time timestamp,
    account_id string, region string, instance_uid string, vpc_uid string, src_ip string,
    src_port int, dst_ip string, dst_port int, protocol_num int, flow_direction string,
    action string, packets bigint, bytes bigint"""


def make_config_item(
    resource_type: str, resource_id: str, captured_at: datetime | None, **overrides
) -> dict:
    """Build an AWS Config item for the default test account.

    Pass ``resource_type`` without the ``AWS::EC2::`` prefix.
    """
    return {
        "awsAccountId": "000000000001",
        "resourceType": f"AWS::EC2::{resource_type}",
        "resourceId": resource_id,
        "configurationItemStatus": "OK",
        "configurationItemCaptureTime": captured_at and captured_at.isoformat(),
    } | overrides
