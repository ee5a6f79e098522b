"""Match network flows against threat indicators."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from watchfloor.functions.sql import between, named_aggregates
from watchfloor.intel.indicators import filter_active
from watchfloor.operators.networks import NETWORK_COLUMNS, NetworkIndex

LOOKBACK_DAYS = 30

_INDICATOR_COLUMNS = (
    "ioc_id",
    "ioc_value",
    "feed_name",
    "threat_category",
    "confidence_score",
    "malware_family",
    "dest_port",
    "is_network_range",
)


def build_indicator_index(indicators: DataFrame, now: datetime) -> NetworkIndex:
    """Build a network index of the indicators active at ``now``."""
    return NetworkIndex(
        filter_active(indicators, now).selectExpr(*NETWORK_COLUMNS, *_INDICATOR_COLUMNS)
    )


def filter_recent_flows(
    flows: DataFrame, now: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep flows that landed in the lookback window ending at ``now``, regardless of event time."""
    return flows.filter(between("landed_at", now - timedelta(days=lookback_days), now))


def match_flows(flows: DataFrame, indicators: NetworkIndex) -> DataFrame:
    """Return one row per flow, endpoint and indicator that contains the endpoint's address.

    An indicator with a port matches only flows to that port. A single address is treated as a
    network with a full-length prefix, so exact and CIDR matches share one join and one scan.
    """
    endpoints = flows.selectExpr(
        "*", "explode(array('src', 'dst')) AS matched_direction"
    ).selectExpr("*", "if(matched_direction = 'src', src_ip, dst_ip) AS matched_ip")
    return (
        indicators.join(endpoints, "matched_ip")
        .filter("dest_port IS NULL OR dest_port = dst_port")
        .selectExpr(
            "* EXCEPT (matched_ip)",
            "if(is_network_range, 'cidr', 'exact') AS match_type",
        )
    )


def summarize_matched_addresses(matches: DataFrame) -> DataFrame:
    """Return the alert count and highest confidence score for each matched ``address``."""
    address_expr = "if(matched_direction = 'src', src_ip, dst_ip) AS address"
    alert_count_expr = "count(DISTINCT struct(instance_uid, ioc_id))"
    return (
        matches.selectExpr("*", address_expr)
        .groupBy("address")
        .agg(
            *named_aggregates(
                alert_count=alert_count_expr, confidence_score="max(confidence_score)"
            )
        )
    )
