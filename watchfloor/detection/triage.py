"""Analyst triage queries, evaluated in bulk across all network alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from watchfloor.detection.alerts import ALERT_ID
from watchfloor.functions.sql import array_of, literal, named_aggregates, named
from watchfloor.functions.values import elapsed_units, add_duration, time_bucket
from watchfloor.operators.intervals import coverage, interval_join
from watchfloor.operators.lookup import LookupTable, salted_join
from watchfloor.operators.rows import first_per_key
from watchfloor.operators.running import with_row_number
from watchfloor.storage.scratch import materialize

CONTEXT_MARGIN = timedelta(hours=1)
LATEST_FIRST = "struct(last_seen_at IS NULL, -unix_micros(last_seen_at), alert_id)"

# Rules for escalating to incident response, and exemptions for the lowest-confidence alerts.
ESCALATION_REASONS = {
    "critical_allowed": "severity = 'Critical' AND action = 'Allowed'",
    "repeated_egress": "flow_count > 5 AND flow_direction = 'egress'",
    "large_upload": "total_bytes > 100 * 1024 AND matched_direction = 'dst'",
    "several_indicators": "instance_has_several",
    "several_instances": "indicator_has_several",
    "named_malware": "detection_name IS NOT NULL AND action = 'Allowed'",
}
EXEMPTIONS = {
    "blocked_scan": "confidence_score = 1 AND action = 'Denied' AND flow_count = 1",
    "broad_range": "confidence_score = 1 AND match_type = 'cidr'",
}

_CONNECTION_COLUMNS = (
    "src_ip",
    "dst_ip",
    "dst_port",
    "flow_direction",
    "action",
    "matched_direction",
)
_FLOW_KEY = ["provider", "source_id", "seq"]


def evaluate_escalations(alerts: DataFrame) -> DataFrame:
    """Return each alert's escalation ``reasons``, ``exemption`` and ``escalate`` flag."""
    enriched = materialize(alerts)
    instance_alerts = enriched.filter("instance_uid IS NOT NULL")
    for key, value_column, flag in (
        ("instance_uid", "observable_value", "instance_has_several"),
        ("observable_value", "instance_uid", "indicator_has_several"),
    ):
        has_multiple = named_aggregates(
            **{flag: f"min({value_column}) < max({value_column})"}
        )
        flagged_keys = instance_alerts.groupBy(key).agg(*has_multiple).filter(flag)
        enriched = salted_join(enriched, flagged_keys, [key], "left")

    def match_rules(rules: dict[str, str]) -> str:
        names = array_of(
            f"if({rule}, {literal(name)}, NULL)" for name, rule in rules.items()
        )
        return f"array_compact({names})"

    return enriched.selectExpr(
        "alert_id",
        *named(
            reasons=match_rules(ESCALATION_REASONS),
            exemption=f"get({match_rules(EXEMPTIONS)}, 0)",
            escalate="size(reasons) > 0 AND exemption IS NULL",
        ),
    )


def with_triage_context(
    alerts: DataFrame, indicators: DataFrame, inventory: DataFrame, now: datetime
) -> DataFrame:
    """Enrich each alert with its indicator's validity period and feeds, and instance metadata."""
    indicator_details = indicators.selectExpr(
        *named(
            observable_id="ioc_id",
            ioc_first_seen_at="first_seen_at",
            ioc_expires_at="expires_at",
            ioc_dest_port="dest_port",
            # Each ioc_value has at most one row per feed.
            listing_feeds="sort_array(collect_set(feed_name) OVER (PARTITION BY ioc_value))",
        )
    )
    instance_columns = (
        "name_tag",
        "instance_type",
        "instance_state",
        "private_ip",
        "security_group_ids",
    )
    instances = LookupTable.of(
        inventory.selectExpr(
            "account_id",
            "instance_id AS instance_uid",
            "true AS known",
            *instance_columns,
        )
    )
    enriched = alerts.join(indicator_details, "observable_id", "left")
    is_ongoing = (
        f"flow_count > 10 AND last_seen_at >= {literal(now - timedelta(hours=1))}"
    )
    return instances.join(enriched, ["account_id", "instance_uid"], "left").selectExpr(
        "alert_id",
        "severity",
        "instance_uid",
        "ioc_first_seen_at",
        "ioc_expires_at",
        "ioc_dest_port",
        "listing_feeds",
        "known IS TRUE AS in_inventory",
        *instance_columns,
        f"({is_ongoing}) IS TRUE AS is_ongoing",
    )


def get_top_connections(matches: DataFrame) -> DataFrame:
    """Return each alert's top connection by flow count, and its total number of connections."""
    connections = (
        matches.groupBy("instance_uid", "ioc_value", "feed_name", *_CONNECTION_COLUMNS)
        .agg(*named_aggregates(flow_count="count(*)", total_bytes="sum(bytes)"))
        .selectExpr(
            *named(alert_id=ALERT_ID), *_CONNECTION_COLUMNS, "flow_count", "total_bytes"
        )
    )
    return first_per_key(
        connections,
        ["alert_id"],
        ["-flow_count", *_CONNECTION_COLUMNS],
        connection_count="count(*)",
    )


def hourly_traffic(
    alerts: DataFrame, flows: DataFrame, max_hours: int = 48
) -> DataFrame:
    """Aggregate traffic from each alerted instance to its indicator by hour.

    Only the latest ``max_hours`` hours that have traffic are returned for each pair.
    """
    alert_pairs = LookupTable.of(
        alerts.filter("instance_uid IS NOT NULL")
        .selectExpr("instance_uid", "observable_value AS dst_ip")
        .distinct()
    )
    hour_start = f"timestamp_seconds({time_bucket('event_time', 3600)} * 3600)"
    window_spec = "PARTITION BY instance_uid, observable_value ORDER BY hour_start DESC"
    return (
        alert_pairs.join(flows, ["instance_uid", "dst_ip"], "left_semi")
        .filter("event_time IS NOT NULL")
        .selectExpr("*", *named(observable_value="dst_ip", hour_start=hour_start))
        .groupBy("instance_uid", "observable_value", "hour_start")
        .agg(
            *named_aggregates(
                flow_count="count(*)",
                bytes="sum(bytes)",
                packets="sum(packets)",
                src_ports="sort_array(collect_set(src_port))",
                dst_ports="sort_array(collect_set(dst_port))",
                action="min_by(action, struct(event_time, source_id))",
            )
        )
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS recency")
        .filter(f"recency <= {literal(max_hours)}")
        .drop("recency")
    )


def get_context_flows(
    matches: DataFrame, flows: DataFrame, margin: timedelta = CONTEXT_MARGIN
) -> DataFrame:
    """Return each instance's flows within its alert windows, padded by ``margin`` on both sides.

    An instance's windows are first split into disjoint intervals with an overlap count, so each
    flow joins to one interval rather than to every alert on its instance.
    """
    matched = materialize(
        matches.filter("instance_uid IS NOT NULL").select(
            *_FLOW_KEY, "instance_uid", "ioc_id", "event_time"
        )
    )
    windows = matched.groupBy("instance_uid", "ioc_id").agg(
        *named_aggregates(
            opens=add_duration("min(event_time)", -margin),
            closes=add_duration("max(event_time)", margin),
        )
    )
    intervals = coverage(windows, ["instance_uid"], "opens", "closes")
    context_flows = interval_join(
        flows, intervals, ["instance_uid"], "event_time", "opens", "closes"
    )
    matched_keys = matched.selectExpr(*_FLOW_KEY, "true AS is_hit").distinct()
    return context_flows.join(matched_keys, _FLOW_KEY, "left").selectExpr(
        *_FLOW_KEY,
        "instance_uid",
        "event_time",
        "src_ip",
        "src_port",
        "dst_ip",
        "dst_port",
        "flow_direction",
        "action",
        "packets",
        "bytes",
        *named(alert_count="depth", is_match="is_hit IS TRUE"),
    )


def indicator_hits_per_instance(alerts: DataFrame) -> DataFrame:
    """Summarize matched indicators, feeds and categories per instance; many suggest compromise."""
    return (
        alerts.filter("instance_uid IS NOT NULL")
        .groupBy("instance_uid")
        .agg(
            *named_aggregates(
                alert_count="count(*)",
                critical_alerts="count_if(severity = 'Critical')",
                indicator_count="count(DISTINCT observable_value)",
                feeds="sort_array(collect_set(detection_source))",
                threat_categories="sort_array(collect_set(threat_category))",
                total_flows="sum(flow_count)",
                first_seen_at="min(first_seen_at)",
                last_seen_at="max(last_seen_at)",
                latest_observable=f"min_by(observable_value, {LATEST_FIRST})",
            )
        )
    )


def indicator_spread(alerts: DataFrame) -> DataFrame:
    """Rank instances by first contact for each indicator matched by at least two instances."""
    contacts = materialize(
        alerts.filter("instance_uid IS NOT NULL")
        .groupBy("observable_value", "instance_uid")
        .agg(
            *named_aggregates(
                first_seen_at="min(first_seen_at)", last_seen_at="max(last_seen_at)"
            )
        )
    )
    shared_indicators = (
        contacts.groupBy("observable_value")
        .agg(
            *named_aggregates(
                instance_count="count(*)", first_contact="min(first_seen_at)"
            )
        )
        .filter("instance_count >= 2")
    )
    ranked = with_row_number(
        salted_join(contacts, shared_indicators, ["observable_value"]),
        ["observable_value"],
        ["first_seen_at IS NULL", "first_seen_at", "instance_uid"],
        "contact_order",
    )
    return ranked.selectExpr(
        "observable_value",
        "instance_uid",
        "instance_count",
        "contact_order",
        "first_seen_at",
        "last_seen_at",
        *named(seconds_after_first=elapsed_units("first_contact", "first_seen_at")),
    )
