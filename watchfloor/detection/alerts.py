"""Build alerts from indicator matches and update their aggregates and status."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from watchfloor.functions.sql import (
    literal,
    named_aggregates,
    named,
    nulls_last,
    is_in,
    recode,
)
from watchfloor.functions.text import sha256_hex
from watchfloor.operators.rows import first_per_key

NETWORK_ALERT = "ti_network"
DECISIONS = ("Resolved", "Suppressed")

# Network alert fields shown to analysts and included in notifications.
_CORE_SCHEMA = """
    alert_id string, alert_type string, status string, severity string, confidence_score int,
    title string, instance_uid string, observable_id string, observable_type string,
    observable_value string, detection_source string, detection_name string, threat_category string,
    account_id string, region string, src_ip string, dst_ip string, dst_port int,
    flow_direction string, action string, matched_direction string, match_type string,
    flow_count bigint, total_bytes bigint, total_packets bigint, first_seen_at timestamp,
    last_seen_at timestamp"""
ALERT_COLUMNS = [column.split()[0] for column in _CORE_SCHEMA.split(",")]

# The alert table also stores endpoint detections, whose columns are null for network alerts.
ALERT_TABLE_SCHEMA = f"""{_CORE_SCHEMA},
    alert_class string, vpc_uid string, details map<string, string>, computed_at timestamp,
    last_landed_at timestamp, first_flow struct<provider: string, source_id: bigint, seq: int>,
    raised_at timestamp, decided_at timestamp,
    file_path string, file_name string, file_hash_sha256 string, process_name string,
    user_name string, quarantine_status string"""

# Columns populated from an alert's first match.
_FIRST_MATCH_COLUMNS = (
    "account_id",
    "region",
    "vpc_uid",
    "src_ip",
    "dst_ip",
    "dst_port",
    "flow_direction",
    "action",
    "matched_direction",
    "match_type",
)

# SQL expression for a match's alert ID. It is deterministic, so IDs are stable across reruns.
ALERT_ID = sha256_hex("instance_uid", "ioc_value", "feed_name", literal(NETWORK_ALERT))


def build_alerts(matches: DataFrame, now: datetime) -> DataFrame:
    """Build one active alert per instance and indicator, grouping null instances together."""
    grouped = first_per_key(
        matches.drop("src_port", "protocol_num"),
        ["instance_uid", "ioc_id"],
        ["event_time", "provider", "source_id", "seq", "matched_direction"],
        flow_count="count(*)",
        bytes="sum(bytes)",
        packets="sum(packets)",
        last_seen_at="max(event_time)",
        landed_at="max(landed_at)",
    )
    family_suffix = "coalesce(' (' || malware_family || ')', '')"
    title = f"concat('Threat Intel Network Hit: ', ioc_value, {family_suffix}, ' [', feed_name, ']')"
    return grouped.selectExpr(
        *named(
            alert_id=ALERT_ID,
            alert_type=literal(NETWORK_ALERT),
            alert_class="'detection_finding'",
            status="'Active'",
            severity=recode("confidence_score", {3: "Critical", 2: "High"}, "Medium"),
            title=title,
            observable_id="ioc_id",
            observable_type="if(is_network_range, 'cidr', 'ip')",
            observable_value="ioc_value",
            detection_source="feed_name",
            detection_name="malware_family",
            total_bytes="bytes",
            total_packets="packets",
            first_seen_at="event_time",
            last_landed_at="landed_at",
            first_flow="struct(provider, source_id, seq)",
            details="if(dest_port IS NULL, map(), map('ti_dest_port', string(dest_port)))",
            computed_at=literal(now),
            raised_at=literal(now),
        ),
        "instance_uid",
        "confidence_score",
        "threat_category",
        "flow_count",
        "last_seen_at",
        *_FIRST_MATCH_COLUMNS,
    )


def add_up_alerts(parts: DataFrame) -> DataFrame:
    """Merge the partial aggregates stored by each ``_version`` into one row per alert.

    Totals are summed, and a late-arriving flow replaces the first match if it occurred earlier.
    All other columns, such as status, come from the oldest row.
    """
    key_columns = ["alert_type", "alert_id"]
    aggregates = {
        name: f"sum({name})" for name in ("flow_count", "total_bytes", "total_packets")
    }
    aggregates |= {
        name: f"max({name})"
        for name in ("last_seen_at", "last_landed_at", "computed_at")
    }
    match_columns = [*_FIRST_MATCH_COLUMNS, "first_seen_at", "first_flow"]
    sort_key = nulls_last("first_seen_at", "first_flow", "matched_direction")
    packed = parts.selectExpr(
        "*", f"struct({', '.join(match_columns)}) AS match", f"{sort_key} AS rank"
    )
    merged = first_per_key(
        packed.drop(*match_columns),
        key_columns,
        ["_version"],
        match="min_by(match, rank)",
        **aggregates,
    )
    return merged.selectExpr("* EXCEPT (match, rank)", "match.*")


def with_orphan_flag(alerts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``is_orphan``, true for active network alerts whose indicator no longer exists."""
    indicator_ids = indicators.selectExpr(
        "ioc_id AS observable_id", "true AS is_listed"
    )
    is_orphan = f"alert_type <=> '{NETWORK_ALERT}' AND status <=> 'Active' AND is_listed IS NULL"
    # Force a sort-merge join: IDs make up most of the indicator table's bytes, but Spark
    # underestimates their size and would broadcast them.
    return alerts.join(indicator_ids.hint("merge"), "observable_id", "left").selectExpr(
        "* EXCEPT (is_listed)", *named(is_orphan=is_orphan)
    )


def expire_orphans(alerts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Mark active network alerts as Expired if their indicator no longer exists."""
    return with_orphan_flag(alerts, indicators).selectExpr(
        "* EXCEPT (status, is_orphan)", "if(is_orphan, 'Expired', status) AS status"
    )


def with_decisions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each alert's latest ``decision``, its analyst and timestamp, and the decision count."""
    # A struct key makes the join null-safe, which is required for alerts without an instance.
    join_key = struct("instance_uid", "observable_value", "detection_source")
    decisions = (
        actions.filter(is_in("new_status", DECISIONS))
        .groupBy(join_key.alias("decided_alert"))
        .agg(
            *named_aggregates(
                latest="max(struct(acted_at, action_id, new_status, analyst))",
                action_count="count(DISTINCT action_id)",
            )
        )
    )
    return alerts.join(decisions, join_key == col("decided_alert"), "left").selectExpr(
        *alerts.columns,
        *named(
            decision="latest.new_status",
            decided_at="latest.acted_at",
            decided_by="latest.analyst",
            action_count="coalesce(action_count, 0)",
        ),
    )


def apply_decisions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Update each alert's ``status`` and ``decided_at`` from its latest decision, if any."""
    previous_decided_at = (
        "decided_at" if "decided_at" in alerts.columns else "timestamp(NULL)"
    )
    current_alerts = alerts.selectExpr(
        "*", f"{previous_decided_at} AS standing_since"
    ).drop("decided_at")
    keep_status = "decision IS NULL OR decided_at < standing_since"
    return with_decisions(current_alerts, actions).selectExpr(
        *(name for name in alerts.columns if name not in ("status", "decided_at")),
        *named(
            status=f"if({keep_status}, status, decision)",
            decided_at="greatest(decided_at, standing_since)",
        ),
    )
