"""Build notification messages and track their delivery using the forwarding log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from watchfloor.detection.alerts import ALERT_COLUMNS
from watchfloor.functions.sql import literal, map_of, named_aggregates, named
from watchfloor.functions.text import sha256_hex, null_if_empty
from watchfloor.functions.values import elapsed_units
from watchfloor.operators.rows import union_all

FORWARDING_LOG_SCHEMA = """
    alert_id string, alert_type string, message_id string, forwarded_at timestamp,
    source_version bigint"""
OUTBOX_SCHEMA = f"""{FORWARDING_LOG_SCHEMA},
    run_number int, severity string, subject string, payload string"""

STALLED_AFTER_MINUTES = 60


def build_alert_messages(alerts: DataFrame) -> DataFrame:
    """Build one message per alert with routing attributes, a short subject and a JSON payload."""
    json_options = map_of(
        ignoreNullFields="'true'",
        timeZone="'UTC'",
        timestampFormat=literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"),
    )
    severity = f"coalesce({null_if_empty('severity')}, 'Unknown')"
    title = f"coalesce({null_if_empty('title')}, 'Alert: ' || alert_id)"
    return alerts.selectExpr(
        "alert_id",
        *named(severity=severity),
        "alert_type",
        *named(
            subject=f"left({severity} || ': ' || left({title}, 90), 100)",
            payload=f"to_json(struct({', '.join(ALERT_COLUMNS)}), {json_options})",
        ),
    )


def accept_all(messages: DataFrame) -> DataFrame:
    """Accept every message for the outbox by assigning it a ``message_id``."""
    return messages.selectExpr(
        "*", *named(message_id=sha256_hex("alert_id", "string(run_number)"))
    )


def get_delivery_states(
    alerts: DataFrame, forwarding_log: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Classify current or attempted alerts as delivered, pending or withdrawn before delivery."""
    combined = union_all(
        [
            alerts.selectExpr("alert_id", "severity", "true AS is_current"),
            forwarding_log.select(
                "alert_id", "source_version", "forwarded_at", "message_id"
            ),
            attempts.selectExpr("alert_id", "true AS is_try"),
        ]
    )
    return combined.groupBy("alert_id").agg(
        *named_aggregates(
            delivery_state="""CASE WHEN count(forwarded_at) > 0 THEN 'delivered'
                                   WHEN count(is_current) > 0 THEN 'pending'
                                   ELSE 'withdrawn' END""",
            attempts="int(count(is_try))",
            source_version="max(source_version)",
            forwarded_at="max(forwarded_at)",
            message_id="max(message_id)",
            is_current="count(is_current) > 0",
            severity="max(severity)",
        )
    )


def forwarding_health(states: DataFrame, now: datetime) -> DataFrame:
    """Summarize :func:`get_delivery_states` as one row of progress and recent delivery metrics."""
    idle_minutes = elapsed_units("max(forwarded_at)", literal(now), 60)
    in_last_hour = f"is_current AND forwarded_at >= {literal(now - timedelta(hours=1))}"
    return states.agg(
        *named_aggregates(
            total_forwarded="count_if(delivery_state = 'delivered')",
            high_water_mark="max(source_version)",
            last_forwarded_at="max(forwarded_at)",
            minutes_since_forward=idle_minutes,
            is_stalled=f"coalesce({idle_minutes} > {STALLED_AFTER_MINUTES}, true)",
            pending_alerts="count_if(delivery_state = 'pending')",
            forwarded_last_hour=f"count_if({in_last_hour})",
            critical_last_hour=f"count_if({in_last_hour} AND severity = 'Critical')",
        )
    )


def classify_replay_outcomes(log_before: DataFrame, log_after: DataFrame) -> DataFrame:
    """Classify each log row after a gap replay as kept, resent or a first delivery."""
    previous_deliveries = log_before.selectExpr(
        "alert_id", "forwarded_at AS earlier_at"
    )
    outcome = """CASE WHEN earlier_at IS NULL THEN 'first_delivery'
                      WHEN earlier_at = forwarded_at THEN 'kept' ELSE 'resent' END"""
    return log_after.join(previous_deliveries, "alert_id", "left").selectExpr(
        "alert_id", *named(outcome=outcome), "source_version", "forwarded_at"
    )
