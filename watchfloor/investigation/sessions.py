"""Sessionization of user activity on each host, based on an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import named_aggregates, named
from watchfloor.functions.values import add_duration, time_bucket, utc_date
from watchfloor.investigation.timeline import normalize_events, deduplicate_events

SESSION_GAP = timedelta(minutes=30)

SESSION_EVENT_SCHEMA = """
    event_id string, event_time timestamp, event_category string, hostname string, os_type string,
    user_name string, action string, event_date date"""
SESSION_SCHEMA = """
    hostname string, user_name string, session_start timestamp, session_end timestamp,
    event_count bigint, logins bigint, escalations bigint, commands bigint, open_until timestamp,
    event_date date"""

_COUNT_AGGREGATES = {
    "event_count": "count(*)",
    "logins": "count_if(action = 'login')",
    "escalations": "count_if(action = 'escalation')",
    "commands": "count_if(action = 'executed')",
}


def select_session_events(silver: DataFrame) -> DataFrame:
    """Project authentication and process events to the session event schema, keeping duplicates."""
    return (
        normalize_events(silver)
        .filter("event_category IN ('authentication', 'process_execution')")
        .selectExpr(
            "event_id",
            "event_time",
            "event_category",
            "hostname",
            "os_type",
            "user_name",
            "action",
            *named(event_date=utc_date("event_time")),
        )
    )


def build_partial_sessions(
    events: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events by host and user into time buckets of length ``session_gap``.

    Events in the same bucket always belong to the same session. Regardless of event volume,
    :func:`join_pieces` then only has to sort a few dozen rows per host, user and day.
    """
    bucket_expr = time_bucket("event_time", max(session_gap // timedelta(seconds=1), 1))
    return (
        deduplicate_events(events)
        .filter("user_name IS NOT NULL")
        .groupBy("hostname", "user_name", "event_date", expr(f"{bucket_expr} AS slot"))
        .agg(
            *named_aggregates(
                session_start="min(event_time)",
                session_end="max(event_time)",
                **_COUNT_AGGREGATES,
            )
        )
        .selectExpr(
            "* EXCEPT (slot)",
            *named(open_until=add_duration("session_end", session_gap)),
        )
    )


def join_pieces(pieces: DataFrame, within_days: bool = False) -> DataFrame:
    """Merge a user's partial sessions wherever one starts while the previous one is still open."""
    partition_columns = ["hostname", "user_name", *["event_date"] * within_days]
    window_spec = (
        f"(PARTITION BY {', '.join(partition_columns)} ORDER BY session_start)"
    )
    prev_open_until = f"lag(open_until) OVER {window_spec}"
    return (
        pieces.selectExpr("*", f"session_start > {prev_open_until} AS follows_pause")
        .selectExpr("*", f"count_if(follows_pause) OVER {window_spec} AS pauses")
        .groupBy(*partition_columns, "pauses")
        .agg(
            *named_aggregates(
                session_start="min(session_start)",
                session_end="max(session_end)",
                open_until="max(open_until)",
                **{name: f"sum({name})" for name in _COUNT_AGGREGATES},
            )
        )
        .withColumn("event_date", expr(utc_date("session_start")))
        .drop("pauses")
    )
