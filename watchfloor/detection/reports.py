"""Summaries of the alert table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import literal, named_aggregates
from watchfloor.operators.breakdown import aggregate_by_dimensions


def alert_breakdown(alerts: DataFrame) -> DataFrame:
    """Count alerts and flows separately by severity, source, match type and direction."""
    dimensions = {
        "severity": "severity",
        "source": "concat_ws('|', detection_source, threat_category, string(confidence_score))",
        "match_type": "match_type",
        "direction": "concat_ws('|', flow_direction, matched_direction)",
    }
    return aggregate_by_dimensions(
        alerts, dimensions, alert_count="count(*)", total_flows="sum(flow_count)"
    )


def top_indicators(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` indicators, ranked by alert count and then flow count."""
    sort_key = "struct(-alert_rows, -total_flows, observable_value, detection_source)"
    return (
        alerts.groupBy("observable_value", "detection_source")
        .agg(
            *named_aggregates(
                detection_name="max(detection_name)",
                severity="max_by(severity, confidence_score)",
                alert_rows="count(*)",
                total_flows="sum(flow_count)",
                total_bytes="sum(total_bytes)",
            )
        )
        .orderBy(expr(sort_key))
        .limit(limit)
        .selectExpr(f"row_number() OVER (ORDER BY {sort_key}) AS place", "*")
    )


def active_volume(
    alerts: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Summarize the current workload: active alerts with a flow that landed within ``lookback``."""
    return (
        alerts.filter(
            f"status = 'Active' AND last_landed_at >= {literal(now - lookback)}"
        )
        .groupBy("severity", "detection_source", "threat_category")
        .agg(*named_aggregates(alert_count="count(*)", total_flows="sum(flow_count)"))
    )
