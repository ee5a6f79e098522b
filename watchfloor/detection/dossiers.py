"""Enrich alerts with the context needed for triage, one row per alert."""

from datetime import datetime

from pyspark.sql import DataFrame

from watchfloor.detection import triage
from watchfloor.functions.sql import named_aggregates, named
from watchfloor.functions.values import add_duration
from watchfloor.operators.lookup import LookupTable, salted_join
from watchfloor.operators.rows import union_all
from watchfloor.operators.running import with_running_aggregates
from watchfloor.storage.scratch import materialize

_CONTEXT_COLUMNS = (
    "ioc_expires_at",
    "listing_feeds",
    "name_tag",
    "instance_state",
    "security_group_ids",
)


def enrich_alerts(
    alerts: DataFrame,
    indicators: DataFrame,
    inventory: DataFrame,
    flows: DataFrame,
    now: datetime,
) -> DataFrame:
    """Enrich each alert with escalation, indicator, instance, traffic and related-alert details."""
    alerts = materialize(alerts)
    instances = LookupTable.of(alerts.select("instance_uid").distinct())
    instance_flows = materialize(
        instances.join(flows, ["instance_uid"], "left_semi").select(
            "instance_uid",
            "event_time",
            "source_id",
            "src_port",
            "dst_ip",
            "dst_port",
            "action",
            "bytes",
            "packets",
        )
    )
    hour_struct = "struct(hour_start, flow_count, bytes, packets, action)"
    hourly_totals = (
        triage.hourly_traffic(alerts, instance_flows)
        .groupBy("instance_uid", "observable_value")
        .agg(*named_aggregates(hours=f"sort_array(collect_list({hour_struct}), false)"))
    )
    context = triage.with_triage_context(alerts, indicators, inventory, now)
    related = _with_related_alerts(alerts, alerts, "instance_uid", "instance")
    return (
        _with_related_alerts(related, alerts, "observable_value", "indicator")
        .join(hourly_totals, ["instance_uid", "observable_value"], "left")
        .join(triage.evaluate_escalations(alerts), "alert_id")
        .join(context.select("alert_id", "is_ongoing", *_CONTEXT_COLUMNS), "alert_id")
        .join(_alert_window_totals(alerts, instance_flows), "alert_id", "left")
        .selectExpr(
            "alert_id",
            "severity",
            "title",
            "status",
            "instance_uid",
            "observable_value",
            "flow_count",
            "first_seen_at",
            "last_seen_at",
            "is_ongoing",
            "escalate",
            "reasons",
            *_CONTEXT_COLUMNS,
            "coalesce(hours, array()) AS hourly_traffic",
            "instance_alerts",
            "latest_instance_alert",
            "indicator_alerts",
            "latest_indicator_alert",
            "coalesce(context_flows, 0) AS context_flows",
            "context_bytes",
        )
    )


def _with_related_alerts(
    df: DataFrame, alerts: DataFrame, key: str, label: str
) -> DataFrame:
    """Add the count of other alerts with the same ``key`` and the ID of the latest one.

    Each alert references the latest in its group; the latest itself references the second latest.
    """
    ranked = alerts.selectExpr(key, *named(rank=triage.LATEST_FIRST)).dropna()
    latest_per_key = ranked.groupBy(key).agg(
        *named_aggregates(leader="min(rank).alert_id")
    )
    second_latest_id = "(min(rank) FILTER (WHERE rank.alert_id != leader)).alert_id"
    group_stats = (
        salted_join(ranked, latest_per_key, [key])
        .groupBy(key, "leader")
        .agg(*named_aggregates(others="count(*) - 1", runner_up=second_latest_id))
    )
    return salted_join(df, group_stats, [key], "left").selectExpr(
        *df.columns,
        f"coalesce(others, 0) AS {label}_alerts",
        f"if(alert_id = leader, runner_up, leader) AS latest_{label}_alert",
    )


def _alert_window_totals(alerts: DataFrame, flows: DataFrame) -> DataFrame:
    """Compute the instance's flow and byte totals within each alert's context window.

    Subtracting running totals at the window boundaries avoids a range join of flows to alerts.
    """
    aggregates = {
        "flows": "count(*)",
        "sized": "count(bytes)",
        "bytes": "sum(bytes::decimal(19))",
    }
    totals_by_time = (
        flows.dropna(subset="event_time")
        .groupBy("instance_uid", "event_time")
        .agg(*named_aggregates(side="0", **aggregates))
    )
    window_start = add_duration("first_seen_at", -triage.CONTEXT_MARGIN)
    window_end = add_duration("last_seen_at", triage.CONTEXT_MARGIN)
    boundaries = alerts.selectExpr(
        "instance_uid",
        "alert_id",
        f"stack(2, {window_start}, -1, {window_end}, 1) AS (event_time, side)",
    ).dropna()
    running_sums = {
        f"{name}_so_far": ("sum", f"coalesce({name}, 0)") for name in aggregates
    }
    order_by = ["event_time", "side", "alert_id"]
    return (
        with_running_aggregates(
            union_all([totals_by_time, boundaries]),
            ["instance_uid"],
            order_by,
            running_sums,
        )
        .filter("side != 0")
        .groupBy("alert_id")
        .agg(
            *named_aggregates(
                context_flows="sum(side * flows_so_far)",
                context_bytes="""CASE WHEN sum(side * sized_so_far) > 0
                                      THEN bigint(sum(side * bytes_so_far)) END""",
            )
        )
    )
