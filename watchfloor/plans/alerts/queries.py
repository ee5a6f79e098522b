"""Plans for network alerts, covering indicator matching, notification and triage."""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from watchfloor.catalog import Catalog
from watchfloor.detection import notifications, reports, triage
from watchfloor.detection.alerts import (
    ALERT_COLUMNS,
    apply_decisions,
    build_alerts,
    with_decisions,
)
from watchfloor.detection.matching import (
    LOOKBACK_DAYS,
    build_indicator_index,
    match_flows,
    filter_recent_flows,
)
from watchfloor.functions.sql import literal, named, recode
from watchfloor.jobs import alerts as alert_jobs
from watchfloor.jobs.forwarding import forward_alerts
from watchfloor.jobs.intel import NoIntelError, refresh_indicators
from watchfloor.jobs.inventory import update_inventory
from watchfloor.jobs.maintenance import read_change_feed
from watchfloor.jobs.triage import get_enriched_alerts
from watchfloor.normalize.cloud_logs import FLOW_LOGS
from watchfloor.plans.inputs import (
    NOW,
    WEEK_BEFORE,
    LandingInputs,
    create_scratch_catalog,
)
from watchfloor.storage.scratch import materialize
from watchfloor.streaming.correlation import correlate_new_flows

WEEKLY_RUNS = tuple(NOW - timedelta(weeks=weeks) for weeks in (3, 2, 1, 0))
RUNS_AROUND_OUTAGE = (NOW - timedelta(days=21), NOW - timedelta(days=3), NOW)
_ALERT_AGGREGATE_COLUMNS = (
    "flow_count",
    "total_bytes",
    "first_seen_at",
    "last_seen_at",
)


def flow_indicator_matches(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Match the source and destination addresses of recent flows against active indicators."""
    matches_df = LandingInputs(spark, data_dir).matches(now, lookback_days)
    return matches_df.select(
        "provider",
        "source_id",
        "seq",
        "matched_direction",
        "ioc_id",
        "match_type",
        "ioc_value",
        "feed_name",
        "landed_at",
        "event_time",
        "account_id",
        "region",
        "instance_uid",
        "src_ip",
        "dst_ip",
        "dst_port",
        "flow_direction",
        "action",
        "packets",
        "bytes",
    )


def network_alerts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Recompute the alert table, with one alert per matched instance and indicator pair."""
    inputs = LandingInputs(spark, data_dir)
    catalog, _ = create_scratch_catalog(spark)
    alert_jobs.recompute_alerts(
        catalog,
        now,
        lookback_days,
        flows=inputs.flows(),
        indicators=inputs.indicators(now),
    )
    return catalog["alerts"].read().selectExpr(*ALERT_COLUMNS)


def network_alerts_incremental(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the alert table after correlating the three flow streams with no lookback limit."""
    inputs = LandingInputs(spark, data_dir)
    catalog, checkpoint = create_scratch_catalog(spark)
    catalog["indicators"].append(inputs.indicators(now))
    correlate_new_flows(inputs.flow_stream(), checkpoint, catalog, now)
    alerts_df = catalog["alerts"].read()
    return alerts_df.select(
        "alert_id",
        "instance_uid",
        "observable_id",
        "observable_value",
        "detection_source",
        "severity",
        "flow_count",
        "total_bytes",
        "total_packets",
        "first_seen_at",
        "last_seen_at",
    )


def flow_to_notification(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the detection job for each cloud in sequence and return the outbox.

    Each run restarts from the stored tables and checkpoints. Flows without an instance share
    their alerts across clouds, so later runs update alerts that have already been sent.
    """
    inputs = LandingInputs(spark, data_dir)
    catalog, checkpoint = create_scratch_catalog(spark)
    catalog["indicators"].append(inputs.indicators(now))
    for cloud, log in FLOW_LOGS.items():
        sources = [inputs.table(log.format.landing_table)]
        run_catalog = Catalog(spark, catalog.root)
        alert_jobs.run_flow_detection(cloud, sources, checkpoint, run_catalog, now)
    sent_df = (
        catalog["outbox"]
        .read()
        .join(catalog["alerts"].read().drop("severity"), "alert_id")
    )
    return sent_df.selectExpr(
        "alert_id",
        "severity",
        "subject",
        "instance_uid",
        "observable_value",
        "detection_source",
        "flow_count AS final_flow_count",
        "run_number",
    )


def alert_lifecycle(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = WEEKLY_RUNS
) -> DataFrame:
    """Return the alerts after detection, analyst actions and expiry at each time in ``clocks``."""
    inputs = LandingInputs(spark, data_dir)
    catalog, checkpoint = create_scratch_catalog(spark)
    for last_run, now in _runs_with_fresh_indicators(inputs, catalog, clocks):
        alert_jobs.ingest_flows(inputs.flow_sources(last_run, now), checkpoint, catalog)
        alert_jobs.correlate_clouds(FLOW_LOGS, checkpoint, catalog, now)
        since_last_run = (
            f"acted_at > {literal(last_run)} AND acted_at <= {literal(now)}"
        )
        alert_jobs.apply_analyst_actions(
            catalog, inputs.analyst_actions().filter(since_last_run)
        )
        alert_jobs.expire_alerts(catalog)
    alerts_df = catalog["alerts"].read()
    return alerts_df.select(
        "alert_id",
        "instance_uid",
        "observable_value",
        "detection_source",
        "severity",
        "status",
        "raised_at",
        "decided_at",
        *_ALERT_AGGREGATE_COLUMNS,
    )


def alert_backfill(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[datetime] = RUNS_AROUND_OUTAGE,
    lookback_days: int = 60,
) -> DataFrame:
    """Return the alerts sent by a scheduled run, a post-outage backfill and subsequent runs."""
    inputs = LandingInputs(spark, data_dir)
    catalog, checkpoint = create_scratch_catalog(spark)
    for last_run, now in _runs_with_fresh_indicators(inputs, catalog, clocks):
        sources = inputs.flow_sources(last_run, now)
        if now == clocks[1]:
            alert_jobs.backfill_alerts(sources, checkpoint, catalog, now, lookback_days)
        else:
            alert_jobs.ingest_flows(sources, checkpoint, catalog)
            alert_jobs.correlate_clouds(FLOW_LOGS, checkpoint, catalog, now)
            forward_alerts(catalog, now)
    run_expr = recode(
        "forwarded_at", {run_time: number for number, run_time in enumerate(clocks, 1)}
    )
    sent_df = (
        catalog["forwarding_log"]
        .read()
        .selectExpr("alert_id", *named(sent_in_run=run_expr))
    )
    return sent_df.join(catalog["alerts"].read(), "alert_id", "left").selectExpr(
        "alert_id",
        "sent_in_run",
        "alert_type IS NOT NULL AS is_stored",
        *_ALERT_AGGREGATE_COLUMNS,
    )


def alert_dossier(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Enrich each alert with the stored details an analyst needs after a notification."""
    inputs = LandingInputs(spark, data_dir)
    catalog, checkpoint = create_scratch_catalog(spark)
    catalog["indicators"].append(inputs.indicators(now))
    update_inventory(catalog, inputs.config_changes())
    alert_jobs.ingest_flows(inputs.flow_sources(), checkpoint, catalog)
    alert_jobs.recompute_alerts(catalog, now, flows=catalog.flows())
    alert_jobs.apply_analyst_actions(catalog, inputs.analyst_actions())
    return get_enriched_alerts(catalog, now)


def alert_change_feed(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = WEEK_BEFORE,
    now: datetime = NOW,
) -> DataFrame:
    """Return the row-level changes between the alert snapshots at ``earlier`` and ``now``."""
    inputs = LandingInputs(spark, data_dir)
    catalog, _ = create_scratch_catalog(spark)
    for run_time in (earlier, now):
        alert_jobs.store_network_alerts(catalog, inputs.alerts(run_time))
    changes_df = read_change_feed(
        catalog["alerts"], ["alert_id"], from_version=2, columns=ALERT_COLUMNS
    )
    return changes_df.select(
        "alert_id",
        "change_type",
        "commit_version",
        "severity",
        "flow_count",
        "total_bytes",
        "first_seen_at",
        "last_seen_at",
    )


def alert_messages(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the notification for each alert, along with its payload keys."""
    messages_df = notifications.build_alert_messages(
        LandingInputs(spark, data_dir).alerts(now)
    )
    return messages_df.selectExpr(
        "*", "sort_array(json_object_keys(payload)) AS payload_keys"
    )


def alert_expiry_reconcile(
    spark: SparkSession,
    data_dir: str,
    raised_at: datetime = WEEK_BEFORE,
    now: datetime = NOW,
) -> DataFrame:
    """Return the alerts from ``raised_at`` after running expiry against indicators at ``now``."""
    inputs = LandingInputs(spark, data_dir)
    catalog, _ = create_scratch_catalog(spark)
    alert_jobs.store_network_alerts(catalog, inputs.alerts(raised_at))
    catalog["indicators"].append(inputs.indicators(now))
    alert_jobs.expire_alerts(catalog)
    alerts_df = catalog["alerts"].read()
    return alerts_df.select(
        "alert_id",
        "status",
        "observable_id",
        "observable_value",
        "detection_source",
        "flow_count",
    )


def alert_status_updates(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the stored alerts with analyst decisions applied, including who decided and when."""
    inputs = LandingInputs(spark, data_dir)
    catalog, _ = create_scratch_catalog(spark)
    actions_df = inputs.analyst_actions()
    alert_jobs.store_network_alerts(catalog, inputs.alerts(now))
    alert_jobs.apply_analyst_actions(catalog, actions_df)
    return with_decisions(
        catalog["alerts"].read().drop("decided_at"), actions_df
    ).select(
        "alert_id", "severity", "status", "decided_at", "decided_by", "action_count"
    )


def active_alert_volume(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarize undecided alerts with new flows in the last 24 hours by severity and source."""
    inputs = LandingInputs(spark, data_dir)
    return reports.active_volume(
        apply_decisions(inputs.alerts(now), inputs.analyst_actions()), now
    )


def alert_escalation(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Determine whether each alert is escalated to incident response, and why."""
    return triage.evaluate_escalations(LandingInputs(spark, data_dir).alerts(now))


def alert_triage_context(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Enrich each alert with indicator and instance context for initial triage."""
    inputs = LandingInputs(spark, data_dir)
    indicators_df = materialize(inputs.indicators(now))
    matches_df = match_flows(
        filter_recent_flows(inputs.flows(), now),
        build_indicator_index(indicators_df, now),
    )
    return triage.with_triage_context(
        build_alerts(matches_df, now), indicators_df, inputs.inventory(), now
    )


def alert_dominant_connection(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the connection with the most flows for each alert."""
    return triage.get_top_connections(LandingInputs(spark, data_dir).matches(now))


def alert_hourly_traffic(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the last 48 active hours of traffic between each alert's instance and indicator IP."""
    inputs = LandingInputs(spark, data_dir)
    return triage.hourly_traffic(inputs.alerts(now), inputs.flows())


def alert_flow_context(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return all flows of alerted instances from an hour before to an hour after their alerts."""
    inputs = LandingInputs(spark, data_dir)
    return triage.get_context_flows(inputs.matches(now), inputs.flows())


def instance_indicator_hits(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count the indicators, feeds and threat categories matched by each instance."""
    return triage.indicator_hits_per_instance(
        LandingInputs(spark, data_dir).alerts(now)
    )


def indicator_spread(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the order in which multiple instances first matched the same indicator."""
    return triage.indicator_spread(LandingInputs(spark, data_dir).alerts(now))


def top_indicators(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the top ten indicators by alert count."""
    return reports.top_indicators(LandingInputs(spark, data_dir).alerts(now))


def alert_breakdown(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarize alerts by severity, source, match type and direction."""
    return reports.alert_breakdown(LandingInputs(spark, data_dir).alerts(now))


def _runs_with_fresh_indicators(
    inputs: LandingInputs, catalog: Catalog, run_times: Sequence[datetime]
) -> Iterator[tuple[datetime, datetime]]:
    """Refresh the indicators for each run, then yield the previous and current run times."""
    catalog["raw_indicators"].append(inputs.feed_entries())
    for last_run, now in pairwise([datetime.min, *run_times]):
        with suppress(NoIntelError):
            refresh_indicators(catalog, now)
        yield last_run, now
