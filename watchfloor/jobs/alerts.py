"""Jobs that write to the alerts table."""

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from watchfloor.catalog import Catalog
from watchfloor.detection import alerts
from watchfloor.detection.matching import (
    LOOKBACK_DAYS,
    build_indicator_index,
    match_flows,
    filter_recent_flows,
)
from watchfloor.detection.notifications import accept_all
from watchfloor.functions.sql import literal
from watchfloor.jobs.forwarding import ForwardingResult, Receiver, forward_alerts
from watchfloor.normalize.cloud_logs import FLOW_LOGS
from watchfloor.sources.landing import Source
from watchfloor.storage.table import Marks
from watchfloor.streaming.cloud_ingest import ingest_cloud_log
from watchfloor.streaming.correlation import correlate_new_flows
from watchfloor.streaming.runner import run_in_parallel

logger = logging.getLogger(__name__)


def run_flow_detection(
    cloud: str,
    sources: Iterable[Source],
    checkpoint: str,
    catalog: Catalog,
    now: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    receiver: Receiver = accept_all,
) -> ForwardingResult:
    """Run one cloud's scheduled job: ingest new flow files, correlate them and forward new alerts.

    Each task tracks its own progress. A failure stops the downstream tasks, and the next run
    recovers without losing or duplicating notifications. Each flow is processed only once, so
    flows that land during the run (after ``now``) are also correlated.
    """
    ingest_flows({cloud: sources}, checkpoint, catalog)
    correlate_clouds([cloud], checkpoint, catalog, now, lookback_days)
    return forward_alerts(catalog, now, receiver)


def backfill_alerts(
    sources: Mapping[str, Iterable[Source]],
    checkpoint: str,
    catalog: Catalog,
    now: datetime,
    lookback_days: int,
    receiver: Receiver = accept_all,
) -> ForwardingResult:
    """Backfill after an outage: ingest missed files, recompute alerts and forward the new ones.

    The scheduled job then resumes with subsequent flows; no state needs to be reset.
    """
    ingest_flows(sources, checkpoint, catalog)
    recompute_alerts(catalog, now, lookback_days)
    return forward_alerts(catalog, now, receiver)


def ingest_flows(
    sources: Mapping[str, Iterable[Source]], checkpoint: str, catalog: Catalog
) -> None:
    """Append the new flow files of each cloud in ``sources`` to its bronze table."""

    def ingest(cloud: str) -> None:
        flow_log = FLOW_LOGS[cloud]
        ingest_cloud_log(flow_log, sources[cloud], checkpoint, catalog[flow_log.name])

    run_in_parallel(catalog.spark, ingest, sources)


def correlate_clouds(
    clouds: Iterable[str],
    checkpoint: str,
    catalog: Catalog,
    now: datetime,
    lookback_days: int | None = None,
) -> None:
    """Correlate unprocessed stored flows, limited to the last ``lookback_days`` if set."""
    cutoff = (
        datetime.min if lookback_days is None else now - timedelta(days=lookback_days)
    )

    def correlate(cloud: str) -> None:
        flows = catalog.flow_stream([cloud]).filter(f"landed_at >= {literal(cutoff)}")
        correlate_new_flows(flows, f"{checkpoint}/correlation/{cloud}", catalog, now)

    run_in_parallel(catalog.spark, correlate, clouds)


def recompute_alerts(
    catalog: Catalog,
    now: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    *,
    flows: DataFrame | None = None,
    indicators: DataFrame | None = None,
) -> int | None:
    """Rebuild all network alerts from the flows in the lookback window and return the alert count.

    Unlike incremental correlation, this also matches old flows against new indicators. Other alert
    types are preserved. If there are no recent flows or no active indicators, an upstream failure
    is the likely cause, so the table is left unchanged and ``None`` is returned.

    Later incremental runs skip all flows already stored at this point, so flows that landed after
    ``now`` are included here.

    Args:
        flows: Unified flows to use, up to ``now``, instead of the catalog's.
        indicators: Indicators to use instead of the catalog's.
    """
    indicator_index = build_indicator_index(
        catalog["indicators"].read() if indicators is None else indicators, now
    )
    if flows is None:
        stored_flows, source_versions = catalog.flow_snapshot()
        recent_flows = stored_flows.filter(
            f"landed_at >= {literal(now - timedelta(days=lookback_days))}"
        )
    else:
        recent_flows = filter_recent_flows(flows, now, lookback_days)
        source_versions = {}
    catalog["alerts"].create()
    if indicator_index.is_empty or recent_flows.isEmpty():
        logger.warning(
            "no recent flows or no active indicators; alerts are left as they are"
        )
        return None
    network_alerts = alerts.build_alerts(
        match_flows(recent_flows, indicator_index), now
    )
    return store_network_alerts(catalog, network_alerts, source_versions)


def store_network_alerts(
    catalog: Catalog, network_alerts: DataFrame, source_versions: Marks | None = None
) -> int:
    """Overwrite the network partition of the alerts table, even if ``network_alerts`` is empty.

    Args:
        source_versions: Last version of each bronze table whose flows the alerts include.
    """
    return (
        catalog["alerts"]
        .rewrite(
            lambda _: network_alerts, [alerts.NETWORK_ALERT], marks=source_versions
        )
        .rows
    )


def expire_alerts(catalog: Catalog, dry_run: bool = False) -> int:
    """Mark active network alerts whose indicator was removed as Expired, and return the count."""
    table = catalog["alerts"]
    indicators = catalog["indicators"].read()
    network_alerts = table.read_partitions([alerts.NETWORK_ALERT])
    orphan_count = (
        alerts.with_orphan_flag(network_alerts, indicators).filter("is_orphan").count()
    )
    if orphan_count and not dry_run:
        table.rewrite(
            lambda df: alerts.expire_orphans(df, indicators), [alerts.NETWORK_ALERT]
        )
    return orphan_count


def apply_analyst_actions(catalog: Catalog, actions: DataFrame) -> None:
    """Set each alert's status from its latest decision, either already stored or in ``actions``."""
    catalog["alerts"].rewrite(lambda df: alerts.apply_decisions(df, actions))


def close_alert(catalog: Catalog, alert_id: str, status: str, now: datetime) -> None:
    """Mark an alert as Resolved or Suppressed, given the ID from its notification.

    Raises:
        ValueError: ``status`` is not Resolved or Suppressed.
        LookupError: No alert matches ``alert_id``.
    """
    if status not in alerts.DECISIONS:
        raise ValueError(f"the status must be {' or '.join(alerts.DECISIONS)}")
    is_target = col("alert_id") == alert_id
    alert_row = catalog["alerts"].read().filter(is_target).select("alert_type").first()
    if alert_row is None:
        raise LookupError(f"there is no alert {alert_id}")
    updates = {
        name: when(is_target, expr(literal(value))).otherwise(col(name))
        for name, value in (("status", status), ("decided_at", now))
    }
    catalog["alerts"].rewrite(
        lambda df: df.withColumns(updates), [alert_row.alert_type]
    )
