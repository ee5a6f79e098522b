"""On-demand investigations of IP addresses and hosts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from watchfloor.catalog import Catalog
from watchfloor.detection import matching
from watchfloor.functions.sql import named_aggregates
from watchfloor.investigation.case_graph import (
    MIN_RELEVANCE,
    Graph,
    build_relevant_graph,
)
from watchfloor.investigation.cases import (
    EVENT_DATE,
    WINDOW_HOURS,
    Investigations,
    merge_timelines,
)
from watchfloor.investigation.hosts import ALL_HOSTS, HostInvestigation
from watchfloor.jobs.alerts import correlate_clouds
from watchfloor.normalize.cloud_logs import FLOW_LOGS
from watchfloor.normalize.silver import SILVER_TABLES
from watchfloor.operators.lookup import LookupTable
from watchfloor.storage.scratch import materialize, materialize_with_dates


def investigate_address(
    catalog: Catalog,
    trigger_ip: str,
    now: datetime,
    host: str | None = None,
    window_hours: int = WINDOW_HOURS,
) -> Investigations:
    """Investigate an IP address using the stored silver tables, skipping missing tables.

    Args:
        host: The host to investigate, or ``ALL_HOSTS`` for every host on which the address
            authenticated. Defaults to the first such host.

    Raises:
        ValueError: The address is blank.
        LookupError: No silver table exists, or no host is given or found.
    """
    trigger_ip = trigger_ip.strip()
    host = (host or "").strip()
    if not trigger_ip:
        raise ValueError("the trigger address is blank")
    if not any(catalog[table.name].exists() for table in SILVER_TABLES):
        raise LookupError(f"{catalog.root} has no silver host table")
    target_host = None if host in ("", ALL_HOSTS) else host
    events = catalog.silver_rows(now - timedelta(hours=window_hours), now)
    investigations = Investigations.open(
        events, [trigger_ip], now, window_hours, target_host
    )
    if investigations.triggers.is_empty:
        raise LookupError(
            f"{trigger_ip} authenticated on no host in the window; name a host"
        )
    return investigations if host else investigations.first_hosts_only()


def investigate_alerts(
    checkpoint: str, catalog: Catalog, now: datetime, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Run detection, then investigate each alerted IP on every host where it authenticated.

    The scored events are merged into the stored timeline and returned with the
    ``alert_count`` and ``confidence_score`` of their trigger address.
    """
    correlate_clouds(FLOW_LOGS, checkpoint, catalog, now, matching.LOOKBACK_DAYS)
    ioc_index = matching.build_indicator_index(catalog["indicators"].read(), now)
    matches = matching.match_flows(
        matching.filter_recent_flows(catalog.flows(), now), ioc_index
    )
    alerted_ips = LookupTable.of(matching.summarize_matched_addresses(matches))

    events = catalog.silver_rows(now - timedelta(hours=window_hours), now)
    source_ips = alerted_ips.narrowed("true", "address AS source_ip")
    investigations = Investigations.open(events, source_ips, now, window_hours)
    triggers = alerted_ips.narrowed(
        "true", "address AS trigger_ip", "* EXCEPT (address)"
    )
    scored_events = materialize(triggers.join(investigations.scored, ["trigger_ip"]))
    store_timeline(catalog, scored_events)
    return scored_events


def materialize_timeline(
    catalog: Catalog,
    trigger_ip: str,
    now: datetime,
    host: str | None = None,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Run :func:`investigate_address` and :func:`store_timeline`."""
    investigations = investigate_address(catalog, trigger_ip, now, host, window_hours)
    return store_timeline(catalog, investigations.scored)


def store_timeline(catalog: Catalog, scored_events: DataFrame) -> DataFrame:
    """Merge scored events into ``investigation_timeline``, rewriting only the affected dates.

    Returns:
        The number of stored rows per investigation.
    """
    table = catalog["investigation_timeline"]
    events, event_dates = materialize_with_dates(scored_events, EVENT_DATE)
    table.rewrite(lambda existing: merge_timelines(existing, events), event_dates)
    return (
        table.read()
        .groupBy("investigation_id", "trigger_ip", "hostname")
        .agg(*named_aggregates(stored_rows="count(*)"))
    )


def build_address_graph(
    catalog: Catalog,
    trigger_ip: str,
    now: datetime,
    host: str | None = None,
    window_hours: int = WINDOW_HOURS,
    min_relevance: int = MIN_RELEVANCE,
) -> Graph:
    """Run :func:`investigate_address` and return the relevant nodes and edges for visualization."""
    investigations = investigate_address(catalog, trigger_ip, now, host, window_hours)
    return build_relevant_graph(
        investigations.triggers.rows, investigations.scored, min_relevance
    )


def investigate_hosts(
    catalog: Catalog,
    pattern: str,
    start: datetime,
    end: datetime,
    infer_addresses: bool = True,
) -> HostInvestigation:
    """Investigate matching hosts using the stored tables. Missing tables read as empty.

    Raises:
        ValueError: ``start`` is not before ``end``.
    """
    tables = (catalog.silver_rows, catalog["instance_inventory"].read(), catalog.flows)
    known_hosts = (
        catalog["known_hosts"].read() if catalog["known_hosts"].exists() else None
    )
    return HostInvestigation(*tables, pattern, start, end, infer_addresses, known_hosts)
