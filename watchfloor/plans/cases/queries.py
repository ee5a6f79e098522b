"""Plans that investigate every host with an authentication from a suspicious IP address."""

from collections.abc import Collection
from datetime import datetime
from operator import call

from pyspark.sql import DataFrame, SparkSession

from watchfloor.detection import logins
from watchfloor.detection.matching import build_indicator_index
from watchfloor.functions.sql import literal
from watchfloor.investigation import case_graph, cases
from watchfloor.investigation.timeline import normalize_events, build_host_timeline
from watchfloor.jobs.alerts import ingest_flows
from watchfloor.jobs.investigation import investigate_alerts, store_timeline
from watchfloor.normalize.silver import AUTHENTICATIONS, SILVER_TABLES
from watchfloor.plans.inputs import NOW, LandingInputs, create_scratch_catalog
from watchfloor.storage.scratch import materialize
from watchfloor.streaming.runner import run_in_parallel

TRIGGER_IPS = ("203.0.113.66", "198.51.100.23")

Addresses = Collection[str]


def investigation_triggers(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Return the time and user of each trigger IP's first login per host in the last day."""
    recent_df = cases.filter_time_window(_load_authentications(spark, data_dir), now)
    triggers_df = materialize(cases.find_triggers(recent_df, trigger_ips))
    return cases.with_first_flag(triggers_df).drop("trigger_event_id")


def identity_chains(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Return the chain of accounts assumed by each investigation's initial user."""
    return _open_investigations(spark, data_dir, trigger_ips, now).chains


def scored_timeline(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Return all events on each investigated host, scored by relevance to the intrusion."""
    return _open_investigations(spark, data_dir, trigger_ips, now).scored.select(
        "investigation_id",
        "event_id",
        "event_time",
        "hostname",
        "user_name",
        "event_category",
        "action",
        "detail",
        "source_ip",
        "relevance_score",
        "identity_chain_id",
    )


def investigation_summary(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Summarize each investigation's size and the active members of its identity chain."""
    return cases.summarize_investigations(
        _open_investigations(spark, data_dir, trigger_ips, now).scored
    )


def investigation_nodes(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Return all nodes of each investigation's graph."""
    investigations = _open_investigations(spark, data_dir, trigger_ips, now)
    return case_graph.build_case_nodes(
        investigations.triggers.rows, investigations.scored
    )


def investigation_edges(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Return all edges of each investigation's graph."""
    return case_graph.build_case_edges(
        _open_investigations(spark, data_dir, trigger_ips, now).scored
    )


def investigation_graph(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Return each investigation's relevant nodes, collapsing the rest into a single node."""
    investigations = _open_investigations(spark, data_dir, trigger_ips, now)
    return case_graph.build_relevant_graph(
        investigations.triggers.rows, investigations.scored
    ).nodes


def investigation_graph_edges(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Return the edges between the nodes of :func:`investigation_graph`."""
    investigations = _open_investigations(spark, data_dir, trigger_ips, now)
    return case_graph.build_relevant_graph(
        investigations.triggers.rows, investigations.scored
    ).edges.select(
        "investigation_id", "event_id", "dst_id", "src_id", "label", "event_time"
    )


def investigation_materialize(
    spark: SparkSession,
    data_dir: str,
    trigger_ips: Addresses = TRIGGER_IPS,
    now: datetime = NOW,
) -> DataFrame:
    """Write the timeline for each trigger IP in sequence and return the stored table."""
    scored_df = _open_investigations(spark, data_dir, trigger_ips, now).scored
    catalog, _ = create_scratch_catalog(spark)
    for trigger_ip in trigger_ips:
        store_timeline(catalog, scored_df.filter(f"trigger_ip = {literal(trigger_ip)}"))
    timeline_df = catalog["investigation_timeline"].read()
    return timeline_df.drop("os_type", "source_ip", "status", "program")


def alert_to_investigation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    window_hours: int = cases.WINDOW_HOURS,
) -> DataFrame:
    """Return scored timelines for all hosts with a login from an IP that triggered an alert."""
    inputs = LandingInputs(spark, data_dir)
    catalog, checkpoint = create_scratch_catalog(spark)

    def load_flows() -> None:
        ingest_flows(inputs.flow_sources(until=now), checkpoint, catalog)

    def load_indicators() -> None:
        catalog["indicators"].append(inputs.indicators(now))

    def load_host_events() -> None:
        recent_df = materialize(
            cases.filter_time_window(inputs.silver_rows(), now, window_hours)
        )
        for table in SILVER_TABLES:
            catalog[table.name].append(
                recent_df.filter(f"silver_table = {literal(table.name)}")
            )

    run_in_parallel(spark, call, [load_flows, load_indicators, load_host_events])
    return investigate_alerts(checkpoint, catalog, now, window_hours).select(
        "investigation_id",
        "event_id",
        "trigger_ip",
        "hostname",
        "trigger_time",
        "trigger_user",
        "alert_count",
        "confidence_score",
        "event_time",
        "user_name",
        "event_category",
        "action",
        "relevance_score",
        "identity_chain_id",
    )


def indicator_logins(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return logins and login attempts from IPs that match active threat indicators."""
    indicator_index = build_indicator_index(
        LandingInputs(spark, data_dir).indicators(now), now
    )
    return logins.find_indicator_logins(
        _load_authentications(spark, data_dir), indicator_index
    )


def _load_authentications(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_host_timeline(
        LandingInputs(spark, data_dir).silver_rows([AUTHENTICATIONS])
    )


def _open_investigations(
    spark: SparkSession, data_dir: str, trigger_ips: Addresses, now: datetime
) -> cases.Investigations:
    return cases.Investigations.open(
        LandingInputs(spark, data_dir).silver_rows(), trigger_ips, now
    )
