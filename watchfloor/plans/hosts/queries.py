"""Plans for each stage of the host event pipeline, from agent output to timeline."""

from collections.abc import Collection
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from watchfloor.catalog import Catalog
from watchfloor.functions.values import parse_epoch_seconds
from watchfloor.investigation import timeline
from watchfloor.investigation.sessions import SESSION_GAP
from watchfloor.normalize import hosts, ocsf, silver
from watchfloor.operators.rows import union_all
from watchfloor.plans.inputs import NOW, LandingInputs, create_scratch_catalog
from watchfloor.sources.hosts import HOST_LANDING_TABLE
from watchfloor.sources.landing import LandingTable
from watchfloor.streaming import rollups

FIRST_RUN_ENDS = NOW - timedelta(days=3)

_MESSAGE = "raw_text AS message"
_EVENT_TIME = f"{parse_epoch_seconds('event_epoch')} AS event_time"


def linux_auth_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user, source, method and outcome from each Linux auth message."""
    agent_events = LandingInputs(spark, data_dir).agent_events()
    return silver.parse_linux_auth(hosts.normalize_host_events(agent_events, ["auth"]))


def host_unrouted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether agent events are routed to a silver table, with the reason if not."""
    agent_events = LandingInputs(spark, data_dir).agent_events()
    return silver.routing_outcomes(hosts.classify_host_events(agent_events))


def host_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events of each host, numbered in chronological order."""
    return timeline.with_sequence_numbers(
        timeline.build_host_timeline(LandingInputs(spark, data_dir).silver_rows())
    )


def known_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hosts available for investigation and when each was last seen."""
    return timeline.summarize_hosts(LandingInputs(spark, data_dir).silver_rows())


def host_event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the silver event streams and return the stored events."""
    catalog, checkpoint = create_scratch_catalog(spark)
    rollups.deduplicate_host_events(
        LandingInputs(spark, data_dir).silver_stream(), checkpoint, catalog
    )
    unique_events = catalog["unique_host_events"].read()
    return unique_events.selectExpr(
        "event_id",
        "silver_table",
        "event_time",
        "hostname",
        "coalesce(user_name, acting_user) AS user_name",
    )


def login_sessions_stream(
    spark: SparkSession, data_dir: str, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize the event stream by user and host and return the stored sessions."""
    catalog, checkpoint = create_scratch_catalog(spark)
    tables = [silver.AUTHENTICATIONS, silver.PROCESS_EXECUTIONS]
    events = LandingInputs(spark, data_dir).silver_stream(tables)
    rollups.maintain_login_sessions(events, checkpoint, catalog, session_gap)
    return catalog["login_sessions"].read().drop("open_until", "event_date")


def _host_landing_table(data_dir: str) -> LandingTable:
    return LandingTable.named(data_dir, HOST_LANDING_TABLE)
