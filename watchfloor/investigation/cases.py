"""Investigations of suspicious IPs: the hosts they authenticated to and the related activity."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from watchfloor.functions.sql import (
    array_of,
    between,
    literal,
    named_aggregates,
    named,
    is_in,
)
from watchfloor.functions.text import sha256_hex, matches
from watchfloor.functions.values import utc_date, format_utc_timestamp
from watchfloor.investigation.identities import build_identity_chains
from watchfloor.investigation.timeline import (
    build_host_timeline,
    prefilter_silver_for_hosts,
)
from watchfloor.normalize.silver import AUTHENTICATIONS
from watchfloor.operators.lookup import LookupTable
from watchfloor.operators.merge import merge
from watchfloor.operators.rows import first_per_key, union_all
from watchfloor.storage.scratch import materialize

WINDOW_HOURS = 24

# Programs whose messages are background noise on any host.
ROUTINE_PROGRAMS = (
    "cron",
    "logrotate",
    "systemd",
    "systemd-logind",
    "dhclient",
    "networkd",
    "resolved",
)

STORED_TIMELINE_SCHEMA = """
    event_id string, event_time timestamp, hostname string, user_name string, event_category string,
    action string, detail string, relevance_score int, identity_chain_id string,
    investigation_id string, trigger_ip string, trigger_time timestamp, trigger_user string,
    os_type string, source_ip string, status string, program string"""
EVENT_DATE = utc_date("event_time")
# Columns updated when a later investigation upserts an existing event.
_ASSESSMENT_COLUMNS = (
    "investigation_id",
    "trigger_ip",
    "trigger_time",
    "trigger_user",
    "relevance_score",
    "identity_chain_id",
    "detail",
)

_TRIGGER_SORT_COLUMNS = ("trigger_time", "trigger_event_id")

IS_TRIGGER_AUTH = "event_category = 'authentication' AND source_ip = trigger_ip"
_IS_CHAIN_MEMBER = "identity_chain_id IS NOT NULL"
_IS_ROUTINE = matches("program", rf"(?i)\A(?:{'|'.join(ROUTINE_PROGRAMS)})\z")
_RELEVANCE_SCORE = f"""CASE
    WHEN trigger_user IS NULL THEN 50
    WHEN {IS_TRIGGER_AUTH} THEN 100
    WHEN {_IS_CHAIN_MEMBER} AND action = 'escalation' THEN 95
    WHEN {_IS_CHAIN_MEMBER} AND event_category IN ('process_execution', 'account_change') THEN 90
    WHEN user_name = trigger_user AND event_category = 'authentication' THEN 80
    WHEN user_name = trigger_user AND event_category = 'system_event' THEN 70
    WHEN {_IS_CHAIN_MEMBER} AND event_category = 'system_event' THEN 50
    WHEN {_IS_ROUTINE} THEN 10
    WHEN user_name IS NOT NULL AND NOT {_IS_CHAIN_MEMBER} THEN 20
    ELSE 15 END"""


# A small collection of IPs, or a lookup table of any size with a ``source_ip`` column.
Addresses = Collection[str] | LookupTable


@dataclass(frozen=True)
class Investigations:
    """A batch of investigations, one per trigger IP and host.

    Attributes:
        triggers: One row per investigation, as returned by :func:`find_triggers`.
        silver: Silver rows for the investigated hosts within the time window.
    """

    triggers: LookupTable
    silver: DataFrame

    @classmethod
    def open(
        cls,
        silver: DataFrame,
        trigger_ips: Addresses,
        now: datetime,
        window_hours: int = WINDOW_HOURS,
        host: str | None = None,
    ) -> Investigations:
        """Open investigations for every host a trigger IP authenticated to, or only for ``host``.

        Events from other hosts are filtered out at the scan, before any shuffle.
        """
        recent_events = filter_time_window(silver, now, window_hours)
        if host is None:
            authentications = recent_events.filter(
                f"silver_table = {literal(AUTHENTICATIONS.name)}"
            )
            host_events = prefilter_silver_for_hosts(
                recent_events, _filter_by_source_ip(authentications, trigger_ips)
            )
        else:
            requested_host = silver.sparkSession.range(1).selectExpr(
                *named(hostname=literal(host))
            )
            host_events = prefilter_silver_for_hosts(recent_events, requested_host)
        events = materialize(host_events.drop("raw_event"))
        return cls(
            LookupTable.of(
                find_triggers(build_host_timeline(events), trigger_ips, host)
            ),
            events,
        )

    def first_hosts_only(self) -> Investigations:
        """Keep only the host where each trigger IP was first seen."""
        first_triggers = with_first_flag(self.triggers.rows).filter("is_first")
        return Investigations(LookupTable.of(first_triggers), self.silver)

    @cached_property
    def chains(self) -> DataFrame:
        return build_identity_chains(self.triggers.rows, self.silver)

    @cached_property
    def scored(self) -> DataFrame:
        """All events on each investigation's host, with a ``relevance_score`` from 10 to 100."""
        chain_members = LookupTable.of(self.chains.drop("hops"))
        events = self.triggers.join(build_host_timeline(self.silver), ["hostname"])
        return chain_members.join(
            events, ["investigation_id", "user_name"], "left"
        ).selectExpr("*", *named(relevance_score=_RELEVANCE_SCORE))


def filter_time_window(
    events: DataFrame, now: datetime, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Filter events to the ``window_hours`` ending at ``now``, inclusive of both bounds."""
    return events.filter(
        between("event_time", now - timedelta(hours=window_hours), now)
    )


def find_triggers(
    timeline: DataFrame, trigger_ips: Addresses, host: str | None = None
) -> DataFrame:
    """Find the time and user of the first authentication for each trigger IP and host.

    If ``host`` is given, IPs that never authenticated to it get a row with a null time and user.
    """
    authentications = timeline.filter("event_category = 'authentication'")
    candidates = _filter_by_source_ip(authentications, trigger_ips).selectExpr(
        "hostname",
        "event_id AS trigger_event_id",
        *named(
            trigger_ip="source_ip", trigger_time="event_time", trigger_user="user_name"
        ),
    )
    if host is not None:
        trigger_ip_expr = f"explode({array_of(map(literal, trigger_ips))})"
        placeholder_columns = named(hostname=literal(host), trigger_ip=trigger_ip_expr)
        host_candidates = candidates.filter(f"hostname = {literal(host)}")
        candidates = union_all(
            [
                host_candidates,
                timeline.sparkSession.range(1).selectExpr(*placeholder_columns),
            ]
        )
    triggers = first_per_key(
        candidates,
        ["trigger_ip", "hostname"],
        _TRIGGER_SORT_COLUMNS,
        trigger_events="count(trigger_event_id)",
    )
    return triggers.selectExpr(
        *named(
            investigation_id=sha256_hex(
                "trigger_ip", "hostname", format_utc_timestamp("trigger_time")
            )
        ),
        "*",
    )


def _filter_by_source_ip(events: DataFrame, addresses: Addresses) -> DataFrame:
    if isinstance(addresses, LookupTable):
        return addresses.join(events, ["source_ip"], "left_semi")
    return events.filter(is_in("source_ip", addresses))


def with_first_flag(triggers: DataFrame) -> DataFrame:
    """Add an ``is_first`` column flagging the host where each trigger IP was first seen."""
    first_host_per_ip = first_per_key(
        triggers, ["trigger_ip"], _TRIGGER_SORT_COLUMNS
    ).selectExpr("trigger_ip", "hostname AS first_host")
    return (
        LookupTable.of(first_host_per_ip)
        .join(triggers, ["trigger_ip"])
        .selectExpr(*triggers.columns, "hostname <=> first_host AS is_first")
    )


def summarize_investigations(scored_events: DataFrame) -> DataFrame:
    """Summarize event counts by category, time range and active chain members per investigation."""
    return scored_events.groupBy(
        "investigation_id", "trigger_ip", "hostname", "trigger_events"
    ).agg(
        *named_aggregates(
            total_events="count(*)",
            authentications="count_if(event_category = 'authentication')",
            process_executions="count_if(event_category = 'process_execution')",
            account_changes="count_if(event_category = 'account_change')",
            system_events="count_if(event_category = 'system_event')",
            first_time="min(event_time)",
            last_time="max(event_time)",
            chain_members=f"sort_array(collect_set(user_name) FILTER (WHERE {_IS_CHAIN_MEMBER}))",
        )
    )


def merge_timelines(stored_events: DataFrame, scored_events: DataFrame) -> DataFrame:
    """Upsert scored events, overwriting the assessment columns of existing rows.

    An event in several investigations is assigned to the one with the highest relevance score.
    """
    deduplicated = first_per_key(
        scored_events, ["event_id"], ["-relevance_score", "investigation_id"]
    )
    return merge(
        stored_events,
        deduplicated,
        ["event_id"],
        {name: f"new.{name}" for name in _ASSESSMENT_COLUMNS},
    )
