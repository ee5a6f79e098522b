"""Per-host activity timelines built from the four silver tables."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import named_aggregates, named, recode, case_of
from watchfloor.functions.text import null_if_empty
from watchfloor.normalize.silver import (
    ACCOUNT_CHANGES,
    AUTHENTICATIONS,
    PROCESS_EXECUTIONS,
    SYSTEM_EVENTS,
)
from watchfloor.operators.lookup import LookupTable
from watchfloor.operators.rows import first_per_key
from watchfloor.operators.running import with_row_number

KNOWN_HOST_SCHEMA = (
    "hostname string, row_count bigint, first_time timestamp, last_time timestamp"
)

CATEGORIES = {
    AUTHENTICATIONS.name: "authentication",
    PROCESS_EXECUTIONS.name: "process_execution",
    ACCOUNT_CHANGES.name: "account_change",
    SYSTEM_EVENTS.name: "system_event",
}
_ACTIONS = {PROCESS_EXECUTIONS.name: "'executed'", SYSTEM_EVENTS.name: "'system'"}
_DETAILS = {
    AUTHENTICATIONS.name: "concat_ws(' ', auth_method, 'from', source_ip)",
    PROCESS_EXECUTIONS.name: "command_line",
    ACCOUNT_CHANGES.name: "concat_ws(' -> ', acting_user, target_user)",
    SYSTEM_EVENTS.name: "message",
}

# Deduplication key. Grouping by all three allows predicate pushdown on time and category.
_COMMON_COLUMNS = ("event_id", "event_time", "event_category")
# Duplicates may differ in these columns, which act as tiebreakers in this order.
_TIEBREAK_COLUMNS = (
    "hostname",
    "os_type",
    "user_name",
    "action",
    "detail",
    "source_ip",
    "status",
    "program",
)


def normalize_events(silver: DataFrame) -> DataFrame:
    """Map silver rows that have a timestamp and hostname to a common schema, keeping duplicates."""
    return silver.filter("event_time IS NOT NULL AND hostname != ''").selectExpr(
        "event_id",
        "hostname",
        "event_time",
        "os_type",
        "source_ip",
        "program",
        *named(
            user_name=null_if_empty("coalesce(user_name, acting_user)"),
            event_category=recode("silver_table", CATEGORIES),
            action=case_of("silver_table", _ACTIONS, "action"),
            detail=case_of("silver_table", _DETAILS),
            status="coalesce(status, 'unknown')",
        ),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events deterministically, regardless of arrival order."""
    input_columns = events.columns
    return first_per_key(
        events,
        _COMMON_COLUMNS,
        [name for name in _TIEBREAK_COLUMNS if name in input_columns],
    )


def build_host_timeline(silver: DataFrame) -> DataFrame:
    """Return normalized, deduplicated events for all hosts, in no particular order."""
    return deduplicate_events(normalize_events(silver))


def prefilter_silver_for_hosts(silver: DataFrame, hosts: DataFrame) -> DataFrame:
    """Filter silver to the rows needed for ``hosts`` without changing their timelines.

    Event IDs concatenate hostname and message without a separator, so they can collide across
    hosts, and deduplication keeps the hostname that sorts first. Rows whose hostname is a prefix
    of a requested hostname are therefore included too.
    """
    prefixes_expr = (
        "transform(sequence(1, length(hostname)), size -> left(hostname, size))"
    )
    distinct_hosts = hosts.select("hostname").filter("hostname != ''").distinct()
    hostname_prefixes = distinct_hosts.selectExpr(
        f"explode({prefixes_expr}) AS hostname"
    )
    return LookupTable.of(hostname_prefixes).join(silver, ["hostname"], "left_semi")


def with_sequence_numbers(timeline: DataFrame) -> DataFrame:
    """Number each host's events in chronological order."""
    return with_row_number(
        timeline, ["hostname"], ["event_time", "event_id"], "entry_number"
    ).select(
        "event_id",
        "hostname",
        "entry_number",
        "event_time",
        "os_type",
        "user_name",
        "event_category",
        "action",
        "detail",
        "source_ip",
        "status",
        "program",
    )


def summarize_hosts(silver: DataFrame) -> DataFrame:
    """Return the row count and first and last event time for each host in the silver tables."""
    time_aggs = named_aggregates(
        first_time="min(event_time)", last_time="max(event_time)"
    )
    host_events = silver.filter("hostname != ''")
    return host_events.groupBy("hostname").agg(
        *named_aggregates(row_count="count(*)"), *time_aggs
    )


def add_up_hosts(parts: DataFrame) -> DataFrame:
    """Merge per-batch :func:`summarize_hosts` results into one summary per host."""
    time_aggs = named_aggregates(
        first_time="min(first_time)", last_time="max(last_time)"
    )
    return parts.groupBy("hostname").agg(
        *named_aggregates(row_count="sum(row_count)"), *time_aggs
    )
