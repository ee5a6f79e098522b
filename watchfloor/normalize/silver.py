"""The four silver host tables, which group events by activity across logs and operating systems."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchfloor.functions.sql import array_of, literal, named_aggregates, named, is_in
from watchfloor.functions.text import sha256_hex
from watchfloor.functions.values import utc_date, format_utc_timestamp
from watchfloor.normalize import host_rules
from watchfloor.normalize.host_rules import LOWERCASE_MESSAGE, Rule
from watchfloor.operators.rows import with_columns_evaluated_once

_NUMERIC_COLUMNS = ("event_code", "pid")
_LOGIN_COLUMNS = ("user_name", "source_ip", "auth_method", "action")


@dataclass(frozen=True)
class SilverTable:
    """A silver table and the rules that populate it."""

    name: str
    rules: tuple[Rule, ...]

    @property
    def bronze_tables(self) -> list[str]:
        return list(dict.fromkeys(rule.bronze_table for rule in self.rules))

    @property
    def own_columns(self) -> dict[str, str]:
        """The columns populated by this table's rules, mapped to their data types."""
        names = (name for rule in self.rules for name in rule.columns)
        return {name: "int" if name in _NUMERIC_COLUMNS else "string" for name in names}

    @property
    def schema(self) -> str:
        return f"{self.parsed_schema}, raw_event string"

    @property
    def parsed_schema(self) -> str:
        """The table schema as a DDL string, excluding ``raw_event``."""
        rule_columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.own_columns.items()
        )
        return f"""event_id string, event_time timestamp, hostname string, os_type string, {rule_columns_ddl},
                   source_table string, ingested_at timestamp"""


AUTHENTICATIONS = SilverTable(
    "host_authentications", (host_rules.WINDOWS_LOGON, host_rules.LINUX_AUTHENTICATION)
)
PROCESS_EXECUTIONS = SilverTable(
    "host_process_executions",
    (host_rules.WINDOWS_PROCESS, host_rules.AUDITED_PROCESS, host_rules.SHELL_COMMAND),
)
ACCOUNT_CHANGES = SilverTable(
    "host_account_changes",
    (host_rules.WINDOWS_ACCOUNT_CHANGE, host_rules.LINUX_ACCOUNT_CHANGE),
)
SYSTEM_EVENTS = SilverTable(
    "host_system_events",
    (
        host_rules.WINDOWS_SYSTEM_MESSAGE,
        host_rules.SYSLOG_MESSAGE,
        host_rules.OTHER_AUDIT_RECORD,
    ),
)
SILVER_TABLES = (AUTHENTICATIONS, PROCESS_EXECUTIONS, ACCOUNT_CHANGES, SYSTEM_EVENTS)

_COMBINED_TABLE = SilverTable(
    "", tuple(rule for table in SILVER_TABLES for rule in table.rules)
)
UNIQUE_EVENT_SCHEMA = (
    f"silver_table string, {_COMBINED_TABLE.parsed_schema}, event_date date"
)

# Deduplication key: events share an ID if they match on table, timestamp (to the second), host and
# the first 256 characters of the message. Rules still parse, and tables store, the full message.
_EVENT_ID = sha256_hex(
    "silver_table",
    format_utc_timestamp("event_time"),
    "hostname",
    "left(whole_message, 256)",
    separator="",
)


def silver_rows(
    events: DataFrame, tables: Collection[SilverTable] = SILVER_TABLES
) -> DataFrame:
    """Return one row per host event and matching silver table, identified by ``silver_table``.

    The events are scanned once for all tables. Each row has the columns of every silver table,
    with nulls for those that its rule does not populate.
    """
    table_rules = [(table, rule) for table in tables for rule in table.rules]
    rule_index_exprs = (
        f"if({rule.condition}, {index}, NULL)"
        for index, (_, rule) in enumerate(table_rules)
    )
    column_mappings = [
        {
            "silver_table": literal(table.name),
            "source_table": literal(rule.bronze_table),
        }
        | dict(rule.columns)
        for table, rule in table_rules
    ]
    column_types = {"silver_table": "string", **_COMBINED_TABLE.own_columns}
    columns = {
        name: _build_rule_case_expr(column_mappings, name, data_type)
        for name, data_type in column_types.items()
    }
    # A single projection generates a method too large for the JVM to JIT-compile, which runs at
    # half the speed. Codegen starts a new method at each ``with_columns_evaluated_once``.
    login_columns = {name: columns.pop(name) for name in _LOGIN_COLUMNS}
    routed_events = (
        with_columns_evaluated_once(
            events.selectExpr("*", LOWERCASE_MESSAGE), rules=array_of(rule_index_exprs)
        )
        .selectExpr("*", "explode(rules) AS rule")
        .filter("rule IS NOT NULL")
        .selectExpr("*", *named(**login_columns))
    )
    return (
        with_columns_evaluated_once(
            routed_events,
            source_table=_build_rule_case_expr(
                column_mappings, "source_table", "string"
            ),
        )
        .selectExpr(
            "event_time",
            "hostname",
            "os_type",
            "source_table",
            *login_columns,
            *named(**columns),
            *named(
                raw_event="raw_data", ingested_at="landed_at", whole_message="message"
            ),
        )
        .selectExpr(*named(event_id=_EVENT_ID), "* EXCEPT (whole_message)")
    )


def _build_rule_case_expr(
    column_mappings: list[dict[str, str]], column: str, data_type: str
) -> str:
    """Build a CASE expression that selects a column's value by the ``rule`` index.

    Rules with identical expressions share one branch.
    """
    rule_indices_by_expr = defaultdict(list)
    for index, mapping in enumerate(column_mappings):
        if column in mapping:
            rule_indices_by_expr[mapping[column]].append(index)
    branches = [
        f"WHEN {is_in('rule', indices)} THEN {expr}"
        for expr, indices in rule_indices_by_expr.items()
    ]
    return (
        f"CASE {' '.join(branches)} END" if branches else f"cast(NULL AS {data_type})"
    )


def parse_linux_auth(events: DataFrame) -> DataFrame:
    """Extract the user, source IP, method and action from Linux auth messages, excluding noise."""
    rule = host_rules.LINUX_AUTHENTICATION
    login_columns = {name: rule.columns[name] for name in _LOGIN_COLUMNS}
    auth_events = events.filter(rule.condition).selectExpr("*", LOWERCASE_MESSAGE)
    return auth_events.selectExpr(
        "event_time", "hostname", *named(**login_columns), "status_id", "message"
    )


def routing_outcomes(events: DataFrame) -> DataFrame:
    """Count events and hosts by source type and outcome: routed to silver, or exclusion reason."""
    is_routed = " OR ".join(rule.condition for rule in _COMBINED_TABLE.rules)
    outcome = f"""CASE WHEN os_type IS NULL THEN 'unknown_source'
                       WHEN {is_routed} THEN 'routed'
                       WHEN source_type = 'auth' THEN 'auth_noise'
                       WHEN source_type = 'auditd' THEN 'audit_unclaimed'
                       ELSE 'windows_unclaimed' END"""
    return (
        events.selectExpr("*", LOWERCASE_MESSAGE)
        .selectExpr("source_type", "hostname", *named(outcome=outcome))
        .groupBy("source_type", "outcome")
        .agg(
            *named_aggregates(
                event_count="count(*)", host_count="count(DISTINCT hostname)"
            )
        )
    )


def daily_authentications(authentications: DataFrame) -> DataFrame:
    """Count rows, distinct events and distinct source IPs per host and day.

    Rewriting the table must not change these counts.
    """
    return (
        authentications.selectExpr("*", *named(event_date=utc_date("event_time")))
        .groupBy("hostname", "event_date")
        .agg(
            *named_aggregates(
                row_count="count(*)",
                event_count="count(DISTINCT event_id)",
                source_ip_count="count(DISTINCT source_ip)",
                first_time="min(event_time)",
                last_time="max(event_time)",
            )
        )
    )
