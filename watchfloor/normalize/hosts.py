"""Normalize Linux and Windows agent events to flat ``ocsf.HOST`` events."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from watchfloor.functions.sql import literal, named, is_in, recode, case_of
from watchfloor.functions.text import extract_first_match, classify, classify_by_phrase
from watchfloor.functions.values import parse_epoch_seconds
from watchfloor.normalize import ocsf
from watchfloor.operators.rows import with_columns_evaluated_once

# Source types by Windows channel and by bronze table.
WINDOWS_CHANNELS = {
    "Security": "windows_security",
    "System": "windows_system",
    "Application": "windows_application",
}
WINDOWS_TYPES = tuple(WINDOWS_CHANNELS.values())
LINUX_TABLES = {
    "host_commands": ("bash_history",),
    "host_auth": ("auth",),
    "host_syslog": ("syslog",),
    "host_auditd": ("auditd",),
}
WINDOWS_TABLES = {"host_windows_events": WINDOWS_TYPES}
BRONZE_TABLES = LINUX_TABLES | WINDOWS_TABLES
SOURCE_TYPES = tuple(
    source_type
    for source_types in BRONZE_TABLES.values()
    for source_type in source_types
)

# Windows security event codes and their actions.
LOGON_ACTIONS = {
    4624: "login",
    4625: "failed_login",
    4634: "logout",
    4647: "logout",
    4648: "login",
}
PROCESS_CREATED = 4688
ACCOUNT_ACTIONS = {
    4720: "create",
    4722: "enable",
    4723: "password_change",
    4724: "password_reset",
    4725: "disable",
    4726: "delete",
}

# Linux audit record types by category.
_AUDIT_TYPES = {
    "type=(?:EXECVE|SYSCALL)": "process",
    "type=(?:USER_AUTH|USER_LOGIN|CRED_ACQ)": "auth",
    "type=(?:ADD_USER|DEL_USER|USER_ACCT)": "account",
}

# Case-insensitive phrases that indicate success or failure for each log type.
_OUTCOME_PHRASES = {
    "auth": {
        ocsf.SUCCESS: ["accepted", "session opened"],
        ocsf.FAILURE: ["failed", "authentication failure", "invalid user"],
    },
    "auditd": {ocsf.SUCCESS: ["success=yes"], ocsf.FAILURE: ["success=no"]},
    "windows": {ocsf.SUCCESS: ["audit success"], ocsf.FAILURE: ["audit failure"]},
}

_CODE_DIGITS = extract_first_match("raw_text", r"EventCode=(\d+)")
EVENT_CODE = f"try_cast({_CODE_DIGITS} AS int)"

# Use the agent's routing label if present; otherwise infer the type from the event content.
AUDIT_TYPE = f"if(audit_type != 'unknown', audit_type, {classify('raw_text', _AUDIT_TYPES, 'system')})"
WIN_EVENT_TYPE = f"""CASE WHEN win_event_type != 'unknown' THEN win_event_type
                          WHEN {is_in("event_code", LOGON_ACTIONS)} THEN 'auth'
                          WHEN event_code = {PROCESS_CREATED} THEN 'process'
                          WHEN {is_in("event_code", ACCOUNT_ACTIONS)} THEN 'account'
                          ELSE 'system' END"""
IS_WINDOWS = is_in("source_type", WINDOWS_TYPES)


def normalize_host_events(
    agent_events: DataFrame, source_types: Collection[str] = SOURCE_TYPES
) -> DataFrame:
    """Filter agent events to the given source types and normalize them."""
    return classify_host_events(agent_events.filter(is_in("source_type", source_types)))


def classify_host_events(agent_events: DataFrame) -> DataFrame:
    """Normalize all agent events. Events with an unknown source type get a null ``os_type``."""

    def build_actor_expr(
        windows_pattern: str, auditd_pattern: str, default_expr: str
    ) -> str:
        return f"""CASE WHEN {IS_WINDOWS} THEN {extract_first_match("raw_text", windows_pattern)}
                        WHEN source_type = 'auditd' THEN {extract_first_match("raw_text", auditd_pattern)}
                        ELSE {default_expr} END"""

    status_exprs = {
        log_type: classify_by_phrase("lowered", phrases, ocsf.UNKNOWN)
        for log_type, phrases in _OUTCOME_PHRASES.items()
    } | {"bash_history": literal(ocsf.SUCCESS)}
    is_account_change = (
        f"source_type = 'windows_security' AND {is_in('event_code', ACCOUNT_ACTIONS)}"
    )
    events_with_code = with_columns_evaluated_once(
        agent_events, event_code=f"if({IS_WINDOWS}, {EVENT_CODE}, NULL)"
    )
    helper_columns = named(
        log=f"if({IS_WINDOWS}, 'windows', source_type)",
        lowered=f"if({is_in('log', _OUTCOME_PHRASES)}, lower(raw_text), NULL)",
    )
    return events_with_code.selectExpr("*", *helper_columns).selectExpr(
        "hostname",
        "source_type",
        "source_name",
        "event_code",
        "source_file",
        "landed_at",
        "raw_data",
        *named(
            product="'Host agent'",
            event_time=parse_epoch_seconds("event_epoch"),
            message="raw_text",
            os_type=f"""CASE WHEN {IS_WINDOWS} THEN 'Windows'
                             WHEN {is_in("source_type", SOURCE_TYPES)} THEN 'Linux' END""",
            class_uid=f"""CASE WHEN {is_account_change} THEN {ocsf.ACCOUNT_CHANGE}
                WHEN source_type IN ('auth', 'windows_security') THEN {ocsf.AUTHENTICATION}
                ELSE {ocsf.API_ACTIVITY} END""",
            activity_id=recode(
                "source_type", {"bash_history": ocsf.CREATE}, ocsf.UNKNOWN
            ),
            severity_id=literal(ocsf.INFORMATIONAL),
            status_id=case_of("log", status_exprs, literal(ocsf.UNKNOWN)),
            actor_name=build_actor_expr(
                r"Account Name:\s+(\S+)", r"(?<!\w)uid=(\S+)", "user_name"
            ),
            actor_uid=build_actor_expr(r"Security ID:\s+(\S+)", r"auid=(\S+)", "NULL"),
            obfuscated="source_type = 'bash_history'",
            audit_type=f"if(source_type = 'auditd', {AUDIT_TYPE}, NULL)",
            win_event_type=f"if({IS_WINDOWS}, {WIN_EVENT_TYPE}, NULL)",
        ),
    )
