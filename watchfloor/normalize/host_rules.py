"""Rules that filter flat ``ocsf.HOST`` events and parse them into silver table columns.

Patterns and phrases are evaluated in order, and the first match is used.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from watchfloor.functions.sql import case_when, is_in, recode
from watchfloor.functions.text import (
    extract_first_match,
    classify_by_phrase,
    contains_any,
    matches,
)
from watchfloor.normalize import hosts, ocsf


@dataclass(frozen=True)
class Rule:
    """A filter and column mapping that convert a bronze table's events to silver rows."""

    bronze_table: str
    columns: Mapping[str, str]
    where: str = "true"

    @property
    def condition(self) -> str:
        """SQL predicate matching events that belong to this bronze table and pass the filter."""
        source_filter = is_in("source_type", hosts.BRONZE_TABLES[self.bronze_table])
        return f"({source_filter} AND ({self.where}))"


# Helper column that the rules require in addition to the event columns.
LOWERCASE_MESSAGE = "if(source_type = 'auth', lower(message), NULL) AS lowered"

_STATUS = recode(
    "status_id", {ocsf.SUCCESS: "success", ocsf.FAILURE: "failure"}, "unknown"
)

# Patterns that filter out auth log noise and extract the username from the remaining lines.
_AUTH_NOISE = matches(
    "message", r"-- No entries --|Session \d+ logged out|Removed session \d+"
)
_AUTH_USER = extract_first_match(
    "message",
    r"(?:Accepted|Failed)\s+\S+\s+for\s+(\S+)",
    r"Postponed\s+\S+\s+for\s+(\S+)",
    r"of user (\S+)\.",
    r"sudo:\s+(\S+)\s+:",
    r"acct=(\S+)",
    r"Invalid user (\S+)",
)
# Phrases that identify the authentication method and action in an auth log line.
_AUTH_METHODS = {
    contains_any("message", ["publickey"]): "ssh_publickey",
    contains_any("message", ["password"]): "ssh_password",
    contains_any("lowered", ["sudo"]): "sudo",
    contains_any("lowered", ["su[", "su:"]): "su",
}
_AUTH_ACTIONS = {
    "login": ["accepted", "session opened", "new session"],
    "logout": ["session closed", "logged out", "removed session"],
    "escalation": ["sudo", "su[", "su:"],
    "failed_login": ["failed", "invalid user"],
}

LINUX_AUTHENTICATION = Rule(
    "host_auth",
    where=f"NOT {_AUTH_NOISE}",
    columns={
        "user_name": f"coalesce({_AUTH_USER}, actor_name)",
        "source_ip": extract_first_match("message", r"from\s+(\d+\.\d+\.\d+\.\d+)"),
        "auth_method": case_when(_AUTH_METHODS, "unknown"),
        "action": classify_by_phrase("lowered", _AUTH_ACTIONS, "unknown"),
        "status": _STATUS,
        "message": "message",
    },
)

_LOGON_METHODS = {4624: "console", 4625: "console", 4648: "runas"}

WINDOWS_LOGON = Rule(
    "host_windows_events",
    where=f"""class_uid = {ocsf.AUTHENTICATION}
              AND (event_code IS NULL OR {is_in("event_code", hosts.LOGON_ACTIONS)})""",
    columns={
        "user_name": "actor_name",
        "source_ip": extract_first_match("message", r"Source Network Address:\s+(\S+)"),
        "auth_method": recode("event_code", _LOGON_METHODS, "unknown"),
        "action": recode("event_code", hosts.LOGON_ACTIONS, "unknown"),
        "status": _STATUS,
        "event_code": "event_code",
        "message": "message",
    },
)

# The agent reads history files under its own account, so extract the owner from the file path.
_HISTORY_OWNER = extract_first_match(
    "source_name", r"/home/([^/]+)/\.bash_history", r"/(root)/\.bash_history"
)

SHELL_COMMAND = Rule(
    "host_commands",
    columns={
        "user_name": f"coalesce({_HISTORY_OWNER}, actor_name)",
        "command_line": "message",
        "source_type": "'bash_history'",
        "status": "'unknown'",
    },
)

_DECIMAL_PID = extract_first_match("message", r"(?<!\w)pid=(\d+)")

AUDITED_PROCESS = Rule(
    "host_auditd",
    where="audit_type = 'process'",
    columns={
        "user_name": "actor_name",
        "command_line": extract_first_match("message", 'exe="([^"]+)"', r"exe=(\S+)"),
        "parent_process": extract_first_match("message", r"ppid=(\d+)"),
        "pid": f"try_cast({_DECIMAL_PID} AS int)",
        "source_type": "'auditd_execve'",
        "status": _STATUS,
    },
)

# Nine significant hex digits are enough to detect a PID that overflows an int.
_HEXADECIMAL_PID = extract_first_match(
    "message", r"New Process ID:\s+0x0*([0-9a-fA-F]{1,9})"
)

WINDOWS_PROCESS = Rule(
    "host_windows_events",
    where=f"win_event_type = 'process' OR event_code = {hosts.PROCESS_CREATED}",
    columns={
        "user_name": "actor_name",
        "command_line": extract_first_match("message", r"New Process Name:\s+(\S+)"),
        "parent_process": extract_first_match(
            "message", r"Creator Process Name:\s+(\S+)"
        ),
        "pid": f"try_cast(conv({_HEXADECIMAL_PID}, 16, 10) AS int)",
        "source_type": "'windows_process_creation'",
        "status": _STATUS,
    },
)

# Linux account management commands and their actions. The target account is the last argument.
_ACCOUNT_TOOLS = {
    "useradd": "create",
    "userdel": "delete",
    "passwd": "password_change",
    "usermod": "update",
    "groupadd": "create",
}
_HAS_ARGUMENTS = matches("message", rf"(?:{'|'.join(_ACCOUNT_TOOLS)})\s")
_LAST_WORD = extract_first_match("message", r"\s(\S++)\z")

LINUX_ACCOUNT_CHANGE = Rule(
    "host_auth",
    where=contains_any("lowered", _ACCOUNT_TOOLS),
    columns={
        "acting_user": "coalesce(actor_name, 'root')",
        "target_user": f"if({_HAS_ARGUMENTS}, {_LAST_WORD}, NULL)",
        "action": case_when(
            {
                contains_any("lowered", [tool]): action
                for tool, action in _ACCOUNT_TOOLS.items()
            }
        ),
    },
)

WINDOWS_ACCOUNT_CHANGE = Rule(
    "host_windows_events",
    where=f"class_uid = {ocsf.ACCOUNT_CHANGE}",
    columns={
        "acting_user": "actor_name",
        "target_user": extract_first_match(
            "message", r"(?s)Target Account:.*?Account Name:\s+(\S+)"
        ),
        "action": recode("event_code", hosts.ACCOUNT_ACTIONS),
    },
)

SYSLOG_MESSAGE = Rule(
    "host_syslog",
    columns={
        "user_name": "actor_name",
        "program": extract_first_match(
            "message", r"\A\w+\s+\d+\s+[\d:]+\s+\S+\s+(\S+?)[\[:]"
        ),
        "message": "message",
    },
)

_GENERIC_MESSAGE_COLUMNS = {
    "user_name": "actor_name",
    "program": "source_type",
    "message": "message",
}

OTHER_AUDIT_RECORD = Rule(
    "host_auditd",
    where="audit_type NOT IN ('process', 'auth', 'account')",
    columns=_GENERIC_MESSAGE_COLUMNS,
)
WINDOWS_SYSTEM_MESSAGE = Rule(
    "host_windows_events",
    where=f"class_uid = {ocsf.API_ACTIVITY}",
    columns=_GENERIC_MESSAGE_COLUMNS,
)
