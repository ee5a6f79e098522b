"""SQL expressions for parsing ssh, su and sudo command lines."""

from watchfloor.functions.text import extract_first_match, matches

# The ssh options that take an argument.
SSH_OPTIONS_WITH_ARGUMENT = "ioplFJWbcDELRSemw"

_SSH_DESTINATION = (
    rf"\Assh(?= )(?:\s++(?:-[{SSH_OPTIONS_WITH_ARGUMENT}]\s++\S++|-\S*+))*+\s++(\S+)"
)


def extract_ssh_host(command: str) -> str:
    """Extract the destination host of a command starting with ``ssh``, or null otherwise."""
    return extract_first_match(
        extract_first_match(command, _SSH_DESTINATION), r"(?<![^@])([^@]++)\z"
    )


def extract_ssh_user(command: str) -> str:
    """Extract the user from an ssh command's ``user@host`` destination, or null if absent."""
    return extract_first_match(
        extract_first_match(command, _SSH_DESTINATION), r"\A(\S+)@"
    )


def is_ssh_command(command: str) -> str:
    """Check whether a command starts with ssh or calls it later with options (``sudo ssh -i``)."""
    return matches(command, r"\Assh |(?<!\w)ssh\s+-")


def extract_sudo_su_user(command: str) -> str:
    """Extract the target user of ``su`` or ``sudo`` (assumed root), or null for other commands."""
    is_sudo = matches(command, r"(?i)\Asudo\s")
    is_su = matches(command, r"(?i)\Asu\s")
    first_operand = extract_first_match(command, r"\s([^\s-]\S*)")
    return f"""CASE WHEN {is_sudo} THEN 'root'
                    WHEN {is_su} THEN coalesce({first_operand}, 'root') END"""


def is_history_timestamp(line: str) -> str:
    """Check whether a shell history line is the ``#<epoch>`` timestamp written before a command."""
    is_timestamp = matches(line, r"\A#\s*\d+\s*\z")
    return f"coalesce({is_timestamp}, false)"
