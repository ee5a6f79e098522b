"""SQL expression builders for matching, splitting and hashing strings."""

from collections.abc import Iterable, Mapping

from watchfloor.functions.sql import LiteralValue, case_when, literal

_WHITESPACE = " \t\n\r\f\v"


def matches(text: str, pattern: str) -> str:
    """Check whether the regex ``pattern`` matches anywhere in ``text``."""
    return f"regexp_like({text}, {literal(pattern)})"


def extract_first_match(text: str, *patterns: str) -> str:
    """Extract group 1 from the first match, trying ``patterns`` in order. Null if none match."""
    groups = (
        f"get(regexp_extract_all({text}, {literal(pattern)}, 1), 0)"
        for pattern in patterns
    )
    return f"coalesce({', '.join(groups)})"


def replace_matches(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of ``pattern`` in ``text`` with ``replacement``."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def contains_any(text: str, phrases: Iterable[str]) -> str:
    """Check whether ``text`` contains any of ``phrases``. Several times faster than a regex."""
    conditions = (f"contains({text}, {literal(phrase)})" for phrase in phrases)
    return f"({' OR '.join(conditions)})"


def classify(
    text: str, rules: Mapping[str, LiteralValue], otherwise: LiteralValue = None
) -> str:
    """Map ``text`` to the label of the first matching regex in ``rules``."""
    conditions = {matches(text, pattern): label for pattern, label in rules.items()}
    return case_when(conditions, otherwise)


def classify_by_phrase(
    text: str,
    phrases_by_label: Mapping[LiteralValue, Iterable[str]],
    otherwise: LiteralValue = None,
) -> str:
    """Map ``text`` to the first label that has a phrase contained in it."""
    return case_when(
        {
            contains_any(text, phrases): label
            for label, phrases in phrases_by_label.items()
        },
        otherwise,
    )


def null_if_empty(text: str) -> str:
    """Convert an empty string to null."""
    return f"if({text} = '', NULL, {text})"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace from ``text``."""
    return f"btrim({text}, {literal(_WHITESPACE)})"


def path_segment(path: str, position: int) -> str:
    """Extract a segment of a slash-separated path (1 is first, -1 is last). Null if out of range."""
    return f"try_element_at(split({path}, '/'), {position})"


def sha256_hex(*parts: str, separator: str = "|") -> str:
    """Compute the SHA-256 hex digest of the joined parts. Nulls count as empty, so it is never null."""
    coalesced_parts = ", ".join(f"coalesce({part}, '')" for part in parts)
    return f"sha2(concat_ws({literal(separator)}, {coalesced_parts}), 256)"
