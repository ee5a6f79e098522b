"""Strict parsers for numbers, timestamps and JSON in log text.

Malformed values become null instead of failing the job. All expressions are independent of the
session time zone.
"""

from datetime import timedelta

from watchfloor.functions.sql import literal
from watchfloor.functions.text import matches

# Exclusive upper bound in epoch seconds: the start of the year 10000.
_EPOCH_LIMIT = 253_402_300_800
# Epoch values of unknown unit are treated as milliseconds at or above this threshold.
_EPOCH_MILLIS_THRESHOLD = 10**11

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_integer(text: str, data_type: str = "int") -> str:
    """Parse optionally signed ASCII digits as ``data_type``. Null if malformed or out of range."""
    return (
        f"if({matches(text, _INTEGER_PATTERN)}, try_cast({text} AS {data_type}), NULL)"
    )


def parse_iso_timestamp(*candidates: str) -> str:
    """Parse the first candidate that is a valid ISO 8601 timestamp with seconds and a time zone."""
    timestamps = (
        f"if({matches(text, _ISO_TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp), NULL)"
        for text in candidates
    )
    return f"coalesce({', '.join(timestamps)})"


def parse_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp, truncating fractions. Null outside the years 1970-9999."""
    return (
        f"if({seconds} >= 0 AND {seconds} < {_EPOCH_LIMIT},"
        f" timestamp_seconds(cast({seconds} AS bigint)), NULL)"
    )


def parse_epoch_seconds_or_millis(epoch: str) -> str:
    """Convert an integer epoch to a timestamp, inferring seconds or milliseconds by magnitude."""
    return f"""CASE WHEN {epoch} < 0 THEN NULL
                    WHEN {epoch} < {_EPOCH_MILLIS_THRESHOLD} THEN timestamp_seconds({epoch})
                    WHEN {epoch} < {_EPOCH_LIMIT * 1000} THEN timestamp_millis({epoch}) END"""


def time_bucket(timestamp: str, bucket_seconds: int | str) -> str:
    """Compute the index of the fixed-width bucket containing ``timestamp``, counted from the epoch."""
    return f"floor(unix_seconds({timestamp}) / ({bucket_seconds}))"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from ``timestamp``."""
    return f"date_from_unix_date(int({time_bucket(timestamp, 86_400)}))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01'))"


def add_duration(timestamp: str, duration: timedelta) -> str:
    """Add an exact duration to ``timestamp``. Avoids day intervals, which are affected by DST."""
    return f"timestamp_micros(unix_micros({timestamp}) + {duration // timedelta(microseconds=1)})"


def elapsed_units(start: str, end: str, unit_seconds: int = 1) -> str:
    """Compute the time from ``start`` to ``end`` in units of ``unit_seconds``, rounded down."""
    return f"floor((unix_micros({end}) - unix_micros({start})) / {unit_seconds * 1_000_000})"


def parse_json_object(text: str, data_type: str) -> str:
    """Parse ``text`` as a struct or map. Null unless it is a single well-formed JSON object.

    A type mismatch nulls only the affected field, and a field declared as a string keeps the raw
    JSON of an object or array. Plain ``from_json`` ignores trailing content and cannot distinguish
    malformed input from an empty object, so the text is parsed inside a wrapper object. The result
    has exactly the wrapper's two keys only if the embedded text is a single well-formed value.
    """
    wrapped_json = f"""concat('{{"value":', {text}, ',"closed":null}}')"""
    wrapper_schema = literal(f"map<string, {data_type}>")
    return (
        f"transform(array(from_json({wrapped_json}, {wrapper_schema}, {_STRICT_JSON_OPTIONS})),"
        " parsed -> if(map_keys(parsed) = array('value', 'closed'), parsed['value'], NULL))[0]"
    )


def json_matches_type(text: str, data_type: str) -> str:
    """Check whether JSON ``text`` parses as ``data_type`` without losing values to type mismatches."""
    wrapper_schema = literal(f"struct<value: {data_type}, misfit: string>")
    options = "map('columnNameOfCorruptRecord', 'misfit')"
    parsed = f"""from_json(concat('{{"value":', {text}, '}}'), {wrapper_schema}, {options})"""
    return f"{parsed}.misfit IS NULL"
