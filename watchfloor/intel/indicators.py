"""Feed address validation and lifecycle management for network indicators."""

from datetime import datetime

from pyspark.sql import DataFrame

from watchfloor.functions import addresses
from watchfloor.functions.sql import literal, named, recode, case_of
from watchfloor.functions.text import extract_first_match, sha256_hex
from watchfloor.functions.values import time_bucket, parse_integer
from watchfloor.intel.feeds import FEEDS
from watchfloor.operators.networks import with_ip_digits
from watchfloor.operators.rows import (
    with_columns_evaluated_once,
    first_per_key,
    union_all,
)

_LIFECYCLE_SCHEMA = """
    ioc_id string, ioc_value string, feed_name string, threat_category string, confidence_score int,
    first_seen_at timestamp, last_seen_at timestamp, ttl_days int, expires_at timestamp"""
NETWORK_INDICATOR_SCHEMA = f"""{_LIFECYCLE_SCHEMA},
    network_address string, is_network_range boolean, ip_version int, prefix_length int,
    first_digits string, last_digits string, dest_port int, malware_family string"""
DNS_INDICATOR_SCHEMA = _LIFECYCLE_SCHEMA
HASH_INDICATOR_SCHEMA = f"{_LIFECYCLE_SCHEMA}, hash_type string"

_TTL_DAYS = recode("feed_name", {name: feed.ttl_days for name, feed in FEEDS.items()})
_CATEGORY = recode(
    "feed_name", {name: feed.threat_category for name, feed in FEEDS.items()}
)
_CONFIDENCE = case_of(
    "feed_name", {name: feed.confidence for name, feed in FEEDS.items()}
)
_LIFETIME_SECONDS = f"2 * 86400L * {_TTL_DAYS}"
_EXPIRY = f"timestamp_micros(unix_micros(last_seen_at) + 1000000 * {_LIFETIME_SECONDS})"


def validate_indicators(entries_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` (invalid, private or public) and the normalized form of each ``raw_value``.

    Host bits are cleared and IPv6 is compressed, so equivalent notations of a network share one
    ``ioc_value``. Ranges that overlap private address space are marked private because they would
    flag internal traffic.
    """
    raw_prefix_length = extract_first_match("raw_value", r"\A[^/]*+/(\d+)\z")
    split_df = with_columns_evaluated_once(
        entries_df,
        address="substring_index(raw_value, '/', 1)",
        given_length=f"try_cast({raw_prefix_length} AS int)",
    )
    prefix_length = """CASE WHEN address = raw_value THEN 4 * length(digits)
                            WHEN given_length <= 4 * length(digits) THEN given_length END"""
    ranges_df = with_ip_digits(split_df, "address", "digits").selectExpr(
        "*",
        *named(
            prefix_length=prefix_length,
            first_digits=addresses.first_in_network("digits", "prefix_length"),
            last_digits=addresses.last_in_network("digits", "prefix_length"),
        ),
    )
    is_private = addresses.overlaps_private_space("first_digits", "last_digits")
    classified_df = with_columns_evaluated_once(
        ranges_df,
        verdict=f"""CASE WHEN first_digits IS NULL THEN 'invalid'
                         WHEN {is_private} THEN 'private' ELSE 'public' END""",
        first_address=addresses.format_address("first_digits"),
    )
    return classified_df.selectExpr(
        "* EXCEPT (address, given_length, digits, first_address)",
        *named(
            network_address="first_address || '/' || prefix_length",
            ioc_value="if(address = raw_value, first_address, network_address)",
            ip_version=recode("length(first_digits)", {8: 4, 32: 6}),
            is_network_range="first_digits < last_digits",
        ),
    )


def build_listing_intervals(entries_df: DataFrame, now: datetime) -> DataFrame:
    """Deduplicate entries fetched up to ``now`` by value, feed and time bucket, then validate them.

    Every fetch is a full snapshot of the feed. Buckets are one indicator lifetime wide, so nothing
    can expire between two listings in the same bucket and they can be collapsed into the earliest.
    This leaves only a few rows per value to parse and merge. ``listings`` counts the entries
    aggregated into each row.
    """
    bucketed_df = entries_df.filter(f"fetched_at <= {literal(now)}").selectExpr(
        "feed_name",
        "raw_value",
        "fetched_at",
        "line_id",
        "port",
        "malware",
        "score",
        *named(period=time_bucket("fetched_at", _LIFETIME_SECONDS)),
    )
    deduplicated_df = first_per_key(
        bucketed_df,
        ["raw_value", "feed_name", "period"],
        ["fetched_at", "line_id"],
        last_seen_at="max(fetched_at)",
        listings="count(*)",
    )
    return validate_indicators(deduplicated_df)


def merge_listing_intervals(
    intervals_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Merge public listing intervals into ``existing_df``, keeping expired indicators.

    A listing for an unexpired indicator only extends its last-seen and expiry times; a listing
    after expiry resets the indicator. Any number of fetches can be merged in one pass with the
    same result as merging them sequentially, and the merge is idempotent.
    """
    lifetimes_df = intervals_df.filter("verdict = 'public'").selectExpr(
        "ioc_value",
        "feed_name",
        "network_address",
        "is_network_range",
        "ip_version",
        "prefix_length",
        "first_digits",
        "last_digits",
        "last_seen_at",
        "line_id",
        *named(
            threat_category=_CATEGORY,
            confidence_score=_CONFIDENCE,
            ttl_days=_TTL_DAYS,
            dest_port=parse_integer("port"),
            malware_family="malware",
            first_seen_at="fetched_at",
            expires_at=_EXPIRY,
        ),
    )
    if existing_df is not None:
        lifetimes_df = union_all([lifetimes_df, existing_df.drop("ioc_id")])

    # Existing indicators have a null line_id, so they sort before all new intervals.
    indicator_window = """PARTITION BY ioc_value, feed_name
                   ORDER BY line_id IS NOT NULL, first_seen_at, line_id"""
    preceding_window = (
        f"({indicator_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    full_window = (
        f"({indicator_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        lifetimes_df.selectExpr(
            "* EXCEPT (last_seen_at, expires_at)",
            *named(
                continues=f"first_seen_at <= max(expires_at) OVER {preceding_window}",
                last_seen_at=f"max(last_seen_at) OVER {full_window}",
                expires_at=f"max(expires_at) OVER {full_window}",
            ),
        )
        .filter("continues IS NOT TRUE")
        .selectExpr("*", f"lead(first_seen_at) OVER ({indicator_window}) AS next_start")
        .filter("next_start IS NULL")
        .selectExpr(
            *named(ioc_id=sha256_hex("ioc_value", "feed_name")),
            "* EXCEPT (line_id, continues, next_start)",
        )
    )


def filter_unexpired(indicators_df: DataFrame, now: datetime) -> DataFrame:
    """Return the indicators retained by a refresh: those expiring at or after ``now``."""
    return indicators_df.filter(f"expires_at >= {literal(now)}")


def filter_active(indicators_df: DataFrame, now: datetime) -> DataFrame:
    """Return the indicators used for detection: those expiring strictly after ``now``."""
    return indicators_df.filter(f"expires_at > {literal(now)}")
