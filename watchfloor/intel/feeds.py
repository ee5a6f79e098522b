"""Threat feed definitions and parsers for the CSV, plain-text and scored formats."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchfloor.functions.sql import literal, named_aggregates, named
from watchfloor.functions.text import matches, null_if_empty, trim_whitespace
from watchfloor.functions.values import parse_integer
from watchfloor.operators.lookup import salted_join
from watchfloor.operators.rows import with_columns_evaluated_once, union_all

RAW_INDICATOR_SCHEMA = """
    line_id bigint, feed_name string, source_file string, fetched_at timestamp, raw_value string,
    type_hint string, port string, c2_status string, malware string, score string"""


@dataclass(frozen=True)
class Feed:
    """Configuration for a threat intelligence feed.

    Attributes:
        parse: Parses the feed's lines into ``RAW_INDICATOR_SCHEMA`` rows.
        ttl_days: Time to live of an entry. An indicator expires twice this long after it was last
            seen, so that missed fetches do not cause detection gaps.
        confidence: SQL expression over the parsed row, giving a score from 1 (low) to 3 (high).
    """

    name: str
    parse: Callable[[DataFrame], DataFrame]
    threat_category: str
    ttl_days: int
    confidence: str


def parse_csv_feed(lines: DataFrame) -> DataFrame:
    """Parse a CSV feed. Columns are resolved from each file's header and may be in any order."""
    # A field ends at the next comma unless it is fully enclosed in double quotes.
    field_pattern = literal(r',\s*+("[^"]*+(?:""[^"]*+)*+"(?=\s*(?:,|\z))|[^,]*)')
    fields = f"regexp_extract_all(',' || line, {field_pattern}, 1)"
    content_df = _drop_blank_and_comment_lines(lines)
    headers_df = (
        content_df.groupBy("source_file")
        .agg(*named_aggregates(header_id="min(line_id)", line="min_by(line, line_id)"))
        .selectExpr("source_file", "header_id", *named(header=_unquote_fields(fields)))
    )
    split_df = content_df.selectExpr(
        "* EXCEPT (line)", *named(fields=_unquote_fields(fields))
    )

    def get_field(name: str) -> str:
        return null_if_empty(
            f"get(fields, int(array_position(header, {literal(name)})) - 1)"
        )

    return _to_raw_indicators(
        salted_join(split_df, headers_df, ["source_file"]).filter(
            "line_id > header_id"
        ),
        raw_value=f"coalesce({get_field('dst_ip')}, {get_field('ip_address')})",
        port=get_field("dst_port"),
        c2_status=get_field("c2_status"),
        malware=get_field("malware"),
    )


def parse_plain_feed(lines: DataFrame) -> DataFrame:
    """Parse a feed with one IP address or CIDR range per line."""
    type_hint = "if(contains(line, '/'), 'cidr4', 'ipv4')"
    return _to_raw_indicators(
        _drop_blank_and_comment_lines(lines),
        raw_value=trim_whitespace("line"),
        type_hint=type_hint,
    )


def parse_scored_feed(lines: DataFrame) -> DataFrame:
    """Parse a tab-separated feed with an IP address or CIDR range and a score on each line."""
    split_df = with_columns_evaluated_once(
        _drop_blank_and_comment_lines(lines),
        fields=f"split({trim_whitespace('line')}, '\t')",
    )
    return _to_raw_indicators(
        split_df.filter("size(fields) >= 2"),
        raw_value=trim_whitespace("get(fields, 0)"),
        score=null_if_empty(trim_whitespace("get(fields, 1)")),
    )


FEEDS = {
    feed.name: feed
    for feed in (
        Feed("c2_tracker", parse_csv_feed, "c2", ttl_days=30, confidence="3"),
        Feed(
            "compromised_hosts",
            parse_plain_feed,
            "compromised",
            ttl_days=7,
            confidence="2",
        ),
        Feed(
            "reputation_list",
            parse_scored_feed,
            "reputation",
            ttl_days=7,
            confidence=f"least(greatest({parse_integer('score')}, 1), 3)",
        ),
    )
}


def parse_feeds(lines: DataFrame) -> DataFrame:
    """Parse and union the entries of all known feeds in ``lines``, without validating addresses."""
    return union_all(
        feed.parse(lines.filter(f"feed_name = {literal(name)}"))
        for name, feed in FEEDS.items()
    )


def _unquote_fields(fields: str) -> str:
    """Unquote each CSV field in an array and trim surrounding whitespace."""
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted = f"""if(field LIKE '"%"', {unescaped}, field)"""
    return f"transform({fields}, field -> {trim_whitespace(unquoted)})"


def _drop_blank_and_comment_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank lines and ``#`` comment lines."""
    return lines.filter(matches("line", r"\A\s*+[^#]"))


def _to_raw_indicators(lines: DataFrame, raw_value: str, **overrides: str) -> DataFrame:
    null_defaults = dict.fromkeys(
        ("port", "c2_status", "malware", "score"), "string(NULL)"
    )
    columns = (
        {"raw_value": raw_value, "type_hint": "'ipv4'"} | null_defaults | overrides
    )
    return lines.selectExpr(
        "line_id", "feed_name", "source_file", "fetched_at", *named(**columns)
    ).filter("raw_value IS NOT NULL")
