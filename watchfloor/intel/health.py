"""Monitoring reports for feed health and indicator freshness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from watchfloor.functions.sql import between, literal, named_aggregates, named
from watchfloor.functions.values import elapsed_units
from watchfloor.intel.indicators import filter_active, validate_indicators

# Feeds are fetched daily; allow a one-hour grace period.
STALE_AFTER_HOURS = 25


def feed_health(entries_df: DataFrame, now: datetime) -> DataFrame:
    """Report each feed's last fetch time, row counts and staleness."""
    is_recent = f"fetched_at >= {literal(now - timedelta(days=2))}"
    return (
        entries_df.filter(f"fetched_at <= {literal(now)}")
        .groupBy("feed_name", "fetched_at")
        .agg(*named_aggregates(entries="count(*)"))
        .groupBy("feed_name")
        .agg(
            *named_aggregates(
                last_fetched="max(fetched_at)",
                rows_in_last_fetch="max_by(entries, fetched_at)",
                rows_last_2_days=f"sum(if({is_recent}, entries, 0))",
                hours_since_fetch=elapsed_units("max(fetched_at)", literal(now), 3600),
            )
        )
        .selectExpr("*", *named(is_stale=f"hours_since_fetch > {STALE_AFTER_HOURS}"))
    )


def filter_latest_fetch(entries_df: DataFrame) -> DataFrame:
    """Return the entries from each feed's latest fetch."""
    latest_fetch_df = entries_df.groupBy("feed_name").agg(
        *named_aggregates(fetched_at="max(fetched_at)")
    )
    return entries_df.join(broadcast(latest_fetch_df), ["feed_name", "fetched_at"])


def latest_fetch_quality(entries_df: DataFrame) -> DataFrame:
    """Count invalid, private and public rows and distinct indicators in each feed's latest fetch."""
    return (
        validate_indicators(filter_latest_fetch(entries_df))
        .groupBy("feed_name", "fetched_at", "verdict", "ioc_value", "is_network_range")
        .agg(*named_aggregates(entries="count(*)"))
        .groupBy("feed_name", "fetched_at")
        .agg(
            *named_aggregates(
                raw_rows="sum(entries)",
                invalid_rows="sum(if(verdict = 'invalid', entries, 0))",
                private_rows="sum(if(verdict = 'private', entries, 0))",
                public_rows="sum(if(verdict = 'public', entries, 0))",
                distinct_indicators="count_if(verdict = 'public')",
                range_indicators="count_if(verdict = 'public' AND is_network_range)",
            )
        )
    )


def retention_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Report the rows deleted from and retained in the raw table, per feed."""
    before_counts_df = before_df.groupBy("feed_name").agg(
        *named_aggregates(earlier_rows="count(*)")
    )
    retained_stats_df = after_df.groupBy("feed_name").agg(
        *named_aggregates(
            kept_rows="count(*)",
            kept_fetches="count(DISTINCT fetched_at)",
            oldest_kept="min(fetched_at)",
        )
    )
    return before_counts_df.join(retained_stats_df, "feed_name", "left").selectExpr(
        "feed_name",
        *named(
            deleted_rows="earlier_rows - coalesce(kept_rows, 0)",
            kept_rows="coalesce(kept_rows, 0)",
            kept_fetches="coalesce(kept_fetches, 0)",
        ),
        "oldest_kept",
    )


def indicator_inventory(indicators_df: DataFrame, now: datetime) -> DataFrame:
    """Summarize active indicators by feed, threat category and confidence score."""
    return (
        filter_active(indicators_df, now)
        .groupBy("feed_name", "threat_category", "confidence_score")
        .agg(
            *named_aggregates(
                active_iocs="count(*)",
                range_iocs="count_if(is_network_range)",
                port_bound_iocs="count(dest_port)",
                expiring_within_24h=f"count_if(expires_at <= {literal(now + timedelta(days=1))})",
                soonest_expiry="min(expires_at)",
                freshest_seen="max(last_seen_at)",
            )
        )
    )


def expiry_outlook(
    indicators_df: DataFrame, now: datetime, horizon: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Summarize, per feed, the stored indicators that have expired or expire within ``horizon``."""
    is_expired = f"expires_at < {literal(now)}"
    is_expiring = between("expires_at", now, now + horizon)
    return indicators_df.groupBy("feed_name").agg(
        *named_aggregates(
            stored_iocs="count(*)",
            expired_count=f"count_if({is_expired})",
            most_recent_expiry=f"max(expires_at) FILTER (WHERE {is_expired})",
            expiring_soon=f"count_if({is_expiring})",
            earliest_expiry=f"min(expires_at) FILTER (WHERE {is_expiring})",
        )
    )
