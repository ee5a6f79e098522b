"""Daily threat intelligence job: ingest feeds, refresh indicators and purge old raw entries."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation

from watchfloor.catalog import Catalog
from watchfloor.functions.sql import literal, named_aggregates
from watchfloor.intel.feeds import FEEDS
from watchfloor.intel.indicators import (
    build_listing_intervals,
    merge_listing_intervals,
    filter_unexpired,
)
from watchfloor.operators.lookup import salted_join
from watchfloor.operators.rows import union_all
from watchfloor.sources.feeds import read_feed
from watchfloor.sources.landing import Source, present
from watchfloor.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

RAW_RETENTION = timedelta(days=14)


class NoIntelError(RuntimeError):
    """Raised when there is no data to build indicators from. No rows have been modified."""


class FeedStatus(NamedTuple):
    status: Literal["ok", "empty", "missing", "failed"]
    rows: int = 0


class RefreshResult(NamedTuple):
    """Counts of retained indicators, expired indicators and skipped raw entries for a refresh."""

    indicators: int
    expired: int
    invalid_entries: int
    private_entries: int


def run_threat_intel(
    feeds: Mapping[str, Source], catalog: Catalog, now: datetime
) -> tuple[dict[str, FeedStatus], RefreshResult]:
    """Ingest each downloaded feed, then refresh the indicators."""
    return ingest_feeds(feeds, catalog, now), refresh_indicators(catalog, now)


def ingest_feeds(
    feeds: Mapping[str, Source], catalog: Catalog, now: datetime
) -> dict[str, FeedStatus]:
    """Append downloaded feed entries to ``raw_indicators``, skipping files already ingested.

    A missing or failed feed does not block the others.

    Args:
        feeds: The landing source of each feed, keyed by its name in ``FEEDS``.

    Raises:
        NoIntelError: No feed produced any entries.
    """
    statuses, parsed_dfs = {}, []
    for name, source in feeds.items():
        if not present(catalog.spark, [source]):
            statuses[name] = FeedStatus("missing")
            continue
        try:
            lines = read_feed(catalog.spark, name, source, now)
            entries, metrics = materialize_with_metrics(
                FEEDS[name].parse(lines), count="count(*)"
            )
        except (PySparkException, Py4JJavaError):
            logger.exception("feed %s could not be read", name)
            statuses[name] = FeedStatus("failed")
        else:
            statuses[name] = FeedStatus(
                "ok" if metrics["count"] else "empty", metrics["count"]
            )
            parsed_dfs.append(entries)
    if not any(status.rows for status in statuses.values()):
        raise NoIntelError(f"no feed gave an entry: {statuses}")

    raw_table = catalog["raw_indicators"]
    file_keys = ["feed_name", "source_file", "fetched_at"]
    ingested_files = raw_table.read().select(*file_keys).distinct()
    raw_table.append(
        salted_join(union_all(parsed_dfs), ingested_files, file_keys, "left_anti")
    )
    return statuses


def refresh_indicators(catalog: Catalog, now: datetime) -> RefreshResult:
    """Merge raw entries fetched up to ``now`` into ``indicators`` and delete expired indicators.

    Progress is stored with the table, so a rerun does not merge or report the same entries again.

    Raises:
        NoIntelError: The raw table is empty.
    """
    for name in ("indicators", "dns_indicators", "hash_indicators"):
        catalog[name].create()
    raw_table = catalog["raw_indicators"]
    progress = catalog["indicators"].marks()
    if raw_table.read().isEmpty():
        raise NoIntelError("the raw indicator table is empty")

    version = raw_table.version()
    entries = raw_table.read(version)
    if progress and progress["raw version"] <= version:
        after_watermark = f"fetched_at > timestamp_micros({progress['fetched until']})"
        deferred = raw_table.read(progress["raw version"]).filter(after_watermark)
        entries = raw_table.read_appended(progress["raw version"], version).unionByName(
            deferred
        )
    intervals, skipped = materialize_with_metrics(
        build_listing_intervals(entries, now),
        invalid="coalesce(sum(if(verdict = 'invalid', listings, 0)), 0)",
        private="coalesce(sum(if(verdict = 'private', listings, 0)), 0)",
    )
    metrics = Observation()

    def merge_and_expire(existing: DataFrame) -> DataFrame:
        aggs = named_aggregates(expired=f"count_if(expires_at < {literal(now)})")
        return filter_unexpired(
            merge_listing_intervals(intervals, existing).observe(metrics, *aggs), now
        )

    now_micros = round(now.replace(tzinfo=now.tzinfo or UTC).timestamp() * 1_000_000)
    new_progress = {"raw version": version, "fetched until": now_micros}
    result = catalog["indicators"].rewrite(merge_and_expire, marks=new_progress)
    return RefreshResult(
        result.rows, metrics.get["expired"], skipped["invalid"], skipped["private"]
    )


def purge_raw_indicators(
    catalog: Catalog, now: datetime, retention: timedelta = RAW_RETENTION
) -> int:
    """Delete raw entries fetched more than ``retention`` ago and return the remaining row count."""
    is_recent = f"fetched_at >= {literal(now - retention)}"
    return (
        catalog["raw_indicators"]
        .rewrite(lambda entries: entries.filter(is_recent))
        .rows
    )
