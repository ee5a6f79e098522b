"""Plans for the threat feed pipeline, from raw lines to indicators, and for feed health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchfloor.intel import health
from watchfloor.intel.feeds import FEEDS
from watchfloor.intel.indicators import validate_indicators
from watchfloor.jobs.intel import ingest_feeds, run_threat_intel, purge_raw_indicators
from watchfloor.plans.inputs import (
    NOW,
    WEEK_BEFORE,
    LandingInputs,
    create_scratch_catalog,
)
from watchfloor.sources.feeds import FEED_LANDING_TABLE
from watchfloor.sources.landing import LandingTable


def feed_ingest(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Ingest all feed fetches and return the raw indicator table, including invalid entries."""
    catalog, _ = create_scratch_catalog(spark)
    ingest_feeds(_feed_sources(data_dir), catalog, now)
    return catalog["raw_indicators"].read().drop("source_file")


def indicator_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and normalized value of each feed entry."""
    return validate_indicators(LandingInputs(spark, data_dir).feed_entries()).select(
        "line_id",
        "feed_name",
        "fetched_at",
        "verdict",
        "ioc_value",
        "network_address",
        "prefix_length",
        "ip_version",
        "is_network_range",
    )


def indicator_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the indicator table after the daily job merges all fetches up to ``now``."""
    catalog, _ = create_scratch_catalog(spark)
    run_threat_intel(_feed_sources(data_dir), catalog, now)
    indicators = catalog["indicators"].read()
    return indicators.select(
        "ioc_id",
        "ioc_value",
        "feed_name",
        "network_address",
        "is_network_range",
        "threat_category",
        "confidence_score",
        "dest_port",
        "malware_family",
        "first_seen_at",
        "last_seen_at",
        "ttl_days",
        "expires_at",
    )


def feed_retention(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report the raw indicators deleted and retained per feed by a purge at ``now``."""
    catalog, _ = create_scratch_catalog(spark)
    raw_table = catalog["raw_indicators"]
    raw_table.append(LandingInputs(spark, data_dir).feed_entries())
    before_purge = raw_table.read()
    purge_raw_indicators(catalog, now)
    return health.retention_report(before_purge, raw_table.read())


def feed_latest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality for the latest fetch of each feed."""
    return health.latest_fetch_quality(LandingInputs(spark, data_dir).feed_entries())


def feed_health(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Report when each feed was last fetched and whether it is stale."""
    return health.feed_health(LandingInputs(spark, data_dir).feed_entries(), now)


def indicator_inventory(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarize active indicators by feed, category and confidence."""
    return health.indicator_inventory(
        LandingInputs(spark, data_dir).indicators(now), now
    )


def indicator_expiry_outlook(
    spark: SparkSession,
    data_dir: str,
    refreshed_at: datetime = WEEK_BEFORE,
    now: datetime = NOW,
) -> DataFrame:
    """Report expired and soon-to-expire indicators, assuming no refresh since ``refreshed_at``."""
    return health.expiry_outlook(
        LandingInputs(spark, data_dir).indicators(refreshed_at), now
    )


def _feed_sources(data_dir: str) -> dict[str, LandingTable]:
    return dict.fromkeys(FEEDS, LandingTable.named(data_dir, FEED_LANDING_TABLE))
