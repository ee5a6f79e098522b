"""Shared plan inputs: default parameters and datasets derived from landing tables."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from watchfloor.catalog import Catalog
from watchfloor.detection.alerts import build_alerts
from watchfloor.detection.matching import (
    LOOKBACK_DAYS,
    build_indicator_index,
    match_flows,
    filter_recent_flows,
)
from watchfloor.intel.feeds import parse_feeds
from watchfloor.intel.indicators import (
    build_listing_intervals,
    merge_listing_intervals,
    filter_unexpired,
)
from watchfloor.inventory.instances import (
    get_current_instances,
    build_instance_inventory,
)
from watchfloor.normalize import hosts
from watchfloor.normalize.cloud_logs import AWS_CONFIG, FLOW_LOGS, CloudLog
from watchfloor.normalize.flows import unify_flows
from watchfloor.normalize.resources import config_changes
from watchfloor.normalize.silver import SILVER_TABLES, SilverTable, silver_rows
from watchfloor.sources import feeds
from watchfloor.sources.hosts import (
    HOST_LANDING_TABLE,
    read_host_events,
    stream_host_events,
)
from watchfloor.sources.landing import LandingTable
from watchfloor.storage.scratch import create_scratch_dir

# Default reference times. Plans take the current time as an argument to stay deterministic.
NOW = datetime(2026, 4, 1, tzinfo=UTC)
WEEK_BEFORE = NOW - timedelta(days=7)


@dataclass(frozen=True)
class LandingInputs:
    """Accessors for the landing tables under ``data_dir`` and the datasets derived from them."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> LandingTable:
        return LandingTable.named(self.data_dir, name)

    def flow_sources(
        self, after: datetime = datetime.min, until: datetime = datetime.max
    ) -> dict[str, list[LandingTable]]:
        """Return job sources, keyed by cloud, for the flows that landed in ``(after, until]``."""
        return {
            cloud: [self.table(log.format.landing_table).landed(after, until)]
            for cloud, log in FLOW_LOGS.items()
        }

    def records(self, log: CloudLog) -> DataFrame:
        """Return the decoded records of a cloud log, including unreadable ones."""
        return log.format.read(self.spark, self.table(log.format.landing_table))

    def events(self, log: CloudLog) -> DataFrame:
        """Return the readable records of a cloud log as flat, normalized events."""
        return log.normalize(self.records(log).filter("is_readable"))

    def flows(self, clouds: Collection[str] = tuple(FLOW_LOGS)) -> DataFrame:
        return unify_flows(self.events(FLOW_LOGS[cloud]) for cloud in clouds)

    def flow_stream(self) -> DataFrame:
        return unify_flows(
            log.normalize(
                log.format.stream(self.spark, self.table(log.format.landing_table))
            )
            for log in FLOW_LOGS.values()
        )

    def feed_entries(self) -> DataFrame:
        lines = self.table(feeds.FEED_LANDING_TABLE).read(
            self.spark, feeds.FEED_LINE_SCHEMA
        )
        return parse_feeds(lines)

    def indicators(self, now: datetime) -> DataFrame:
        """Build the indicator table that daily refreshes up to ``now`` would produce."""
        return filter_unexpired(
            merge_listing_intervals(build_listing_intervals(self.feed_entries(), now)),
            now,
        )

    def matches(self, now: datetime, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
        recent_flows = filter_recent_flows(self.flows(), now, lookback_days)
        return match_flows(
            recent_flows, build_indicator_index(self.indicators(now), now)
        )

    def alerts(self, now: datetime) -> DataFrame:
        return build_alerts(self.matches(now), now)

    def analyst_actions(self) -> DataFrame:
        return self.table(feeds.ACTION_LANDING_TABLE).read(
            self.spark, feeds.ACTION_SCHEMA
        )

    def config_changes(self) -> DataFrame:
        return config_changes(self.events(AWS_CONFIG))

    def instances(self) -> DataFrame:
        """Return the instance inventory without attachment or network enrichment."""
        return get_current_instances(self.config_changes())

    def inventory(self) -> DataFrame:
        return build_instance_inventory(self.config_changes())

    def agent_events(self) -> DataFrame:
        return read_host_events(self.spark, self.table(HOST_LANDING_TABLE))

    def silver_rows(self, tables: Collection[SilverTable] = SILVER_TABLES) -> DataFrame:
        return _silver(self.agent_events(), tables)

    def silver_stream(
        self, tables: Collection[SilverTable] = SILVER_TABLES
    ) -> DataFrame:
        return _silver(
            stream_host_events(self.spark, self.table(HOST_LANDING_TABLE)), tables
        )


def create_scratch_catalog(spark: SparkSession) -> tuple[Catalog, str]:
    """Return an empty catalog and a streaming checkpoint path in the shared scratch space."""
    scratch_dir = create_scratch_dir(spark)
    return Catalog(spark, scratch_dir), f"{scratch_dir}/checkpoints"


def _silver(agent_events: DataFrame, tables: Collection[SilverTable]) -> DataFrame:
    bronze_tables = dict.fromkeys(
        name for table in tables for name in table.bronze_tables
    )
    source_types = [
        source_type
        for name in bronze_tables
        for source_type in hosts.BRONZE_TABLES[name]
    ]
    return silver_rows(hosts.normalize_host_events(agent_events, source_types), tables)
